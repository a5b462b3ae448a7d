import datetime as dt
import math
import random
from statistics import fmean, pstdev

import pytest

from tessera.functions.time import utc_day, utc_hour
from tessera.operators import timeline as L
from tessera.operators.grid import Grid, assign_cells
from tessera.sources import landing
from tessera.sources.tables import new_run_dir
from tessera.streaming.jobs import (
    POINT_LINES_SCHEMA,
    WINDOW_SCHEMA,
    feed_sessions,
    line_stream,
    stream_feed_sessions,
    stream_windowed_cell_counts,
    windowed_counts,
)
from tests.conftest import line_table


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/Los_Angeles"])
def test_days_and_hours_are_utc_in_any_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = (
            spark.sql("SELECT timestamp_seconds(1793491190) AS t, timestamp_seconds(-1) AS old")
            .select(utc_day("t"), utc_hour("t").cast("long"), utc_day("old"), utc_hour("old").cast("long"))
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # 1793491190 is 2026-10-31 23:59:50 UTC.
    assert tuple(row) == (dt.date(2026, 10, 31), 1793491190 // 3600 * 3600, dt.date(1969, 12, 31), -3600)


def cells(spark, rows):
    return spark.createDataFrame(rows, "cell_id long, batch_ts timestamp")


def test_top_cells_of_each_day(spark):
    d1, d2 = dt.datetime(2026, 11, 1, 5), dt.datetime(2026, 11, 2, 5)
    daily = L.daily_cell_counts(cells(spark, [(1, d1), (1, d1), (3, d1), (2, d1), (9, d2), (9, None)]))
    top = {(str(r.day), r["rank"], r.cell_id, r.point_count) for r in L.top_cells_per_day(daily, 2).collect()}
    assert top == {("2026-11-01", 1, 1, 2), ("2026-11-01", 2, 2, 1), ("2026-11-02", 1, 9, 1)}


def test_change_counts_only_the_calendar_day_before(spark):
    days = [dt.datetime(2026, 11, d) for d in (1, 1, 2, 4)]
    change = L.day_over_day(L.daily_cell_counts(cells(spark, [(1, d) for d in days]))).collect()
    assert {(r.day.day, r.prev_count, r.change) for r in change} == {(1, 0, 2), (2, 2, -1), (4, 0, 1)}


def test_rows_a_day_behind_earlier_arrivals_are_late(spark):
    at = dt.datetime(2026, 11, 5)
    hour = dt.timedelta(hours=1)
    rows = [
        (1, at, at),
        (2, at - 30 * hour, at),  # arrives with the first row: no watermark yet
        (3, at - 24 * hour, at + hour),  # exactly at the watermark
        (4, at - 25 * hour, at + hour),  # behind it
        (5, at - 25 * hour, at + 48 * hour),  # behind it, on a later day
    ]
    kept = L.drop_late_rows(spark.createDataFrame(rows, "id long, batch_ts timestamp, arrived_at timestamp"))
    assert sorted(r.id for r in kept.collect()) == [1, 2, 3]


def test_space_time_hotspots_equal_brute_force(spark):
    """On a grid of 5 x 4 cells over four days, the second of them empty."""
    grid = Grid(1, 50, 1, 40, 10)
    rng = random.Random(1)
    day = dt.datetime(2026, 11, 1, 23)
    places = [(rng.randrange(1, 51), rng.randrange(1, 41), day + dt.timedelta(days=rng.choice([0, 2, 3]))) for _ in range(30)]
    places += [(1, 40, day)] * 25 + [(25, 15, day + dt.timedelta(days=3))] * 30
    points = spark.createDataFrame([*places, (5, 5, None)], "x int, y int, batch_ts timestamp")
    got = {(r.day.day, r.cell_id): (r.point_count, r.block_points, r.score) for r in L.space_time_hotspots(assign_cells(points, grid), grid, least=1.0).collect()}
    count = {(d, r, c): 0 for d in range(1, 5) for r in range(4) for c in range(5)}
    for x, y, at in places:
        count[at.day, (40 - y) // 10, (x - 1) // 10] += 1
    n, mean, deviation = len(count), fmean(count.values()), pstdev(count.values())
    expected = {}
    for d, r, c in count:
        block = [v for (e, s, k), v in count.items() if abs(d - e) < 2 and abs(r - s) < 2 and abs(c - k) < 2]
        w = len(block)
        score = (sum(block) - mean * w) / (deviation * math.sqrt((n * w - w * w) / (n - 1)))
        if score >= 1:
            expected[d, r * 5 + c + 1] = (count[d, r, c], sum(block), pytest.approx(score))
    assert got == expected and any(v[0] == 0 for v in got.values())
    same = spark.createDataFrame([(1, day)], "cell_id long, batch_ts timestamp")
    assert L.space_time_hotspots(same, Grid(1, 10, 1, 10, 10)).count() == L.space_time_hotspots(same.limit(0)).count() == 0


def test_streamed_windows_equal_the_batch_rule_across_a_restart(spark):
    """Lines made up for the test: late ones in hours still open and already closed, in three deliveries."""
    source, root = new_run_dir(spark, "window_source"), new_run_dir(spark, "window_stream")
    rng = random.Random(2)
    start = dt.datetime(2026, 11, 1)
    lines = [
        (i, "f", i, rng.choice(["5,5", "99,99", "bad"]), rng.choice([None, *[at - dt.timedelta(hours=rng.choice([0, 1, 20, 24, 30, 60]))] * 9]), at)
        for i, at in enumerate(sorted(start + dt.timedelta(hours=rng.randrange(200)) for _ in range(300)))
    ]
    schema = line_table(spark, ["x"]).schema
    for low, high in ((0, 60), (60, 61), (61, 200)):
        part = [r for r in lines if dt.timedelta(hours=low) <= r[-1] - start < dt.timedelta(hours=high)]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        log = stream_windowed_cell_counts(line_stream(spark, source, POINT_LINES_SCHEMA), root)
    whole = landing.parse_points(spark.createDataFrame(lines, schema).where("batch_ts IS NOT NULL"), keep=("batch_ts", "arrived_at"))
    expected = L.hourly_cell_counts(assign_cells(L.drop_late_rows(whole)))
    got = [tuple(r) for r in windowed_counts(log).collect()]
    assert sorted(got) == sorted(tuple(r) for r in expected.collect())
    final = log.read("final", WINDOW_SCHEMA).collect()
    assert final and len({(r.window_start, r.cell_id) for r in final}) == len(final) < len(got)


def test_streamed_sessions_equal_brute_force_and_a_late_file_joins_two(spark):
    source, root = new_run_dir(spark, "session_source"), new_run_dir(spark, "session_stream")
    start = dt.datetime(2026, 11, 1)
    minutes = {"a": [0, 50, 60, 200, 260, 500], "b": [0, 61]}
    files = [(f"x/{feed}-{m}.txt", start + dt.timedelta(minutes=m)) for feed, own in minutes.items() for m in own]
    late = [("x/a-late.txt", start + dt.timedelta(minutes=120)), ("x/a-late.txt", start + dt.timedelta(minutes=145)), ("x/a-0.txt", None)]
    schema = line_table(spark, ["x"]).schema
    seen = []
    for part in (files, late):
        seen += part
        rows = [(i, f, i, "", at, start) for i, (f, at) in enumerate(part * 2)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        log = stream_feed_sessions(line_stream(spark, source, POINT_LINES_SCHEMA), root)
        expected = set()
        for feed in "ab":
            own, end = sorted((at, f) for f, at in seen if at and f.startswith(f"x/{feed}-")), None
            while own:
                n = next((i for i in range(1, len(own)) if own[i][0] - own[i - 1][0] > dt.timedelta(hours=1)), len(own))
                quiet = end and (own[0][0] - end).total_seconds() / 3600
                end = own[n - 1][0]
                expected.add((feed, own[0][0], end, len({f for _, f in own[:n]}), 2 * n, quiet))
                own = own[n:]
        assert {tuple(r) for r in feed_sessions(log).collect()} == expected
