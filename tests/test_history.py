import datetime as dt
import random
from collections import defaultdict

from tessera.plans import history as H
from tessera.plans.ingest import latest_transactions
from tessera.sources import landing
from tessera.sources.tables import new_run_dir
from tests.conftest import line_table

DAY = dt.datetime(2026, 11, 1)


def batches(spark, seed=1):
    """Three deliveries of lines made up for the test: repeats, corrections, and lines that come late."""
    rng = random.Random(seed)
    rows = [
        (i, f"f{i % 3}", i, f"{rng.randrange(12)},C1,{rng.choice([5, 5, 7.5])},1,d", DAY, DAY + dt.timedelta(minutes=rng.randrange(600)))
        for i in range(120)
    ]
    schema = line_table(spark, ["x"]).schema
    rng.shuffle(rows)
    return [spark.createDataFrame(part, schema) for part in (rows[:70], rows[:70] + rows[70:80], rows)]


def brute_force(lines):
    by_id = defaultdict(list)
    for r in lines.collect():
        trans_id, cust, total, items, text = r.line.split(",")
        by_id[trans_id].append((r.arrived_at, r.file, r.line_no, (cust, float(total), int(items), text)))
    out = set()
    for trans_id, rows in by_id.items():
        rows.sort()
        opening = [r for before, r in zip([None, *rows], rows, strict=False) if not before or before[3] != r[3]]
        for n, (row, after) in enumerate(zip(opening, [*opening[1:], None], strict=True), 1):
            out.add((trans_id, n, *row[3], row[0], after and after[0]))
    return out


def test_grown_history_equals_one_run_over_all_lines(spark):
    root = new_run_dir(spark, "test_history")
    parts = batches(spark)
    for lines in [*parts, parts[-1]]:
        log = H.run_transaction_history(lines, root)
        assert {tuple(r) for r in H.stored_history(log).collect()} == brute_force(lines)
    assert len(log.commits()) == 3  # nothing new, nothing written
    current = {(r.trans_id, r.total) for r in H.stored_history(log).where("valid_to IS NULL").collect()}
    accepted = landing.accepted_transactions(parts[-1], keep=("arrived_at", "file", "line_no"))
    assert current == {(r.trans_id, r.total) for r in latest_transactions(accepted).collect()}


def test_hourly_balances_equal_brute_force(spark):
    versions = H.transaction_versions(
        landing.accepted_transactions(batches(spark, 2)[-1], keep=("arrived_at", "file", "line_no"))
    )
    rows = versions.collect()
    got = H.hourly_balances(versions).orderBy("as_of").collect()
    first, last = min(r.valid_from for r in rows), max(r.valid_from for r in rows)
    hour = dt.timedelta(hours=1)
    start = first.replace(minute=0) + hour * (first.minute > 0)
    assert got[0].as_of == start and last <= got[-1].as_of < last + hour
    for i, row in enumerate(got):
        at = start + i * hour
        valid = [r for r in rows if r.valid_from <= at and (r.valid_to is None or r.valid_to > at)]
        assert tuple(row) == (at, len(valid), sum(r.version > 1 for r in valid), sum(r.total for r in valid))
