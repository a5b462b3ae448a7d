import datetime as dt
import os

import pytest

from tessera.plans import daily, ingest
from tessera.plans.store import CommitLog
from tessera.sources.tables import new_run_dir, read_table
from tests.conftest import line_table

DAY = dt.datetime(2026, 11, 1, 12)
NEXT = dt.datetime(2026, 11, 2, 12)


def landed_tables(spark):
    """Two days of lines made up for the tests."""
    points = line_table(spark, ["1,1", "bad"], start_id=1, file="p/a.txt.retry", arrived_at=DAY)
    points = points.unionByName(line_table(spark, ["5,5", "x", "7,7"], start_id=5, file="p/b.txt", arrived_at=DAY))
    points = points.unionByName(line_table(spark, ["1,1", "bad"], start_id=11, file="p/a.txt", arrived_at=NEXT))
    trans = line_table(spark, ["7,C,100,1,x", "short"], start_id=1, file="t/a.txt", arrived_at=DAY)
    trans = trans.unionByName(trans)
    trans = trans.unionByName(line_table(spark, ["7,C,250,1,y"], start_id=9, file="t/b.txt", arrived_at=NEXT))
    text = line_table(spark, ["a b", ""], file="w/a.txt", arrived_at=NEXT)
    return {"point_lines": points, "trans_lines": trans, "text_lines": text}


REPORT = {
    ("2026-11-01", "point_lines", 5, 2, 1, 2),
    ("2026-11-01", "trans_lines", 4, 2, 1, 1),
    ("2026-11-02", "point_lines", 2, 0, 1, 1),
    ("2026-11-02", "trans_lines", 1, 0, 0, 1),
    ("2026-11-02", "text_lines", 2, 0, 0, 2),
}


def report(logs):
    return [(str(r[0]), *r[1:]) for r in daily.load_report(logs).collect()]


def stored(logs):
    """All stored tables as plain values."""
    words = ingest.merged_counts(logs["text_lines"], ingest.WORD_DELTA_SCHEMA, "word", "count")
    tables = [
        ingest.loaded_points(logs["point_lines"]), ingest.quarantined(logs["point_lines"]),
        ingest.current_transactions(logs["trans_lines"]), ingest.quarantined(logs["trans_lines"]), words,
    ]
    return [sorted(map(str, t.collect())) for t in tables]


def test_every_line_is_accounted_for_and_stored(spark):
    logs = daily.run_daily_load(landed_tables(spark), new_run_dir(spark, "test_daily"))
    rows = report(logs)
    assert set(rows) == REPORT and len(rows) == len(REPORT)
    assert sorted(r.line_id for r in ingest.loaded_points(logs["point_lines"]).collect()) == [5, 7, 11]
    assert [(r.trans_id, r.total) for r in ingest.current_transactions(logs["trans_lines"]).collect()] == [("7", 250.0)]


def test_day_by_day_with_a_stop_equals_one_run(spark, monkeypatch):
    tables = landed_tables(spark)
    once = daily.run_daily_load(tables, new_run_dir(spark, "test_daily_once"))
    root = new_run_dir(spark, "test_daily_steps")
    # On the first day the original of the re-delivery has not landed yet.
    first = {name: lines.where(f"arrived_at < '{NEXT}'") for name, lines in tables.items()}
    logs = daily.run_daily_load(first, root, through=DAY.date())
    assert ("2026-11-01", "point_lines", 5, 0, 2, 3) in report(logs)

    commit = CommitLog.commit

    def stop_at_transactions(self, *args, **kwargs):
        if self.root.endswith("trans_lines"):
            raise KeyboardInterrupt
        return commit(self, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "commit", stop_at_transactions)
        with pytest.raises(KeyboardInterrupt):
            daily.run_daily_load(tables, root)
    daily.run_daily_load(tables, root)
    logs = daily.run_daily_load(tables, root)
    assert set(report(logs)) == REPORT
    assert stored(logs) == stored(once)
    assert len(logs["point_lines"].commits()) == 2


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_whole_tables_agree_with_ingestion(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    rows = daily.daily_load(spark, folder).collect()
    assert all(r.lines == r.skipped + r.rejected + r.loaded and r.skipped >= 0 for r in rows)
    assert len({(r.day, r.source) for r in rows}) == len(rows)
    for source in daily.SOURCES:
        assert sum(r.lines for r in rows if r.source == source) == read_table(spark, folder, source).count()
    loaded = sum(r.loaded for r in rows if r.source == "point_lines")
    assert loaded == ingest.ingest_points(spark, folder).count()
