import datetime as dt

import pytest

from tessera.plans import ingest as I
from tessera.plans.store import CommitLog, write_folder
from tessera.sources.tables import ROWS_PER_PART, new_run_dir
from tessera.streaming.jobs import TRANS_LINES_SCHEMA, line_stream, stream_ingest_transactions
from tests.conftest import line_table


def test_point_ingest_is_idempotent_and_skips_retries(spark):
    first = line_table(spark, ["1,1", "bad", "5,5"], start_id=1, file="landing/p/a.txt")
    retry = line_table(spark, ["1,1", "bad", "5,5"], start_id=10, file="landing/p/a.txt.retry")
    lonely = line_table(spark, ["7,7"], start_id=20, file="landing/p/b.txt.retry")
    root = new_run_dir(spark, "test_ingest")
    I.run_ingest_points(first, root)
    grown = first.unionByName(retry).unionByName(lonely)
    log = I.run_ingest_points(grown, root)
    log = I.run_ingest_points(grown, root)
    pts = sorted(r.line_id for r in I.loaded_points(log).collect())
    assert pts == [1, 3, 20]
    assert [r.reason for r in I.quarantined(log).collect()] == ["fields"]


def test_interrupted_commit_is_invisible(spark):
    root = new_run_dir(spark, "test_commit")
    log = CommitLog(spark, root)
    folder = log.new_folder("points")
    spark.createDataFrame([(1,)], "a int").write.parquet(folder)
    # A stop between the data and the marker: the folder is not part of the table.
    assert CommitLog(spark, root).read("points", "a int").count() == 0
    log.commit({"points": folder})
    assert CommitLog(spark, root).read("points", "a int").count() == 1


def test_transaction_upsert_latest_arrival_wins(spark):
    early = line_table(spark, ["7,C,100,1,x"], start_id=1, arrived_at=dt.datetime(2026, 11, 1))
    late = line_table(spark, ["7,C,250,1,y", "8,D,5,1,z"], start_id=5, arrived_at=dt.datetime(2026, 11, 2))
    root = new_run_dir(spark, "test_tx")
    I.run_ingest_transactions(late, root)
    log = I.run_ingest_transactions(late.unionByName(early), root)
    table = {r.trans_id: r.total for r in I.current_transactions(log).collect()}
    assert table == {"7": 250.0, "8": 5.0}


def test_retry_of_a_stored_file_is_skipped_when_only_new_lines_are_passed(spark):
    root = new_run_dir(spark, "test_stored_retry")
    I.run_ingest_points(line_table(spark, ["1,1"], start_id=1, file="p/a.txt"), root)
    log = I.run_ingest_points(line_table(spark, ["1,1"], start_id=9, file="p/a.txt.retry"), root)
    assert [r.line_id for r in I.loaded_points(log).collect()] == [1]


def test_an_original_that_lands_late_takes_the_place_of_its_retry(spark):
    root = new_run_dir(spark, "test_late_original")
    retry = line_table(spark, ["1,1", "bad"], start_id=1, file="p/a.txt.retry")
    log = I.run_ingest_points(retry, root)
    assert [r.line_id for r in I.loaded_points(log).collect()] == [1]
    original = line_table(spark, ["1,1", "bad"], start_id=11, file="p/a.txt")
    log = I.run_ingest_points(retry.unionByName(original), root)
    assert [r.line_id for r in I.loaded_points(log).collect()] == [11]
    assert [r.line_id for r in I.quarantined(log).collect()] == [12]


def test_ingest_after_a_stop_before_the_commit(spark, monkeypatch):
    lines = line_table(spark, ["7,C,100,1,x", "8,D,5,1,z", "short"])
    root = new_run_dir(spark, "test_stop")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            I.run_ingest_transactions(lines, root)
    assert I.loaded_transactions(CommitLog(spark, root)).count() == 0
    log = I.run_ingest_transactions(lines, root)
    assert sorted(r.trans_id for r in I.loaded_transactions(log).collect()) == ["7", "8"]
    assert [(r.line, r.reason) for r in I.quarantined(log).collect()] == [("short", "fields")]


def word_table(log):
    rows = I.merged_counts(log, I.WORD_DELTA_SCHEMA, "word", "count").collect()
    return {r.word: (r["count"], str(r.last_day)) for r in rows}


def test_day_merge_counts_each_day_once(spark):
    first = line_table(spark, ["a b"], start_id=1, arrived_at=dt.datetime(2026, 11, 1, 8))
    later = line_table(spark, ["a"], start_id=10, arrived_at=dt.datetime(2026, 11, 2, 8)).unionByName(
        line_table(spark, ["a c"], start_id=11, arrived_at=dt.datetime(2026, 11, 3, 8))
    )
    root = new_run_dir(spark, "test_merge")
    I.run_word_count_merge(first, root)
    I.run_word_count_merge(first.unionByName(later), root)
    log = I.run_word_count_merge(first.unionByName(later), root)
    assert word_table(log) == {"a": (3, "2026-11-03"), "b": (1, "2026-11-01"), "c": (1, "2026-11-03")}
    assert log.keys() == {"2026-11-01", "2026-11-02", "2026-11-03"}
    assert len(log.commits()) == 2


def test_cell_merge_leaves_out_a_retry_that_lands_on_a_later_day(spark):
    first = line_table(spark, ["1,1", "bad"], start_id=1, file="p/a.txt", arrived_at=dt.datetime(2026, 11, 1))
    retry = line_table(spark, ["1,1"], start_id=5, file="p/a.txt.retry", arrived_at=dt.datetime(2026, 11, 2))
    alone = line_table(spark, ["1,1"], start_id=7, file="p/b.txt.retry", arrived_at=dt.datetime(2026, 11, 3))
    root = new_run_dir(spark, "test_cell_merge")
    I.run_cell_count_merge(first, root)
    log = I.run_cell_count_merge(first.unionByName(retry).unionByName(alone), root)
    rows = I.merged_counts(log, I.CELL_DELTA_SCHEMA, "cell_id", "point_count").collect()
    assert [(r.point_count, str(r.last_day)) for r in rows] == [(2, "2026-11-03")]


def test_streamed_lines_far_behind_are_kept_and_a_restart_adds_only_new_ones(spark):
    source, root = new_run_dir(spark, "late_source"), new_run_dir(spark, "late_stream")
    line_table(spark, ["7,C,100,1,x"], start_id=1, arrived_at=dt.datetime(2026, 11, 9)).write.parquet(source)
    stream_ingest_transactions(line_stream(spark, source, TRANS_LINES_SCHEMA), root)
    late = line_table(spark, ["8,D,5,1,z", "short"], start_id=2, arrived_at=dt.datetime(2026, 11, 5))
    again = line_table(spark, ["7,C,100,1,x"], start_id=1, arrived_at=dt.datetime(2026, 11, 9))
    late.unionByName(again).write.mode("append").parquet(source)
    log = stream_ingest_transactions(line_stream(spark, source, TRANS_LINES_SCHEMA), root)
    assert sorted(r.line_id for r in I.loaded_transactions(log).collect()) == [1, 2]
    assert [r.line for r in I.quarantined(log).collect()] == ["short"]


def test_a_small_batch_rewrites_only_its_buckets(spark):
    root = new_run_dir(spark, "test_buckets")
    I.run_ingest_transactions(line_table(spark, [f"{i},C,{i},1,x" for i in range(200)]), root)
    log = I.run_ingest_transactions(line_table(spark, ["7,C,999,1,x"], start_id=900, arrived_at=dt.datetime(2026, 12, 1)), root)
    first, second = (c["buckets"]["transactions"] for c in log.commits())
    assert len(first) > 20 and len(second) == 1
    table = {r.trans_id: r.total for r in I.current_transactions(log).collect()}
    assert len(table) == 200 and table["7"] == 999 and table["8"] == 8


def test_accepted_and_rejected_lines_are_written_side_by_side(spark, monkeypatch):
    """With a file open for each, Spark needn't sort all lines of a task first."""
    name, open_files = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(name)

    def write(df, path, *partition_by):
        open_files.append((partition_by, df.sparkSession.conf.get(name)))
        return write_folder(df, path, *partition_by)

    monkeypatch.setattr(I, "write_folder", write)
    log = I.run_ingest_points(line_table(spark, ["1,1", "bad"]), new_run_dir(spark, "test_side_by_side"))
    assert (("accepted",), "2") in open_files and spark.conf.get(name) == before
    assert (I.loaded_points(log).count(), I.quarantined(log).count()) == (1, 1)


def test_new_transaction_lines_are_dealt_into_more_parts_the_more_there_are(spark):
    lines = line_table(spark, ["7,C,100,1,x"])
    once = I.classified_once(lines.unionByName(lines), 3 * ROWS_PER_PART)
    assert once.count() == 1 and once.rdd.getNumPartitions() == 4


def test_the_table_is_written_whole_only_after_as_many_changes_as_it_has_rows(spark):
    root = new_run_dir(spark, "test_whole")
    for batch, ids in enumerate((range(40), range(15), range(10, 25), range(20, 50))):
        lines = [f"{i},C,{batch},1,x" for i in ids]
        at = dt.datetime(2026, 11, 1 + batch)
        log = I.run_ingest_transactions(line_table(spark, lines, start_id=100 * batch, arrived_at=at), root)
        if batch == 2:
            assert {r.trans_id: r.total for r in I.current_transactions(log).collect()} == {
                str(i): 2 if 10 <= i < 25 else 1 if i < 10 else 0 for i in range(40)
            }
    assert [I.WHOLE_TABLE in c["folders"] for c in log.commits()] == [True, False, False, True]
    table = {int(r.trans_id): r.total for r in I.current_transactions(log).collect()}
    assert table == {i: 3 if i >= 20 else 2 if i >= 10 else 1 for i in range(50)}
