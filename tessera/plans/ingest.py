"""Restartable ingestion and day merges into stored tables.

Every job here can be stopped at any point and rerun, over the same or a
grown input, and ends with the table one uninterrupted run would give:

* ingestion skips lines already stored, accepted or not (an anti-join on
  ``line_id`` against committed data), and writes new ones in one pass;
* merges record the landing days they covered in the commit log, skip
  those days later, and add one folder of counts for all new days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_day
from tessera.operators import grid as G
from tessera.operators import words as W
from tessera.plans.store import CommitLog, bucket_of, files_side_by_side, write_folder
from tessera.sources import landing
from tessera.sources.tables import ROWS_PER_PART, deal, new_run_dir, read_table

POINT_COLUMNS = ("line_id", "file", "line_no", "x", "y", "cell_id", "batch_ts", "arrived_at")
TRANSACTION_COLUMNS = (
    "trans_id", "cust_id", "total", "num_items", "description", "line_id", "arrived_at", "file", "line_no"
)
QUARANTINE_COLUMNS = ("line_id", "file", "line_no", "line", "reason")
POINT_SCHEMA = (
    "line_id bigint, file string, line_no int, line string, reason string, x float, y float, cell_id bigint, "
    "batch_ts timestamp, arrived_at timestamp, accepted boolean"
)
TRANSACTION_SCHEMA = (
    "line_id bigint, file string, line_no int, line string, reason string, trans_id string, cust_id string, "
    "total double, num_items int, description string, arrived_at timestamp, accepted boolean"
)
TABLE_SCHEMA = (
    "trans_id string, cust_id string, total double, num_items int, description string, line_id bigint, "
    "arrived_at timestamp, file string, line_no int"
)
CELL_DELTA_SCHEMA = "cell_id bigint, point_count bigint, last_day date"
WORD_DELTA_SCHEMA = "word string, count bigint, last_day date"
RETRY_SUFFIX = ".retry"
WHOLE_TABLE = "whole_transactions"


def without_redeliveries(lines: DataFrame, known_files: DataFrame) -> DataFrame:
    """Drop lines of '<path>.retry' files whose original '<path>' is known.

    The files to skip are found from file names alone, one row per landed
    file, so the lines themselves are read once.
    """
    copies = known_files.select(F.concat("file", F.lit(RETRY_SUFFIX)).alias("file")).distinct()
    retries = lines.select("file").where(F.col("file").endswith(RETRY_SUFFIX)).distinct()
    return lines.join(retries.join(copies, "file", "left_semi"), "file", "left_anti")


def store_lines(classified: DataFrame, log: CommitLog, columns: tuple[str, ...]) -> dict[str, str]:
    """Write classified lines once, accepted and rejected ones in folders of their own.

    Only rejected lines keep their text.  Returns the folders to commit.  A task has both its
    files open at once; otherwise Spark would first sort all lines that a task reads.
    """
    rows = classified.withColumns(
        {"line": F.when(F.col("reason").isNotNull(), F.col("line")), "accepted": F.col("reason").isNull()}
    ).select(*dict.fromkeys(QUARANTINE_COLUMNS + columns), "accepted")
    with files_side_by_side(classified.sparkSession, 2):
        return {"lines": write_folder(rows, log.new_folder("lines"), "accepted")}


def loaded_points(log: CommitLog) -> DataFrame:
    """The typed points stored so far."""
    return _counted_lines(log, POINT_SCHEMA).where("accepted").select(*POINT_COLUMNS)


def _counted_lines(log: CommitLog, schema: str) -> DataFrame:
    """Stored lines, but for re-deliveries whose original landed after they were stored."""
    return without_redeliveries(log.read("lines", schema), log.read("files", "file string"))


def loaded_transactions(log: CommitLog) -> DataFrame:
    """The accepted transaction lines stored so far, one row per line."""
    return log.read("lines", TRANSACTION_SCHEMA).where("accepted").select(*TRANSACTION_COLUMNS)


def quarantined(log: CommitLog) -> DataFrame:
    """The rejected lines stored so far, with their reasons."""
    schema = "line_id bigint, file string, line_no int, line string, reason string, accepted boolean"
    return _counted_lines(log, schema).where("NOT accepted").select(*QUARANTINE_COLUMNS)


def run_ingest_points(lines: DataFrame, root: str, grid: G.Grid = G.STANDARD_GRID) -> CommitLog:
    """Load new point lines into ``root``: typed points and a quarantine.

    Lines already committed (loaded or quarantined) are skipped by
    ``line_id``.  A '.retry' file is skipped when its original is among
    ``lines`` or landed in an earlier run.  If the original lands in a later
    run, its lines take the place of the re-delivery's.
    """
    log = CommitLog(lines.sparkSession, root)
    stored = log.read("lines", POINT_SCHEMA).select("line_id")
    log.commit(store_points(lines.join(stored, "line_id", "left_anti"), lines.select("file"), log, grid))
    return log


def store_points(fresh: DataFrame, landed: DataFrame, log: CommitLog, grid: G.Grid = G.STANDARD_GRID) -> dict[str, str]:
    """Write new point lines once, and the names of all ``landed`` files; returns the folders to commit."""
    files = write_folder(landed.distinct(), log.new_folder("files"))
    known = log.spark.read.parquet(files).unionByName(log.read("files", "file string"))
    cell = G.bin_columns(
        F.col("x"), F.col("y"), grid.x_min, grid.x_max, grid.y_min, grid.y_max, grid.cell_size, grid.n_cols
    )["cell_id"]
    classified = landing.classify_point_lines(without_redeliveries(fresh, known), grid).withColumn("cell_id", cell)
    return store_lines(classified, log, POINT_COLUMNS) | {"files": files}


def ingest_points(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest ``point_lines`` into a new table; returns the typed points."""
    log = run_ingest_points(read_table(spark, folder, "point_lines"), new_run_dir(spark, "ingest_points"))
    return loaded_points(log)


def run_ingest_transactions(lines: DataFrame, root: str) -> CommitLog:
    """Merge new transaction lines into the table at ``root``; quarantine those not accepted.

    The line that arrived last wins, so lines merged in any order, or twice, give the same table.
    """
    log = CommitLog(lines.sparkSession, root)
    stored = log.read("lines", TRANSACTION_SCHEMA).select("line_id")
    log.commit(store_transactions(classified_once(lines.join(stored, "line_id", "left_anti"), lines.count()), log))
    return log


def classified_once(lines: DataFrame, rows: int) -> DataFrame:
    """Classified transaction lines without capture copies; ``rows`` is about the number of lines, or more."""
    return landing.classify_transaction_lines(landing.distinct_lines(deal(lines, rows, "line_id")))


def store_transactions(classified: DataFrame, log: CommitLog) -> dict[str, str]:
    """Write classified lines once, then the transactions that they change.

    Changed transactions are stored beside the table.  Once they are as many as its rows, the
    table is written whole again, so the rows written in all stay in proportion to the lines.
    """
    folders = store_lines(classified, log, TRANSACTION_COLUMNS)
    written = log.spark.read.schema(TRANSACTION_SCHEMA).option("basePath", folders["lines"]).parquet(folders["lines"])
    new = written.where("accepted").select(*TRANSACTION_COLUMNS)
    n_new = new.count()
    if not n_new:
        return folders
    stored = _transaction_versions(log)
    last_whole = [c["folders"][WHOLE_TABLE] for c in log.commits() if WHOLE_TABLE in c["folders"]][-1:]
    n_stored, n_whole = stored.count(), log.spark.read.parquet(*last_whole).count() if last_whole else 0
    whole = n_new + n_stored - n_whole >= n_whole
    rows, n_rows = (stored.unionByName(new), n_stored + n_new) if whole else (new, n_new)
    table = write_folder(_latest_in_order(rows, n_rows), log.new_folder("transactions"), "bucket")
    return folders | {"transactions": table} | ({WHOLE_TABLE: table} if whole else {})


def _transaction_versions(log: CommitLog) -> DataFrame:
    """The table as last written whole, and all transactions changed since."""
    return log.read("transactions", TABLE_SCHEMA, since=WHOLE_TABLE)


def _latest_in_order(rows: DataFrame, n_rows: int) -> DataFrame:
    """The latest row per ``trans_id``, by bucket, worked out in even parts of bounded size."""
    dealt = rows.withColumn("bucket", bucket_of("trans_id")).repartitionByRange(1 + n_rows // ROWS_PER_PART, "bucket", "trans_id")
    return latest_transactions(dealt, keep=("file", "line_no"), within=("bucket",))


def current_transactions(log: CommitLog) -> DataFrame:
    """The stored table: one row per ``trans_id``."""
    versions = _transaction_versions(log)
    written = [c["folders"] for c in log.commits() if "transactions" in c["folders"]]
    if written and WHOLE_TABLE not in written[-1]:
        versions = _latest_in_order(versions, versions.count())
    return versions.drop("bucket", "file", "line_no")


def latest_transactions(accepted: DataFrame, keep: tuple[str, ...] = (), within: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``trans_id``: the line that arrived last wins.

    Arrival order is ``arrived_at``, then file path, then line number; a
    ``max_by`` inside one grouped aggregation picks the winner, with partial
    aggregation before the shuffle.  ``within`` are columns that follow from ``trans_id``.
    """
    order = F.struct("arrived_at", "file", "line_no", "line_id")
    win = accepted.groupBy(*within, "trans_id").agg(
        F.max_by(
            F.struct("cust_id", "total", "num_items", "description", "line_id", "arrived_at", *keep), order
        ).alias("w")
    )
    return win.select(*within, "trans_id", "w.*")


def ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest ``trans_lines`` into a new table; returns one row per transaction."""
    log = run_ingest_transactions(read_table(spark, folder, "trans_lines"), new_run_dir(spark, "ingest_transactions"))
    return current_transactions(log)


def new_days(dated: DataFrame, log: CommitLog, through: dt.date | None = None) -> list[dt.date]:
    """The landing days (``day``) that the table lacks, up to ``through``, in order."""
    done = log.keys()
    # One row per landing day reaches the driver.
    landed = sorted(r.day for r in dated.select("day").distinct().collect() if r.day)
    return [d for d in landed if str(d) not in done and (through is None or d <= through)]


def day_counts(items: DataFrame, key: str, count: str) -> DataFrame:
    """What some days add to a merged table: ``key, count, last_day`` from one row per item with its ``day``."""
    return items.groupBy(key).agg(F.count(F.lit(1)).alias(count), F.max("day").alias("last_day"))


def run_day_merges(
    lines: DataFrame, root: str, items: Callable[[DataFrame], DataFrame], key: str, count: str
) -> CommitLog:
    """Add the counts of all landing days not merged yet to the table at ``root``.

    ``items`` turns lines into one row per counted item, with ``key`` and
    the lines' ``day``.  However many days are new, the lines are read once
    for the days (one column) and once for their items.  The new counts
    are committed together with the names of their days, so a rerun or a
    restart neither loses nor doubles a day.  :func:`merged_counts` gives
    the table.
    """
    log = CommitLog(lines.sparkSession, root)
    dated = lines.withColumn("day", utc_day("arrived_at"))
    days = new_days(dated, log)
    if days:
        added = day_counts(items(dated.where(F.col("day").isin(days))), key, count)
        log.commit({"added": write_folder(added, log.new_folder("added"))}, keys=map(str, days))
    return log


def merged_counts(log: CommitLog, schema: str, key: str, count: str) -> DataFrame:
    """The merged table: total count per key, and the last day that added to it."""
    return log.read("added", schema).groupBy(key).agg(
        F.sum(count).alias(count), F.max("last_day").alias("last_day")
    )


def run_cell_count_merge(lines: DataFrame, root: str) -> CommitLog:
    """Merge new landing days of point lines; re-delivered '.retry' files do not count."""

    def points(new_lines: DataFrame) -> DataFrame:
        kept = without_redeliveries(new_lines, lines.select("file"))
        return G.assign_cells(landing.parse_points(kept, keep=("day",)))

    return run_day_merges(lines, root, points, "cell_id", "point_count")


def incremental_cell_count_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landing days of ``point_lines`` into a stored per-cell count table."""
    log = run_cell_count_merge(read_table(spark, folder, "point_lines"), new_run_dir(spark, "cell_count_merge"))
    return merged_counts(log, CELL_DELTA_SCHEMA, "cell_id", "point_count")


def run_word_count_merge(lines: DataFrame, root: str) -> CommitLog:
    """Merge new landing days of text lines."""
    return run_day_merges(lines, root, lambda new_lines: W.tokenize(new_lines, keep=("day",)), "word", "count")


def incremental_word_count_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landing days of ``text_lines`` into a stored word-count table."""
    log = run_word_count_merge(read_table(spark, folder, "text_lines"), new_run_dir(spark, "word_count_merge"))
    return merged_counts(log, WORD_DELTA_SCHEMA, "word", "count")
