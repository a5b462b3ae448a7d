"""The daily run: load landed files of all three kinds, and account for every line.

Each kind of file has its own stored table and commit log, so a run that was
stopped goes on with the days that a table still lacks.  A day's lines and the
tally of its files are committed together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_day
from tessera.operators import words as W
from tessera.plans import ingest
from tessera.plans.store import CommitLog, write_folder
from tessera.sources.tables import new_run_dir, read_table

SOURCES = ("point_lines", "trans_lines", "text_lines")
TALLY_SCHEMA = "day date, file string, lines bigint, rejected bigint, loaded bigint"


def run_daily_load(tables: dict[str, DataFrame], root: str, through: dt.date | None = None) -> dict[str, CommitLog]:
    """Load every landing day that the stored tables under ``root`` lack.

    ``tables`` holds the landed lines by source (``SOURCES``).  A loaded day is never loaded again, so
    leave out a day on which files still land: ``through`` is the last day to load.  However many days are
    new, each table is written once.  The stored tables are read from the returned logs:
    ``ingest.loaded_points``, ``ingest.current_transactions``, ``ingest.merged_counts`` for words, and
    ``ingest.quarantined`` for rejected lines.
    """
    points = tables["point_lines"]

    def store_points(new: DataFrame, log: CommitLog) -> dict[str, str]:
        # A re-delivery is also left out when its original lands on a later day.
        return ingest.store_points(new, points.select("file"), log)

    def store_transactions(new: DataFrame, log: CommitLog) -> dict[str, str]:
        return ingest.store_transactions(ingest.classified_once(new, new.count()), log)

    def store_words(new: DataFrame, log: CommitLog) -> dict[str, str]:
        added = ingest.day_counts(W.tokenize(new, keep=("day",)), "word", "count")
        return {"added": write_folder(added, log.new_folder("added"))}

    stores = dict(zip(SOURCES, (store_points, store_transactions, store_words)))
    return {source: _load_days(tables[source], f"{root}/{source}", store, through) for source, store in stores.items()}


def _load_days(
    lines: DataFrame, root: str, store: Callable[[DataFrame, CommitLog], dict[str, str]], through: dt.date | None
) -> CommitLog:
    log = CommitLog(lines.sparkSession, root)
    dated = lines.withColumn("day", utc_day("arrived_at"))
    days = ingest.new_days(dated, log, through)
    if days:
        new = dated.where(F.col("day").isin(days))
        folders = store(new, log)
        tally = write_folder(_tally(new, folders.get("lines")), log.new_folder("tally"))
        log.commit(folders | {"tally": tally}, keys=map(str, days))
    return log


def _tally(new: DataFrame, stored: str | None) -> DataFrame:
    """Lines per day and file, and how many of them were rejected and loaded; all, if lines aren't stored one by one."""
    landed = new.groupBy("day", "file").agg(F.count(F.lit(1)).alias("lines"))
    if stored is None:
        return landed.select("*", F.lit(0).cast("long").alias("rejected"), F.col("lines").alias("loaded"))
    schema = "file string, arrived_at timestamp, accepted boolean"
    outcome = (
        new.sparkSession.read.schema(schema).parquet(stored)
        .groupBy(utc_day("arrived_at").alias("day"), "file")
        .agg(F.count_if(~F.col("accepted")).alias("rejected"), F.count_if("accepted").alias("loaded"))
    )
    return landed.join(outcome, ["day", "file"], "left").fillna(0, ["rejected", "loaded"])


def load_report(logs: dict[str, CommitLog]) -> DataFrame:
    """What became of all lines loaded so far: ``day, source, lines, skipped, rejected, loaded``.

    Skipped lines are capture copies, and re-deliveries of point files whose original has landed.
    """
    reports = []
    for source, log in logs.items():
        tally = log.read("tally", TALLY_SCHEMA)
        # Lines of a re-delivery no longer count once its original has landed.
        counted = ingest.without_redeliveries(tally, log.read("files", "file string"))
        landed = tally.groupBy("day").agg(F.sum("lines").alias("lines"))
        outcome = counted.groupBy("day").agg(F.sum("rejected").alias("rejected"), F.sum("loaded").alias("loaded"))
        reports.append(
            landed.join(outcome, "day", "left").fillna(0, ["rejected", "loaded"])
            .select(
                "day", F.lit(source).alias("source"), "lines",
                (F.col("lines") - F.col("rejected") - F.col("loaded")).alias("skipped"), "rejected", "loaded",
            )
        )
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landing days of a folder's three line tables into new stored tables, and report on every day."""
    tables = {source: read_table(spark, folder, source) for source in SOURCES}
    return load_report(run_daily_load(tables, new_run_dir(spark, "daily_load")))
