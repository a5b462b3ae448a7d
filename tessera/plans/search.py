"""A stored index of text lines: for each word, the files and lines that hold it.

The index is written in order of words.  Parquet keeps the smallest and largest word of
every file and row group, so a search reads little more than the entries of its own words.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_day
from tessera.operators import words as W
from tessera.plans.ingest import new_days
from tessera.plans.store import CommitLog, write_folder
from tessera.sources.tables import new_run_dir, read_table

ENTRY_SCHEMA = "word string, file string, count bigint, line_nos array<int>"


def index_entries(lines: DataFrame) -> DataFrame:
    """``word, file, count, line_nos`` from lines with ``file`` and ``line_no``.

    Words are normalized, so case, composition and surrounding punctuation do not
    matter.  ``line_nos`` are the lines that hold the word, each once, ascending.
    """
    words = W.normalized_words(lines, keep=("file", "line_no"))
    return words.groupBy("word", "file").agg(
        F.count(F.lit(1)).alias("count"), F.array_sort(F.collect_set("line_no")).alias("line_nos")
    )


def run_search_index(lines: DataFrame, root: str, through: dt.date | None = None) -> CommitLog:
    """Add the landing days that the index at ``root`` lacks, up to ``through``, in one commit."""
    log = CommitLog(lines.sparkSession, root)
    dated = lines.withColumn("day", utc_day("arrived_at"))
    days = new_days(dated, log, through)
    if days:
        entries = index_entries(dated.where(F.col("day").isin(days)))
        # Files join words in the order, so that a frequent word is written by many tasks.
        ordered = entries.repartitionByRange("word", "file").sortWithinPartitions("word", "file")
        log.commit({"entries": write_folder(ordered, log.new_folder("entries"))}, keys=map(str, days))
    return log


def search_index(log: CommitLog) -> DataFrame:
    """The whole index: one row per word and file, also for files that landed over several days."""
    return log.read("entries", ENTRY_SCHEMA).groupBy("word", "file").agg(
        F.sum("count").alias("count"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("line_nos")))).alias("line_nos"),
    )


def search(log: CommitLog, query: str) -> DataFrame:
    """``file, line_no`` of every line that holds all words of ``query``, in any order.

    The query's words are formed like those of the text; without any, nothing is found.
    """
    asked = log.spark.createDataFrame([(query,)], "line string")
    words = [r.word for r in W.normalized_words(asked).distinct().collect()]
    if not words:
        return log.spark.createDataFrame([], "file string, line_no int")
    per_file = search_index(log).where(F.col("word").isin(words)).groupBy("file").agg(F.collect_list("line_nos").alias("lists"))
    shared = F.reduce("lists", F.get("lists", F.lit(0)), F.array_intersect)
    return per_file.where(F.size("lists") == len(words)).select("file", F.explode(shared).alias("line_no"))


def text_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index the folder's ``text_lines`` in a new stored table, and return the index."""
    return search_index(run_search_index(read_table(spark, folder, "text_lines"), new_run_dir(spark, "text_search_index")))
