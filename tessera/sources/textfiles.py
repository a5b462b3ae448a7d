"""Scan folders of text files into numbered lines.

Spark's text source splits large files into blocks read by different
tasks, and gives no line numbers.  Each row's block is known from the
hidden ``_metadata`` columns, and rows of one block are read in order by one
task, so a line's number is its position within its block plus the line
counts of the file's earlier blocks.  Only the per-block totals (one row per
block) are aggregated and joined back; adaptive execution broadcasts them
when their measured size allows, so the lines themselves are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import plain_path


def read_lines(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """One row per line of every text file under ``path``: ``file, line_no, line``.

    Lines break at '\\n' only, so a '\\r' before it stays in the line; a
    final line break adds no empty line.  ``file`` is the path relative to
    ``relative_to`` (default ``path``).
    """
    base = plain_path(spark, relative_to or path)
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("block_lines")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        "file_path",
        "block_start",
        "first_row",
        F.coalesce(F.sum("block_lines").over(earlier), F.lit(0)).alias("lines_before"),
    )
    # File paths come as escaped URIs, in which a '+' stands for itself.
    location = F.regexp_replace("file_path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    full = F.url_decode(F.replace(location, F.lit("+"), F.lit("%2B")))
    rel = F.when(full.startswith(base + "/"), F.substr(full, F.lit(len(base) + 2))).otherwise(full)
    return (
        raw.join(offsets, ["file_path", "block_start"])
        .select(
            rel.alias("file"),
            (F.col("row_id") - F.col("first_row") + F.col("lines_before") + 1).cast("int").alias("line_no"),
            "line",
        )
    )
