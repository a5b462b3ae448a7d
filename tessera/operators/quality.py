"""Data-quality reports over landed lines and parsed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import trim_control
from tessera.sources.tables import deal, materialize

HOUR_MICROS = 3_600_000_000


def duplicate_points(points: DataFrame, rows: int) -> DataFrame:
    """Coordinate pairs given by two or more lines, with their distinct files.

    ``rows`` is about the number of points, or more.  They are counted per file first, so a
    pair that very many lines give reaches one task as a row per file.
    """
    per_file = deal(points.select("x", "y", "file"), rows, "x", "y", "file").groupBy("x", "y", "file").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return (
        deal(per_file, rows, "x", "y").groupBy("x", "y")
        .agg(F.sum("lines").alias("lines"), F.count("file").alias("files"))
        .where(F.col("lines") >= 2)
    )


def late_files(lines: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Files with a line that landed more than ``max_delay_hours`` after its batch time."""
    delay = (F.unix_micros("arrived_at") - F.unix_micros("batch_ts")) / float(HOUR_MICROS)
    return (
        lines.withColumn("delay_h", delay)
        .groupBy("file")
        .agg(
            F.count(F.when(F.col("delay_h") > max_delay_hours, 1)).alias("late_lines"),
            F.count(F.lit(1)).alias("lines"),
            F.max("delay_h").alias("max_delay_hours"),
        )
        .where(F.col("late_lines") > 0)
    )


def file_audit(lines: DataFrame, source: str) -> DataFrame:
    """Per file: rows, distinct ids, highest line number, missing and repeated lines.

    Line numbers are dense, so those present are kept as bits, 64 in a row.  Ids can be
    any numbers; they are counted in parts of bounded size.
    """
    numbers = (
        lines.groupBy("file", F.expr("line_no >> 6").alias("_block"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("line_no").alias("max_line_no"),
            F.expr("bit_count(bit_or(IF(line_no >= 1, 1L << (line_no & 63), 0L)))").alias("present"),
        )
        .select("file", "rows", F.lit(0).cast("long").alias("distinct_ids"), "max_line_no", "present")
    )
    ids = (
        deal(lines.select("file", "line_id"), lines.count(), "file", "line_id")
        .groupBy("file").agg(F.countDistinct("line_id").alias("distinct_ids"))
        .select("file", F.lit(0).alias("rows"), "distinct_ids", F.lit(None).alias("max_line_no"), F.lit(0).alias("present"))
    )
    per_file = numbers.unionByName(ids).groupBy("file").agg(
        *[F.sum(c).alias(c) for c in ("rows", "distinct_ids", "present")], F.max("max_line_no").alias("max_line_no")
    )
    return per_file.select(
        F.lit(source).alias("source"),
        "file",
        F.col("rows").cast("long").alias("rows"),
        F.col("distinct_ids").cast("long").alias("distinct_ids"),
        F.col("max_line_no").cast("int").alias("max_line_no"),
        F.greatest(F.col("max_line_no") - F.col("present"), F.lit(0)).cast("long").alias("missing_lines"),
        (F.col("rows") - F.col("distinct_ids")).cast("long").alias("repeated_rows"),
    )


def id_variants(df: DataFrame, col: str = "cust_id") -> DataFrame:
    """Normal forms (trimmed, upper case) shared by two or more raw ids."""
    norm = F.upper(trim_control(F.col(col)))
    return (
        df.where(F.col(col).isNotNull())
        .withColumn("norm_id", norm)
        .where(F.col("norm_id") != "")
        .groupBy("norm_id")
        .agg(F.countDistinct(col).alias("variants"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("variants") >= 2)
    )


def feed_of(file: str = "file") -> Column:
    """The feed that a file belongs to: its name up to the last '-', or all of it without one."""
    name = F.substring_index(file, "/", -1)
    return F.regexp_replace(name, r"(?s)-[^-]*\z", "")


def overlapping_deliveries(lines: DataFrame, bucket_hours: int = 6) -> DataFrame:
    """Pairs of files of one feed that were under way at the same time.

    A file is under way from its smallest batch_ts to its largest arrived_at.  Files meet in the spans
    of ``bucket_hours`` that both touch, and a pair counts in the one where its overlap
    starts; files of a feed that are far apart are never compared.  ``file_a`` starts first;
    ``overtaken`` says that ``file_b`` started later and ended earlier.
    """
    spans = lines.groupBy("file").agg(F.min("batch_ts").alias("start"), F.max("arrived_at").alias("end"))
    size = bucket_hours * 3600
    bucket = {end: F.floor(F.unix_seconds(end) / size) for end in ("start", "end")}
    dealt = materialize(
        spans.where("start <= end").select(
            feed_of().alias("feed"), "file", "start", "end", F.explode(F.sequence(bucket["start"], bucket["end"])).alias("_bucket")
        ),
        "file-spans",
    )
    a, b = (dealt.select("feed", "_bucket", *[F.col(c).alias(f"{c}_{side}") for c in ("file", "start", "end")]) for side in "ab")
    first = (F.col("start_a") < F.col("start_b")) | ((F.col("start_a") == F.col("start_b")) & (F.col("file_a") < F.col("file_b")))
    together = a.join(b, ["feed", "_bucket"]).where(first & (F.col("start_b") <= F.col("end_a")))
    return together.where(F.floor(F.unix_seconds("start_b") / size) == F.col("_bucket")).select(
        "feed",
        "file_a",
        "file_b",
        F.col("start_b").alias("overlap_start"),
        F.least("end_a", "end_b").alias("overlap_end"),
        ((F.col("start_b") > F.col("start_a")) & (F.col("end_b") < F.col("end_a"))).alias("overtaken"),
    )
