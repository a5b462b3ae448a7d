"""Seeded uniform point generator, as a distributed Spark job.

Each coordinate is a hash of the seed, the axis and the row id, so the
points do not depend on partitioning or on how many tasks produce them,
and any slice of ids can be regenerated alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Mean text length of an 'x,y' line with both values uniform in 1..10000,
# line break included, and the row step the size target is rounded to.
MEAN_LINE_BYTES = 9.78
ROW_STEP = 500_000


def _axis(seed: int, axis: str, lo: int, hi: int) -> Column:
    key = F.concat(F.lit(f"{seed}:{axis}:"), F.col("id").cast("string"))
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return (h % (hi - lo + 1) + lo).cast("int")


def generate_points(
    spark: SparkSession,
    n: int | None = None,
    target_bytes: int = 100 * 2**20,
    lo: int = 1,
    hi: int = 10000,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """``point_id, x, y``: uniform integer points with inclusive bounds.

    With ``n`` omitted, enough rows for ``target_bytes`` of 'x,y' text,
    rounded up to a multiple of 500,000 rows.  Duplicates are allowed.
    """
    if n is None:
        n = math.ceil(target_bytes / MEAN_LINE_BYTES / ROW_STEP) * ROW_STEP
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    return ids.select(
        F.col("id").alias("point_id"), _axis(seed, "x", lo, hi).alias("x"), _axis(seed, "y", lo, hi).alias("y")
    )


def point_text(points: DataFrame) -> DataFrame:
    """The points as landed text lines 'x,y' in a ``line`` column."""
    return points.select(F.concat_ws(",", F.col("x").cast("string"), F.col("y").cast("string")).alias("line"))
