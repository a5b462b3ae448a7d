"""Places of rows within large groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_rank(
    rows: DataFrame, group: list[str], part: str, order: list[str | Column], name: str, counted: DataFrame | None = None
) -> DataFrame:
    """Add ``name``: the place of each row (from 0) in its group by ``part``, then ``order``.

    Rows are ranked within each value of ``part``, and shifted by the rows of
    the parts before it, so a task only ever sorts one part.  ``group`` and
    ``part`` must not be null, and ``rows`` must not change when it is read twice.
    If ``group`` and ``part`` are costly to work out, give a stored table of them as ``counted``.
    """
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        (rows if counted is None else counted).groupBy(*group, part).agg(F.count("*").alias("_rows"))
        .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .drop("_rows")
    )
    within = Window.partitionBy(*group, part).orderBy(*order)
    return (
        rows.withColumn(name, F.row_number().over(within) - 1)
        .join(starts, [*group, part])
        .withColumn(name, F.col(name) + F.col("_start"))
        .drop("_start")
    )
