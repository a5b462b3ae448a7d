"""Report files in the original job's text formats.

Both sinks write with mode ``errorifexists``: saving to an existing folder
fails rather than mixing runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tessera.functions.text import java_double_text


def _value_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return java_double_text(F.col(name).cast("double"))
    return F.col(name).cast("string")


def row_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    """'[v1,v2,...]' of a row, values in column order, null as 'null'."""
    parts = [F.coalesce(_value_text(df, c), F.lit("null")) for c in (columns or df.columns)]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def pair_text(df: DataFrame, key: str, value: str) -> Column:
    """'(key,value)' of a row, without quoting or escaping."""
    return F.concat(
        F.lit("("),
        F.coalesce(_value_text(df, key), F.lit("null")),
        F.lit(","),
        F.coalesce(_value_text(df, value), F.lit("null")),
        F.lit(")"),
    )


def write_lines(lines: DataFrame, path: str, single_file: bool = False, order_by: list[str] | None = None) -> None:
    """Write the ``line`` column as text.

    ``single_file`` gathers the lines into one file with ``repartition(1)``,
    which keeps the stages above it parallel (``coalesce(1)`` would not);
    ``order_by`` then fixes the line order.  One file suits small reports;
    large outputs should stay spread over many files.
    """
    out = lines
    if single_file or order_by:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    out.select("line").write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_rows(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Save rows as one file of '[v1,v2,...]' lines."""
    lines = df.select(*(order_by or []), row_text(df).alias("line"))
    write_lines(lines, path, single_file=True, order_by=order_by)


def write_pairs(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    single_file: bool = False,
    order_by: list[str] | None = None,
) -> None:
    """Save rows as '(key,value)' lines, as one file or many."""
    lines = df.select(*(order_by or []), pair_text(df, key, value).alias("line"))
    write_lines(lines, path, single_file=single_file, order_by=order_by)


def read_saved_lines(spark, path: str) -> DataFrame:
    """Read back saved report lines as a ``line`` column."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
