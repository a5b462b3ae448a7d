"""Parsers for landed text lines: 2-D points and five-field transactions.

Each parser comes in two forms.  ``classify_*`` keeps every input row and
adds the parsed columns plus ``reason``, the first validation rule the line
fails (null when it passes), so that accepted rows and quarantined rows are
two filters over one scan.  ``parse_*`` keeps the accepted rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import (
    bind_columns,
    field,
    field_count,
    split_fields,
    strict_double,
    strict_float,
    strict_int,
    trim_control,
)
from tessera.operators.grid import STANDARD_GRID, Grid


def classify_point_lines(lines: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """Add ``x``, ``y`` (32-bit floats) and ``reason`` to every point line.

    A line is '(x,y)' or 'x,y' with optional further fields.  Parentheses are
    deleted, the rest split on ',' with trailing empty fields dropped, and
    the first two fields read as strict decimal numbers.  Reasons, first
    that applies: 'fields' (under two fields), 'number' (not a finite
    32-bit float), 'domain' (truncated coordinate outside the grid).
    """
    parts = F.split(F.translate(F.col("line"), "()", ""), ",", 2)
    df = bind_columns(lines, {"_fx": F.get(parts, 0), "_rest": F.get(parts, 1)})
    df = bind_columns(
        df,
        {
            "_fy": F.substring_index("_rest", ",", 1),
            # At least two fields remain after dropping trailing empty ones
            # when something other than a comma follows the first comma.
            "_two": F.coalesce(F.col("_rest").rlike("[^,]"), F.lit(False)),
        },
    )
    df = bind_columns(df, {"x": strict_float("_fx"), "y": strict_float("_fy")})
    reason = F.when(~F.col("_two"), F.lit("fields")).otherwise(_point_reason(grid))
    return df.withColumn("reason", reason).drop("_fx", "_rest", "_fy", "_two")


def _point_reason(grid: Grid) -> Column:
    tx = F.col("x").try_cast("long")
    ty = F.col("y").try_cast("long")
    inside = tx.between(grid.x_min, grid.x_max) & ty.between(grid.y_min, grid.y_max)
    return F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("number")).when(
        ~F.coalesce(inside, F.lit(False)), F.lit("domain")
    )


def classify_points(points: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """Add ``reason`` to points that are numbers already (``x, y``), as for parsed lines."""
    return points.withColumn("reason", _point_reason(grid))


def _fail_on(reason: Column, what: str) -> Column:
    """A filter that raises on the first row with a reason (kept by Catalyst)."""
    return F.coalesce(
        F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit(f"invalid {what} line: "), reason))),
        F.lit(True),
    )


def parse_points(
    lines: DataFrame, grid: Grid = STANDARD_GRID, keep: tuple[str, ...] = (), on_error: str = "drop"
) -> DataFrame:
    """Valid points only: ``line_id, x, y`` plus any ``keep`` columns.

    ``on_error='drop'`` leaves invalid lines out (see :func:`point_quarantine`);
    ``'fail'`` stops the job at the first one.
    """
    classified = classify_point_lines(lines, grid)
    if on_error == "fail":
        classified = classified.where(_fail_on(F.col("reason"), "point"))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return classified.where(F.col("reason").isNull()).select("line_id", *keep, "x", "y")


def point_quarantine(lines: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """Rejected point lines with the first reason each fails."""
    return (
        classify_point_lines(lines, grid)
        .where(F.col("reason").isNotNull())
        .select("line_id", "file", "line_no", "line", "reason")
    )


def identified_lines(lines: DataFrame) -> DataFrame:
    """Lines with a ``line_id``.  Those read from text files have none: file and number are their id."""
    return lines if "line_id" in lines.columns else lines.withColumn("line_id", F.struct("file", "line_no"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; rows sharing an id are capture copies, equal in every column."""
    return lines.distinct()


def classify_transaction_lines(lines: DataFrame) -> DataFrame:
    """Add the five typed fields, ``n_fields`` and ``reason`` to every line.

    Fields are split on ',' with trailing empty fields dropped; a comma in
    the description truncates it.  ``trans_id`` and ``cust_id`` stay exactly
    as written; ``total`` and ``num_items`` are strict numbers (null when
    not); ``description`` is trimmed of characters up to U+0020.  Reasons,
    first that applies: 'fields' (under five), 'total', 'items', 'customer'
    (empty cust_id).  Only 'fields' stops the parser; the others are the
    stricter acceptance rules of ingestion.
    """
    f = split_fields(F.col("line"))
    df = bind_columns(
        lines,
        {
            "n_fields": field_count(F.col("line")),
            "trans_id": field(f, 1),
            "cust_id": field(f, 2),
            "_total": field(f, 3),
            "_items": field(f, 4),
            "description": trim_control(field(f, 5)),
        },
    )
    df = bind_columns(df, {"total": strict_double("_total"), "num_items": strict_int("_items")})
    reason = (
        F.when(F.col("n_fields") < 5, F.lit("fields"))
        .when(F.col("total").isNull(), F.lit("total"))
        .when(F.col("num_items").isNull(), F.lit("items"))
        .when(F.col("cust_id") == "", F.lit("customer"))
    )
    return df.withColumn("reason", reason).drop("_total", "_items")


def parse_transactions(lines: DataFrame, keep: tuple[str, ...] = (), on_error: str = "drop") -> DataFrame:
    """Parsed rows of lines with at least five fields, one per ``line_id``.

    Columns: ``line_id, trans_id, cust_id, total, num_items, description``
    plus any ``keep`` columns of the landed table.  Parsing happens before
    the de-duplicating shuffle so that only typed columns travel.  With
    ``on_error='fail'`` a line with too few fields stops the job.
    """
    classified = classify_transaction_lines(lines)
    if on_error == "fail":
        short = F.when(F.col("n_fields") < 5, F.lit("fields"))
        classified = classified.where(_fail_on(short, "transaction"))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return distinct_lines(
        classified
        .where(F.col("n_fields") >= 5)
        .select(
            "line_id",
            "trans_id",
            "cust_id",
            "total",
            "num_items",
            "description",
            *keep,
        )
    )


def transaction_quarantine(lines: DataFrame) -> DataFrame:
    """Distinct lines that ingestion rejects, with the first failing rule."""
    return distinct_lines(
        classify_transaction_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "file", "line_no", "line", "reason")
    )


def accepted_transactions(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct lines that pass every ingestion rule."""
    return distinct_lines(
        classify_transaction_lines(lines)
        .where(F.col("reason").isNull())
        .select(
            "line_id",
            "trans_id",
            "cust_id",
            "total",
            "num_items",
            "description",
            *keep,
        )
    )


def raw_transaction_fields(lines: DataFrame) -> DataFrame:
    """Lines with at least five fields, fields 3 and 4 kept as exact text.

    Used by the as-written transaction report, which compares totals as
    text.  ``total`` is the untrimmed text, ``total_value`` its number.
    """
    f = split_fields(F.col("line"))
    return distinct_lines(
        lines.where(field_count(F.col("line")) >= 5).select(
            "line_id",
            field(f, 1).alias("trans_id"),
            field(f, 2).alias("cust_id"),
            field(f, 3).alias("total"),
            strict_double(field(f, 3)).alias("total_value"),
            field(f, 4).alias("num_items"),
            trim_control(field(f, 5)).alias("description"),
        )
    )
