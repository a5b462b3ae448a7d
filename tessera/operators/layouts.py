"""Several grid layouts at once: coverage and relative density per layout.

The layouts come from a small configuration table.  Its rows are checked
against a fixed bound and turned into a literal array, so each point is
binned into every layout by one generator in the scan stage (no join, no
Cartesian product); per-layout cell counts are then partially aggregated
before the only large shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.grid import bin_columns, scatter_totals, score_columns

# Layout tables larger than this are refused rather than inlined.
MAX_LAYOUTS = 10_000

LAYOUT_COLUMNS = ("grid_id", "x_min", "x_max", "y_min", "y_max", "cell_size")


def layouts_literal(grids: DataFrame) -> Column:
    """The layout table as an array literal of structs, with derived sizes."""
    n = grids.count()
    if n > MAX_LAYOUTS:
        raise ValueError(f"{n} grid layouts exceed the bound of {MAX_LAYOUTS}")
    rows = grids.select(*LAYOUT_COLUMNS).collect()
    structs = []
    for r in rows:
        n_cols = -(-(r.x_max - r.x_min + 1) // r.cell_size)
        n_rows = -(-(r.y_max - r.y_min + 1) // r.cell_size)
        structs.append(
            F.struct(
                F.lit(r.grid_id).cast("long").alias("grid_id"),
                F.lit(r.x_min).cast("long").alias("x_min"),
                F.lit(r.x_max).cast("long").alias("x_max"),
                F.lit(r.y_min).cast("long").alias("y_min"),
                F.lit(r.y_max).cast("long").alias("y_max"),
                F.lit(r.cell_size).cast("long").alias("cell_size"),
                F.lit(n_cols).cast("long").alias("n_cols"),
                F.lit(n_rows).cast("long").alias("n_rows"),
            )
        )
    if not structs:
        return F.array().cast(
            "array<struct<grid_id:bigint,x_min:bigint,x_max:bigint,y_min:bigint,"
            "y_max:bigint,cell_size:bigint,n_cols:bigint,n_rows:bigint>>"
        )
    return F.array(*structs)


def bin_all_layouts(points: DataFrame, grids: DataFrame) -> DataFrame:
    """One row per point and layout: layout columns and ``cell_id`` (null outside)."""
    exploded = points.select("x", "y", F.inline(layouts_literal(grids)))
    cols = bin_columns(
        F.col("x"),
        F.col("y"),
        F.col("x_min"),
        F.col("x_max"),
        F.col("y_min"),
        F.col("y_max"),
        F.col("cell_size"),
        F.col("n_cols"),
    )
    return exploded.select("grid_id", "n_rows", "n_cols", cols["cell_id"].alias("cell_id"))


def grid_coverage(points: DataFrame, grids: DataFrame) -> DataFrame:
    """Per layout: cells, occupied cells, and valid points inside and outside."""
    per_cell = (
        bin_all_layouts(points, grids)
        .groupBy("grid_id", "n_rows", "n_cols", "cell_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    covered = per_cell.groupBy("grid_id").agg(
        F.count("cell_id").alias("occupied_cells"),
        F.coalesce(F.sum(F.when(F.col("cell_id").isNotNull(), F.col("n"))), F.lit(0)).alias("points_in"),
        F.coalesce(F.sum(F.when(F.col("cell_id").isNull(), F.col("n"))), F.lit(0)).alias("points_out"),
    )
    sizes = grids.select(
        F.col("grid_id").cast("long").alias("grid_id"),
        (
            F.ceil((F.col("x_max") - F.col("x_min") + 1) / F.col("cell_size"))
            * F.ceil((F.col("y_max") - F.col("y_min") + 1) / F.col("cell_size"))
        ).cast("long").alias("n_cells"),
    )
    return sizes.join(covered, "grid_id", "left").select(
        "grid_id",
        "n_cells",
        F.coalesce("occupied_cells", F.lit(0)).cast("long").alias("occupied_cells"),
        F.coalesce("points_in", F.lit(0)).cast("long").alias("points_in"),
        F.coalesce("points_out", F.lit(0)).cast("long").alias("points_out"),
    )


def layout_scores(points: DataFrame, grids: DataFrame) -> DataFrame:
    """Relative density of every scored cell of every layout."""
    counts = (
        bin_all_layouts(points, grids)
        .where(F.col("cell_id").isNotNull())
        .groupBy("grid_id", "n_rows", "n_cols", "cell_id")
        .agg(F.count(F.lit(1)).alias("point_count"))
        .withColumns(
            {
                "cell_row": F.floor((F.col("cell_id") - 1) / F.col("n_cols")).cast("long"),
                "cell_col": (F.col("cell_id") - 1) % F.col("n_cols"),
            }
        )
    )
    totals = scatter_totals(
        counts, F.col("n_rows"), F.col("n_cols"), keys=("grid_id", "n_rows", "n_cols")
    )
    return (
        totals.where(F.col("neighbor_sum") > 0)
        .withColumns(score_columns(F.col("n_rows"), F.col("n_cols")))
    )


def top_cells_per_layout(points: DataFrame, grids: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-scoring cells of each layout.

    ``row_number() <= k`` over a window per layout plans with a partial
    group limit before the shuffle, so each task forwards at most ``k``
    rows per layout however many cells a layout has.
    """
    w = Window.partitionBy("grid_id").orderBy(F.desc("score"), F.asc("cell_id"))
    return (
        layout_scores(points, grids)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(
            "grid_id",
            "rank",
            "cell_id",
            F.col("point_count").cast("long").alias("point_count"),
            F.col("neighbor_sum").cast("long").alias("neighbor_sum"),
            "score",
        )
    )
