"""Grid density: bin points into square cells and score cells against neighbors.

Cells are numbered 1-based, row-major from the top-left corner: the row
grows as y falls.  A cell's neighbors touch it by side or corner without
wrap-around.  Its relative density is its point count over the mean count
of its neighbors, empty neighbors included.

Every operator aggregates before it expands: points become per-cell counts
in one partially aggregated shuffle, and only the (at most one per cell)
counts are scattered to their neighbors.  The work after the first
aggregation is bounded by the number of cells, not the number of points.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import plain_double_text

# Broadcast the neighbor pairs of the top cells only below this many pairs.
MAX_BROADCAST_PAIRS = 2_000_000


@dataclass(frozen=True)
class Grid:
    """A rectangle of square cells; the last row and column may be partial."""

    x_min: int = 1
    x_max: int = 10000
    y_min: int = 1
    y_max: int = 10000
    cell_size: int = 20

    @property
    def n_cols(self) -> int:
        return math.ceil((self.x_max - self.x_min + 1) / self.cell_size)

    @property
    def n_rows(self) -> int:
        return math.ceil((self.y_max - self.y_min + 1) / self.cell_size)

    @property
    def n_cells(self) -> int:
        return self.n_cols * self.n_rows


STANDARD_GRID = Grid()

# The eight (row, column) steps to a touching cell.
NEIGHBOR_OFFSETS = [(-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)]


def _offsets(include_self: bool) -> Column:
    steps = ([(0, 0)] if include_self else []) + NEIGHBOR_OFFSETS
    return F.array(
        *[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr, dc in steps]
    )


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _floor_div(a: Column, b: Column | int) -> Column:
    return F.floor(a / b).cast("long")


def bin_columns(
    x: Column, y: Column, x_min, x_max, y_min, y_max, cell_size, n_cols
) -> dict[str, Column]:
    """Cell row, column and id of a point; all null when it lies outside.

    Grid parameters may be Python ints or columns, so one expression bins a
    point into several layouts at once.
    """
    tx = x.try_cast("long")
    ty = y.try_cast("long")
    lit = _as_col
    inside = tx.between(lit(x_min), lit(x_max)) & ty.between(lit(y_min), lit(y_max))
    col = F.when(inside, _floor_div(tx - lit(x_min), lit(cell_size)))
    row = F.when(inside, _floor_div(lit(y_max) - ty, lit(cell_size)))
    return {
        "cell_row": row,
        "cell_col": col,
        "cell_id": row * lit(n_cols) + col + 1,
    }


def assign_cells(points: DataFrame, grid: Grid = STANDARD_GRID, x: str = "x", y: str = "y") -> DataFrame:
    """Add ``cell_row, cell_col, cell_id``; points outside the grid are dropped."""
    cols = bin_columns(
        F.col(x), F.col(y), grid.x_min, grid.x_max, grid.y_min, grid.y_max, grid.cell_size, grid.n_cols
    )
    return points.withColumns(cols).where(F.col("cell_id").isNotNull())


def row_and_column(n_cols: Column | int) -> dict[str, Column]:
    """Row and column of a cell from its id."""
    n = n_cols if isinstance(n_cols, Column) else F.lit(n_cols)
    return {
        "cell_row": _floor_div(F.col("cell_id") - 1, n),
        "cell_col": (F.col("cell_id") - 1) % n,
    }


def cell_counts(cells: DataFrame, grid: Grid = STANDARD_GRID, keys: tuple[str, ...] = ()) -> DataFrame:
    """Points per occupied cell: ``cell_id, cell_row, cell_col, point_count``.

    Groups on the id alone (partial aggregation absorbs hot cells before the
    shuffle) and derives row and column afterwards.
    """
    return (
        cells.groupBy(*keys, "cell_id")
        .agg(F.count(F.lit(1)).alias("point_count"))
        .withColumns(row_and_column(grid.n_cols))
        .select(*keys, "cell_id", "cell_row", "cell_col", "point_count")
    )


def neighbor_count(row: Column, col: Column, n_rows, n_cols) -> Column:
    """Number of cells touching (row, col): 3 at a corner, 5 on an edge, 8 inside.

    Also right for grids one cell wide (1 or 2) and a single cell (0).
    """
    nr = n_rows if isinstance(n_rows, Column) else F.lit(n_rows)
    nc = n_cols if isinstance(n_cols, Column) else F.lit(n_cols)
    rows = F.least(row + 1, nr - 1) - F.greatest(row - 1, F.lit(0)) + 1
    cols = F.least(col + 1, nc - 1) - F.greatest(col - 1, F.lit(0)) + 1
    return (rows * cols - 1).cast("int")


def expand_neighbors(
    cells: DataFrame,
    n_rows,
    n_cols,
    include_self: bool = False,
    skip_lower_row_from: int | None = None,
) -> DataFrame:
    """One row per cell and touching cell, clipped at the borders.

    Adds ``neighbor_row, neighbor_col, neighbor_id`` and ``is_self``.  With
    ``skip_lower_row_from``, cells whose id is at least that value lose the
    row below them (the faulty border test of the original job).
    """
    nr = n_rows if isinstance(n_rows, Column) else F.lit(n_rows)
    nc = n_cols if isinstance(n_cols, Column) else F.lit(n_cols)
    out = cells.select("*", F.inline(_offsets(include_self)))
    nrow = F.col("cell_row") + F.col("dr")
    ncol = F.col("cell_col") + F.col("dc")
    keep = nrow.between(F.lit(0), nr - 1) & ncol.between(F.lit(0), nc - 1)
    if skip_lower_row_from is not None:
        keep = keep & ~((F.col("cell_id") >= skip_lower_row_from) & (F.col("dr") == 1))
    return (
        out.where(keep)
        .withColumns(
            {
                "neighbor_row": nrow,
                "neighbor_col": ncol,
                "neighbor_id": nrow * nc + ncol + 1,
                "is_self": (F.col("dr") == 0) & (F.col("dc") == 0),
            }
        )
        .drop("dr", "dc")
    )


def neighbor_cells(counts: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """Every occupied cell with each of its 3, 5 or 8 neighbors."""
    return expand_neighbors(counts, grid.n_rows, grid.n_cols).select("cell_id", "neighbor_id")


def scatter_totals(counts: DataFrame, n_rows, n_cols, keys: tuple[str, ...] = ()) -> DataFrame:
    """Own count and neighbor sum for every occupied cell or neighbor of one.

    Each occupied cell sends its count to itself and to its neighbors; one
    grouped sum collects both totals.  No self-join and no dense grid.
    """
    nc = n_cols if isinstance(n_cols, Column) else F.lit(n_cols)
    sent = expand_neighbors(counts, n_rows, n_cols, include_self=True)
    return (
        sent.groupBy(*keys, F.col("neighbor_id").alias("cell_id"))
        .agg(
            F.sum(F.when(F.col("is_self"), F.col("point_count")).otherwise(0)).alias("point_count"),
            F.sum(F.when(~F.col("is_self"), F.col("point_count")).otherwise(0)).alias("neighbor_sum"),
        )
        .withColumns(row_and_column(nc))
    )


def neighborhood_totals(counts: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """``cell_id, cell_row, cell_col, point_count, neighbor_sum`` per touched cell."""
    return scatter_totals(counts, grid.n_rows, grid.n_cols).select(
        "cell_id",
        "cell_row",
        "cell_col",
        F.col("point_count").cast("long").alias("point_count"),
        F.col("neighbor_sum").cast("long").alias("neighbor_sum"),
    )


def score_columns(n_rows, n_cols, float32: bool = False) -> dict[str, Column]:
    nbr = neighbor_count(F.col("cell_row"), F.col("cell_col"), n_rows, n_cols)
    if float32:
        # The original job's arithmetic: the neighbor mean and the ratio
        # are each rounded to a 32-bit float.
        mean = F.try_divide(F.col("neighbor_sum").cast("float"), nbr).cast("float")
        score = F.try_divide(F.col("point_count").cast("float"), mean).cast("float").cast("double")
    else:
        score = F.try_divide(
            (F.col("point_count") * nbr).cast("double"), F.col("neighbor_sum").cast("double")
        )
    return {"neighbor_count": nbr, "score": score}


def relative_density(totals: DataFrame, grid: Grid = STANDARD_GRID, float32: bool = False) -> DataFrame:
    """Score cells with at least one occupied neighbor.

    ``score = point_count * neighbor_count / neighbor_sum`` as one division
    of exact integers in double precision, so equal ratios tie exactly; an
    occupied cell with no occupied neighbor gets no row.  ``float32=True``
    reproduces the original 32-bit arithmetic instead.
    """
    return (
        totals.where(F.col("neighbor_sum") > 0)
        .withColumns(score_columns(grid.n_rows, grid.n_cols, float32))
        .select(
            "cell_id",
            "cell_row",
            "cell_col",
            "point_count",
            "neighbor_sum",
            "neighbor_count",
            "score",
        )
    )


def top_k_cells(scores: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best scores, ties by ascending cell id: ``rank, cell_id, score``.

    ``orderBy + limit`` plans as TakeOrderedAndProject: each partition keeps
    its own k best, so only k rows per partition reach the final merge.
    """
    order = [F.desc("score"), F.asc("cell_id")]
    top = scores.select("cell_id", "score").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "cell_id", "score"
    )


def _broadcast_if(df: DataFrame, rows_bound: int) -> DataFrame:
    return F.broadcast(df) if rows_bound <= MAX_BROADCAST_PAIRS else df


def neighbor_scores(
    top: DataFrame,
    scores: DataFrame,
    grid: Grid = STANDARD_GRID,
    k: int = 100,
    skip_lower_row_from: int | None = None,
) -> DataFrame:
    """Each top cell's scored neighbors: ``cell_id, neighbor_id, score``.

    The top cells' neighbor list has at most ``8 * k`` rows, a bound fixed by
    ``k``; it is broadcast when that bound is small, so the scores are
    matched in place without being shuffled.
    """
    pairs = expand_neighbors(
        top.select("cell_id").withColumns(row_and_column(grid.n_cols)),
        grid.n_rows,
        grid.n_cols,
        skip_lower_row_from=skip_lower_row_from,
    ).select("cell_id", "neighbor_id")
    return _broadcast_if(pairs, 8 * k).join(
        scores.select(F.col("cell_id").alias("neighbor_id"), "score"), "neighbor_id"
    ).select("cell_id", "neighbor_id", "score")


def neighbors_text(neighbors: Column, number_text: Callable[[Column], Column] = plain_double_text) -> Column:
    """'{id:score};{id:score}', scores as ``number_text`` writes them."""
    items = F.transform(
        neighbors,
        lambda n: F.concat(
            F.lit("{"),
            n["neighbor_id"].cast("string"),
            F.lit(":"),
            number_text(n["score"]),
            F.lit("}"),
        ),
    )
    return F.array_join(items, ";")


def neighbor_report(pairs: DataFrame, number_text: Callable[[Column], Column] = plain_double_text) -> DataFrame:
    """One row per top cell: its scored neighbors by ascending id, and as text."""
    grouped = pairs.groupBy("cell_id").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("neighbor_id"), F.col("score")))
        ).alias("neighbors")
    )
    return grouped.withColumn("neighbors_text", neighbors_text(F.col("neighbors"), number_text))


def density_result(top: DataFrame, report: DataFrame) -> DataFrame:
    """Top cells with their neighbor lists (empty when none is scored)."""
    empty = F.array().cast("array<struct<neighbor_id:bigint,score:double>>")
    return (
        top.join(report.select("cell_id", "neighbors"), "cell_id", "left")
        .select("rank", "cell_id", "score", F.coalesce("neighbors", empty).alias("neighbors"))
        .orderBy("rank")
    )


def isolated_cells(totals: DataFrame) -> DataFrame:
    """Occupied cells whose neighbors are all empty (they get no score)."""
    return totals.where((F.col("point_count") > 0) & (F.col("neighbor_sum") == 0)).select(
        "cell_id", "cell_row", "cell_col", "point_count"
    )


def cell_count_histogram(counts: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """Cells per point count over the whole grid, empty cells as count 0."""
    occupied = counts.groupBy("point_count").agg(F.count(F.lit(1)).alias("cells"))
    empty = counts.agg((F.lit(grid.n_cells) - F.count(F.lit(1))).alias("cells")).select(
        F.lit(0).cast("long").alias("point_count"), "cells"
    )
    return occupied.unionByName(empty.where(F.col("cells") > 0))


def hot_blocks(totals: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` cells with the most points in their 3 x 3 block."""
    blocks = totals.withColumn("block_sum", F.col("point_count") + F.col("neighbor_sum"))
    order = [F.desc("block_sum"), F.asc("cell_id")]
    top = blocks.select("cell_id", "block_sum", "point_count").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cell_id",
        "block_sum",
        "point_count",
    )
