"""Density-based clusters of points with whole coordinates (DBSCAN), in tiles.

Equal points are merged and weighted first, so the size of all further work is
bounded by the domain and not by the number of lines.  The domain is cut into tiles,
and each task sees one tile with a margin around it as a small dense array.

Core points in one small square are always close enough to each other, so squares
and not points are joined into clusters: at most one link for each pair of squares
nearby.  Squares and links lie across tile borders like anywhere else.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.sources.tables import materialize

TILE_SQUARES = 17  # to a side of a tile
TASKS = 200  # however small the table is, tiles take their time
_BEFORE, _ROW = 2, 32  # squares in the margin before a tile, and room for all squares of a tile in a row
_FOUND = "x int, y int, is_core boolean, near array<long>, links array<long>"


def _offsets(radius: int) -> list[tuple[int, int, int]]:
    """Squared length and steps to every place within ``radius``, nearest first."""
    steps = range(-radius, radius + 1)
    return sorted((dx * dx + dy * dy, dx, dy) for dx in steps for dy in steps if dx * dx + dy * dy <= radius * radius)


def _shifted(area: np.ndarray, dx: int, dy: int, margin: int) -> np.ndarray:
    """What lies (dx, dy) away from each place of ``area`` without its margin."""
    x, y = area.shape
    return area[margin + dx : x - margin + dx, margin + dy : y - margin + dy]


class _Tile:
    """One tile of points as a dense array, with twice the radius around it."""

    def __init__(self, rows: pd.DataFrame, radius: int, least: int):
        self.radius, self.square = radius, _square(radius)
        self.side = self.square * TILE_SQUARES
        self.x0, self.y0 = (int(rows[t].iloc[0]) * self.side for t in ("tile_x", "tile_y"))
        points = np.zeros((self.side + 4 * radius,) * 2, dtype=np.int64)
        points[rows["x"] - self.x0 + 2 * radius, rows["y"] - self.y0 + 2 * radius] = rows["n"]
        # Points within the radius, a column of the disc at a time, from running sums along y.
        sums = np.pad(np.cumsum(points, axis=1), ((0, 0), (1, 0)))
        inner = self.side + 2 * radius
        around = np.zeros((inner, inner), dtype=np.int64)
        for dx in range(-radius, radius + 1):
            reach = math.isqrt(radius * radius - dx * dx)
            column = sums[radius + dx : radius + dx + inner]
            around += column[:, radius + reach + 1 : radius + reach + 1 + inner] - column[:, radius - reach : radius - reach + inner]
        self.core = (around >= least) & (points[radius:-radius, radius:-radius] > 0)
        own = slice(2 * radius, 2 * radius + self.side)
        self.points = points[own, own] > 0

    def square_of(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The square of places within the tile or its margin, numbered within the tile."""
        return (x // self.square + _BEFORE) * _ROW + y // self.square + _BEFORE

    def square_id(self, own: np.ndarray) -> np.ndarray:
        """The same squares, numbered within the domain."""
        column, row = np.divmod(own, _ROW)
        return (column - _BEFORE + self.x0 // self.square) * (1 << 32) + row - _BEFORE + self.y0 // self.square

    def found(self) -> pd.DataFrame:
        """Each point of the tile: whether it is core, and the squares of the nearest core points within the radius.

        One core point of each square also lists the squares that it is linked with.
        """
        radius = self.radius
        x, y = np.nonzero(self.points)
        core = self.core[x + radius, y + radius]
        near: list[list[int]] = [[] for _ in x]
        links: list[list[int]] = [[] for _ in x]
        if self.core.any():
            own = self.square_of(x, y)
            for i, square in zip(np.flatnonzero(core).tolist(), self.square_id(own[core]).tolist(), strict=True):
                near[i] = [square]
            open_points, length = np.flatnonzero(~core), 0
            cx, cy, squares = x[core], y[core], own[core]
            linked = [np.empty(0, dtype=np.int64)]
            for distance, dx, dy in _offsets(radius):
                if distance > length:  # points with a nearer core point are done
                    open_points, length = open_points[[not near[i] for i in open_points.tolist()]], distance
                if len(open_points):
                    hit = open_points[self.core[x[open_points] + dx + radius, y[open_points] + dy + radius]]
                    for i, square in zip(hit.tolist(), self.square_id(self.square_of(x[hit] + dx, y[hit] + dy)).tolist(), strict=True):
                        near[i].append(square)
                if len(cx):
                    joined = self.core[cx + dx + radius, cy + dy + radius]
                    to = self.square_of(cx[joined] + dx, cy[joined] + dy)
                    linked.append(np.unique(squares[joined] * _ROW * _ROW + to))
            first = dict(zip(squares[::-1].tolist(), np.flatnonzero(core)[::-1].tolist(), strict=True))
            pairs = [p.tolist() for p in np.divmod(np.unique(np.concatenate(linked)), _ROW * _ROW)]
            # Squares of this tile that hang together are linked through one of them, which saves long chains.
            root = {square: square for square in first}

            def top(square: int) -> int:
                while root[square] != square:
                    root[square] = square = root[root[square]]
                return square

            for a, b in zip(*pairs, strict=True):
                if b in root:
                    root[top(a)] = top(b)
            ends = {(a, b if b not in root else top(a)) for a, b in zip(*pairs, strict=True)}
            for a, b in ends:
                links[first[a]].append(int(self.square_id(np.int64(b))))
        lists = {name: pd.Series(value, dtype=object) for name, value in (("near", near), ("links", links))}
        return pd.DataFrame({"x": x + self.x0, "y": y + self.y0, "is_core": core} | lists)


def _square(radius: int) -> int:
    """The side of a square in which whole points are never more than ``radius`` apart."""
    return int(radius / math.sqrt(2)) + 1


def density_clusters(points: DataFrame, radius: int = 20, min_points: int = 5, min_share: float = 0.0001) -> DataFrame:
    """``line_id, is_core, cluster_id`` for every point (``line_id, x, y``; coordinates are truncated).

    A point is core if at least ``min_points`` points, and ``min_share`` of all, lie within ``radius``
    of it, itself included.  Core points within ``radius`` of each other share a cluster.  Any
    other point joins that of the nearest core point within ``radius``, the smaller
    cluster_id on equal distance; without one its cluster_id is null.  ``cluster_id`` is the
    smallest line_id among a cluster's core points.
    """
    lines = materialize(
        points.select("line_id", F.col("x").try_cast("int").alias("x"), F.col("y").try_cast("int").alias("y")), "whole-points"
    )
    weighted = materialize(
        lines.groupBy("x", "y").agg(F.count("*").alias("n"), F.min("line_id").alias("first_line")), "weighted-points"
    )
    total = weighted.agg(F.sum("n")).first()[0] or 0
    least = max(min_points, math.ceil(min_share * total - 1e-9))
    side = _square(radius) * TILE_SQUARES

    def tiles(name: str) -> Column:
        first, last = (F.floor((F.col(name) + d) / side) for d in (-2 * radius, 2 * radius))
        return F.explode(F.sequence(first, last)).alias(f"tile_{name}")

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        return _Tile(rows, radius, least).found()

    dealt = weighted.select("x", "y", "n", tiles("x")).select("*", tiles("y"))
    found = materialize(dealt.repartition(TASKS, "tile_x", "tile_y").groupBy("tile_x", "tile_y").applyInPandas(find, _FOUND), "found-points")

    # From here on there are at most as many rows as the domain has squares.
    links = found.select(F.element_at("near", 1).alias("a"), F.explode("links").alias("b"))
    cores = found.filter("is_core").select("x", "y", F.element_at("near", 1).alias("node")).join(weighted, ["x", "y"])
    squares = cores.groupBy("node").agg(F.min("first_line").alias("first_line")).join(
        connected_components(links), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    clusters = squares.groupBy("component").agg(F.min("first_line").alias("cluster_id"))
    named = materialize(squares.join(clusters, "component").select("node", "cluster_id"), "clusters")

    near = found.select("x", "y", F.explode("near").alias("node")).join(named, "node")
    labels = found.select("x", "y", "is_core").join(near.groupBy("x", "y").agg(F.min("cluster_id").alias("cluster_id")), ["x", "y"], "left")
    return lines.join(labels, ["x", "y"]).select("line_id", "is_core", "cluster_id")
