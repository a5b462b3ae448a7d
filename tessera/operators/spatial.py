"""Spatial analytics over binned points: sampling, quadtree, regions, clusters.

Each operator reduces the points once with a partially aggregated shuffle
and then works on per-cell or per-point aggregates, whose size is bounded
by the grid (or by the distinct coordinates), not by the number of lines.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark import StorageLevel

from tessera.sources.tables import materialize, shared_dir
from tessera.functions.text import bind_columns
from tessera.operators.grid import STANDARD_GRID, Grid, expand_neighbors

_HASH_RANGE = 1 << 53


def uniform_hash(seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1) fixed by the seed and the columns, uniform over rows."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(_HASH_RANGE)).cast("double") / float(_HASH_RANGE)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str = "line_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a hash of the seed and the row's key, so the same seed
    keeps the same rows whatever the partitioning or the rerun.
    """
    return df.where(uniform_hash(seed, key) < fraction)


def sampled_cell_counts(cells: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per-cell counts of a reproducible sample, scaled up by ``1 / fraction``."""
    scale = round(1 / fraction)
    return (
        bernoulli_sample(cells, fraction, seed)
        .groupBy("cell_id")
        .agg(F.count(F.lit(1)).alias("sample_count"))
        .withColumn("est_count", (F.col("sample_count") * scale).cast("long"))
    )


def approx_quantiles(df: DataFrame, col: str, probs: list[float], accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles, one row per probability: ``p, <col>``.

    ``percentile_approx`` keeps a mergeable summary per partition; the rank
    error is at most ``n / accuracy``.
    """
    q = df.agg(F.percentile_approx(col, probs, accuracy).alias("q"))
    return q.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                F.col("q").alias(col),
            )
        )
    )


def quadtree_cells(
    points: DataFrame,
    max_points: int = 10_000,
    origin: int = 1,
    side: int = 10240,
    levels: int = 9,
) -> DataFrame:
    """Adaptive squares: split while a square holds more than ``max_points``.

    Points are counted once per finest square (side ``side >> levels``);
    every coarser square's count is a roll-up of those.  A finest square
    belongs to the first ancestor whose count is within the limit, or to
    itself at the last level.  Columns: ``level, x0, y0, side, point_count``.
    """
    leaf_side = side >> levels
    leaves = (
        points.select(
            F.floor((F.col("x").try_cast("long") - origin) / leaf_side).cast("long").alias("i"),
            F.floor((F.col("y").try_cast("long") - origin) / leaf_side).cast("long").alias("j"),
        )
        .groupBy("i", "j")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    leaves = materialize(leaves, "quadtree-leaves")  # read twice below; the domain bounds their number
    steps = F.array(*[F.lit(level) for level in range(levels + 1)])
    ancestors = leaves.select(
        "i", "j", "n", F.explode(steps).alias("level")
    ).withColumns(
        {
            "ai": F.floor(F.col("i") / F.pow(F.lit(2), levels - F.col("level"))).cast("long"),
            "aj": F.floor(F.col("j") / F.pow(F.lit(2), levels - F.col("level"))).cast("long"),
        }
    )
    node_counts = ancestors.groupBy("level", "ai", "aj").agg(F.sum("n").alias("node_n"))
    with_counts = ancestors.join(node_counts, ["level", "ai", "aj"])
    final_level = with_counts.groupBy("i", "j").agg(
        F.coalesce(
            F.min(F.when(F.col("node_n") <= max_points, F.col("level"))), F.lit(levels)
        ).alias("level")
    )
    finals = (
        final_level.select(
            "level",
            F.floor(F.col("i") / F.pow(F.lit(2), levels - F.col("level"))).cast("long").alias("ai"),
            F.floor(F.col("j") / F.pow(F.lit(2), levels - F.col("level"))).cast("long").alias("aj"),
        )
        .distinct()
        .join(node_counts, ["level", "ai", "aj"])
    )
    sq = F.floor(F.lit(side) / F.pow(F.lit(2), F.col("level"))).cast("long")
    return finals.select(
        F.col("level").cast("int").alias("level"),
        (F.lit(origin) + F.col("ai") * sq).cast("int").alias("x0"),
        (F.lit(origin) + F.col("aj") * sq).cast("int").alias("y0"),
        sq.cast("int").alias("side"),
        F.col("node_n").cast("long").alias("point_count"),
    )


def connected_regions(hot: DataFrame, grid: Grid = STANDARD_GRID, checkpoint: bool = True) -> DataFrame:
    """Label each hot cell with the smallest cell id of its 8-connected region.

    Min-label propagation along hot-to-hot adjacency, alternated with
    pointer jumping (a label takes its own label's label), which shortens
    long chains to logarithmically many rounds.  Each round's labels are
    checkpointed to the shared folder, so lineage stays short and a lost
    executor costs one round.  Input needs ``cell_id, cell_row, cell_col``.
    """
    cells = hot.select("cell_id", "cell_row", "cell_col")
    edges = (
        expand_neighbors(cells, grid.n_rows, grid.n_cols)
        .select("cell_id", "neighbor_id")
        .join(cells.select(F.col("cell_id").alias("neighbor_id")), "neighbor_id", "left_semi")
    )
    if checkpoint:
        edges = edges.checkpoint()
    labels = cells.select("cell_id", F.col("cell_id").alias("label"))
    while True:
        from_neighbors = (
            edges.join(labels.withColumnRenamed("cell_id", "neighbor_id"), "neighbor_id")
            .groupBy("cell_id")
            .agg(F.min("label").alias("nlabel"))
        )
        stepped = labels.join(from_neighbors, "cell_id", "left").select(
            "cell_id", F.least("label", F.coalesce("nlabel", "label")).alias("label")
        )
        jumped = (
            stepped.alias("a")
            .join(stepped.alias("b"), F.col("a.label") == F.col("b.cell_id"), "left")
            .select(
                F.col("a.cell_id").alias("cell_id"),
                F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
            )
        )
        new = jumped.checkpoint() if checkpoint else jumped.persist(StorageLevel.MEMORY_AND_DISK)
        changed = (
            new.join(labels.withColumnRenamed("label", "old"), "cell_id")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            return labels


def hotspot_regions(scores: DataFrame, min_score: float = 3.0, grid: Grid = STANDARD_GRID) -> DataFrame:
    """Hot cells (score at least ``min_score``) grouped into connected regions."""
    hot = scores.where(F.col("score") >= min_score).select(
        "cell_id", "cell_row", "cell_col", "point_count"
    )
    shared_dir(scores.sparkSession)
    hot = hot.checkpoint()  # at most one row per cell; every round below reads it
    labels = connected_regions(hot, grid)
    labelled = hot.join(labels, "cell_id")
    w = Window.partitionBy("label")
    return labelled.select(
        "cell_id",
        F.col("label").alias("region_id"),
        F.count(F.lit(1)).over(w).alias("region_cells"),
        F.sum("point_count").over(w).cast("long").alias("region_points"),
    )


def _squared_distances(centers: list[tuple[float, float]]) -> Column:
    x, y = F.col("x"), F.col("y")
    return F.array(*[(x - cx) * (x - cx) + (y - cy) * (y - cy) for cx, cy in centers])


def _with_nearest(df: DataFrame, centers: list[tuple[float, float]]) -> DataFrame:
    """Add ``near`` = struct(d2, id) of the nearest center; ties go to the lower id.

    The squared distances form one array per row; ``array_position`` of its
    minimum is the first (lowest) index reaching it.
    """
    df = bind_columns(df, {"_d": _squared_distances(centers)})
    best = F.array_min("_d")
    near = F.struct(best.alias("d2"), (F.array_position("_d", best) - 1).cast("int").alias("id"))
    return df.withColumn("near", near).drop("_d")


def _seed_centers(weighted: DataFrame, k: int, seed: int) -> list[tuple[float, float]]:
    """Starting centers from Spark ML's k-means on the weighted points."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    n_points = weighted.count()
    if n_points <= k:  # each point is its own center
        return [(r.x, r.y) for r in weighted.orderBy("x", "y").collect()]
    vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(weighted)
    model = KMeans(k=min(k, n_points), seed=seed, weightCol="w", maxIter=200, tol=1e-6).fit(vectors)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    if len(centers) < k:
        extra = weighted.orderBy(F.xxhash64(F.lit(seed), "x", "y")).limit(k).collect()
        for r in extra:
            if len(centers) >= k:
                break
            if (r.x, r.y) not in centers:
                centers.append((r.x, r.y))
    return centers


_SQUARES = 512  # along the longer side of the points' bounding box


def _squares(points: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Points with the square each lies in, a summary of each occupied square, and their side.

    A summary has the middle ``x, y`` of the square, its number ``n`` of points, the sums ``dx, dy`` of
    their offsets from the middle, and the sum ``dd`` of their squared distances from it.
    """
    ends = [f(c) for f in (F.min, F.max) for c in ("x", "y")]
    x0, y0, x1, y1 = points.agg(*ends).first()
    if x0 is None:
        raise ValueError("no points to cluster")
    side = max(x1 - x0, y1 - y0) / _SQUARES or 1.0
    placed = points.withColumns(
        {"i": F.floor((F.col("x") - x0) / side).cast("int"), "j": F.floor((F.col("y") - y0) / side).cast("int")}
    )
    middle = {"mx": (F.col("i") + 0.5) * side + x0, "my": (F.col("j") + 0.5) * side + y0}
    off_x, off_y = F.col("x") - F.col("mx"), F.col("y") - F.col("my")
    summaries = (
        placed.withColumns(middle).groupBy("i", "j")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(off_x).alias("dx"),
            F.sum(off_y).alias("dy"),
            F.sum(off_x * off_x + off_y * off_y).alias("dd"),
        )
        .withColumns(middle).withColumnsRenamed({"mx": "x", "my": "y"})
    )
    return placed, summaries, side


def _settled_squares(squares: DataFrame, centers: list[tuple[float, float]], reach: float) -> tuple[DataFrame, dict[int, Row]]:
    """Squares in which points can have different nearest centers, and sums over the others by center.

    ``reach`` is how far a point may be from the middle of its square, and a center from its place
    here, together.  The sums are ``n``, and ``dx, dy, dd`` as for squares, but about the center.
    """
    near = _with_nearest(squares.withColumn("_sorted", F.array_sort(_squared_distances(centers))), centers)
    ahead = F.sqrt(F.get("_sorted", 1)) - F.sqrt(F.get("_sorted", 0))
    near = near.withColumn("settled", F.coalesce(ahead > 2 * reach, F.lit(True))).withColumn("id", F.col("near.id"))
    center = F.get(F.array(*[F.struct(F.lit(cx).alias("x"), F.lit(cy).alias("y")) for cx, cy in centers]), F.col("id"))
    n, off_x, off_y = F.col("n"), F.col("x") - center["x"], F.col("y") - center["y"]
    sums = near.where("settled").groupBy("id").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("dx") + n * off_x).alias("dx"),
        F.sum(F.col("dy") + n * off_y).alias("dy"),
        F.sum(F.col("dd") + 2 * (off_x * F.col("dx") + off_y * F.col("dy")) + n * F.col("near.d2")).alias("dd"),
    )
    return near.where("NOT settled").select("i", "j"), {r.id: r for r in sums.collect()}


def kmeans(
    points: DataFrame,
    k: int = 12,
    seed: int = 42,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Lloyd's k-means on 2-D points until the centers stop moving.

    Points are first summed up by small squares, whose number is bounded.
    Starting centers come from Spark ML's weighted k-means (k-means||
    seeding) over the squares.  Exact rounds over all points follow, until
    the assignment is a fixed point.  While no center has moved far, all points of
    most squares keep the same nearest center, so a round takes their sums, and looks at single
    points only in squares between two centers.  The driver sees k rows a round.
    A center left without points is moved
    to the point farthest from its center.  Returns the
    centers used for the final assignment with that assignment's counts and
    sum of squared distances: ``center_id, cx, cy, point_count, sse``.
    """
    stored = points.select("x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    exact = stored.select(F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    placed, summaries, side = _squares(exact)
    squares = summaries.persist(StorageLevel.MEMORY_AND_DISK)
    held = [stored, squares]
    means = squares.select((F.col("x") + F.col("dx") / F.col("n")).alias("x"), (F.col("y") + F.col("dy") / F.col("n")).alias("y"), F.col("n").alias("w"))
    few = squares.count() <= k
    centers = _seed_centers(exact.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w")) if few else means, k, seed)
    slack = radius = side * 0.5**0.5
    before = None
    while True:
        if before is None or max(math.dist(a, b) for a, b in zip(centers, before)) > slack:
            before = list(centers)
            unsettled, settled = _settled_squares(squares, before, 1.001 * (radius + slack))
            if len(held) > 2:
                held.pop().unpersist()
            single = placed.join(F.broadcast(unsettled), ["i", "j"], "left_semi").groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))
            held.append(single.persist(StorageLevel.MEMORY_AND_DISK))
        # Sums about the centers' places before, for both kinds of points.
        near = _with_nearest(held[-1], centers).withColumn("id", F.col("near.id"))
        place = F.get(F.array(*[F.struct(F.lit(cx).alias("x"), F.lit(cy).alias("y")) for cx, cy in before]), F.col("id"))
        sums = near.groupBy("id").agg(
            F.sum("w").alias("n"),
            F.sum(F.col("w") * (F.col("x") - place["x"])).alias("dx"),
            F.sum(F.col("w") * (F.col("y") - place["y"])).alias("dy"),
            F.sum(F.col("w") * F.col("near.d2")).alias("sse"),
        )
        looked_at = {r.id: r for r in sums.collect()}
        stats = {}
        for i, ((cx, cy), (bx, by)) in enumerate(zip(centers, before)):
            n, dx, dy, sse = 0, 0.0, 0.0, 0.0
            if i in settled:
                s = settled[i]
                n, dx, dy = s.n, s.dx, s.dy
                sse = s.dd - 2 * ((cx - bx) * dx + (cy - by) * dy) + n * ((cx - bx) ** 2 + (cy - by) ** 2)
            if i in looked_at:
                s = looked_at[i]
                n, dx, dy, sse = n + s.n, dx + s.dx, dy + s.dy, sse + s.sse
            if n:
                stats[i] = (n, bx + dx / n, by + dy / n, max(sse, 0.0))
        empty = [i for i in range(len(centers)) if i not in stats]
        if empty:
            far = _with_nearest(exact, centers).select("x", "y", "near.d2").distinct().orderBy(F.desc("d2"), "x", "y").limit(len(empty)).collect()
            for i, r in zip(empty, far):
                centers[i] = (r.x, r.y)
            continue
        moved = [stats[i][1:3] for i in range(len(centers))]
        shift = max(abs(a - c) + abs(b - d) for (a, b), (c, d) in zip(moved, centers))
        if shift <= tolerance * max(1.0, max(abs(v) for c in centers for v in c)):
            for df in held:
                df.unpersist()
            rows = [(i, float(cx), float(cy), int(stats[i][0]), float(stats[i][3])) for i, (cx, cy) in enumerate(centers)]
            return points.sparkSession.createDataFrame(
                rows, "center_id int, cx double, cy double, point_count long, sse double"
            )
        centers = moved
