import numpy as np
from pyspark.sql import functions as F

from tessera.operators import grid as G
from tessera.operators import spatial as S


def test_kmeans_is_a_fixed_point(spark):
    rng = np.random.default_rng(7)
    pts = np.concatenate([rng.normal(c, 30, size=(200, 2)) for c in [(1000, 1000), (5000, 5000), (9000, 2000)]])
    pts = np.round(pts)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "x double, y double")
    res = S.kmeans(df, k=3, seed=1).orderBy("center_id").collect()
    centers = np.array([(r.cx, r.cy) for r in res])
    d2 = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assign = d2.argmin(axis=1)
    for i, r in enumerate(res):
        mine = pts[assign == i]
        assert len(mine) == r.point_count > 0
        assert abs(((mine - centers[i]) ** 2).sum() - r.sse) <= 1e-6 * max(1.0, r.sse)
        assert np.allclose(mine.mean(axis=0), centers[i], atol=1e-6)


def test_kmeans_rounds_look_at_few_single_points(spark):
    """Evenly spread points: most squares have one nearest center, also after it moved a little."""
    rng = np.random.default_rng(8)
    pts, centers = rng.uniform(0, 1000, size=(20_000, 2)), [(200.0, 300.0), (700.0, 250.0), (500.0, 800.0)]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "x double, y double")
    placed, squares, side = S._squares(df)
    unsettled, sums = S._settled_squares(squares, centers, 2 * side)
    single = np.array(placed.join(unsettled, ["i", "j"], "left_semi").select("x", "y").collect())
    assert 0 < len(single) < len(pts) / 20
    rest = np.array(sorted(set(map(tuple, pts)) - set(map(tuple, single))))
    for dx, dy in ((0, 0), (side / 2, -side / 2)):
        moved = np.array(centers) + [(dx, dy), (0, 0), (-dx, dy)]
        nearest = ((rest[:, None, :] - moved[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        for i, center in enumerate(centers):
            off = rest[nearest == i] - center
            assert sums[i].n == len(off) and np.allclose(off.sum(axis=0), (sums[i].dx, sums[i].dy))
            assert np.isclose((off**2).sum(), sums[i].dd)


def test_quadtree_laws(spark):
    rows = [(float(x), float(y)) for x in range(1, 400, 3) for y in range(1, 400, 3)] + [(5.0, 5.0)] * 50
    df = spark.createDataFrame(rows, "x float, y float")
    sq = S.quadtree_cells(df, max_points=100).collect()
    assert sum(r.point_count for r in sq) == len(rows)
    boxes = [(r.x0, r.y0, r.side) for r in sq]
    for i, (ax, ay, asd) in enumerate(boxes):
        for bx, by, bsd in boxes[i + 1:]:
            assert ax + asd <= bx or bx + bsd <= ax or ay + asd <= by or by + bsd <= ay
    assert all(r.point_count <= 100 or r.side == 20 for r in sq)


def test_regions_partition_hot_cells(spark):
    # Two diagonal-touching hot cells form one region; a far one is alone.
    scores = spark.createDataFrame(
        [(1, 5.0, 3), (502, 4.0, 2), (1000, 3.5, 7), (2000, 1.0, 1)],
        "cell_id long, score double, point_count long",
    ).withColumns(
        {"cell_row": F.floor((F.col("cell_id") - 1) / 500).cast("long"), "cell_col": (F.col("cell_id") - 1) % 500}
    )
    got = {r.cell_id: (r.region_id, r.region_cells, r.region_points) for r in S.hotspot_regions(scores, 3.0).collect()}
    assert got == {1: (1, 2, 5), 502: (1, 2, 5), 1000: (1000, 1, 7)}


def test_sample_is_reproducible(spark):
    df = spark.range(20000).withColumnRenamed("id", "line_id")
    a = S.bernoulli_sample(df, 0.01, 42).select("line_id")
    b = S.bernoulli_sample(df.repartition(7), 0.01, 42).select("line_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert abs(a.count() - 200) <= 6 * (0.0099 * 20000) ** 0.5


def test_layout_grid_one_matches_standard(spark, data_dir):
    from tessera.plans import points as P

    multi = P.density_report_multi_grid(spark, data_dir).where("grid_id = 1").orderBy("rank")
    top = P.top_k_cells(spark, data_dir).orderBy("rank").limit(10)
    assert [r.cell_id for r in multi.collect()] == [r.cell_id for r in top.collect()]
    cov = {r.grid_id: r for r in P.grid_coverage(spark, data_dir).collect()}
    assert cov[1].n_cells == 250000 and cov[1].points_out == 0
    assert G.Grid(1, 9995, 11, 10000, 30).n_cells == cov[7].n_cells


def test_kmeans_with_fewer_points_than_centers(spark):
    points = spark.createDataFrame([(5.0, 5.0)] * 3, "x double, y double")
    assert [tuple(r) for r in S.kmeans(points, k=12).collect()] == [(0, 5.0, 5.0, 3, 0.0)]
