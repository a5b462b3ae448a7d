import random

import pytest

from tessera.operators.clusters import density_clusters


def brute_force(points, radius, min_points, min_share):
    """Labels by comparing all points with each other."""

    def close(a, b):
        return (points[a][0] - points[b][0]) ** 2 + (points[a][1] - points[b][1]) ** 2

    least = max(min_points, min_share * len(points))
    core = {a for a in points if sum(close(a, b) <= radius**2 for b in points) >= least}
    label = {a: a for a in core}
    changed = True
    while changed:
        changed = False
        for a in core:
            low = min(label[b] for b in core if close(a, b) <= radius**2)
            if low < label[a]:
                label[a], changed = low, True
    for a in points.keys() - core:
        near = [(close(a, b), label[b]) for b in core if close(a, b) <= radius**2]
        label[a] = min(near)[1] if near else None
    return {(a, a in core, label[a]) for a in points}


@pytest.mark.parametrize(("radius", "seed"), [(20, 1), (20, 2), (3, 3)])
def test_clusters_equal_brute_force(spark, radius, seed):
    """Points in chains and clumps across tile borders (at multiples of 255 for radius 20), and loose ones."""
    rng = random.Random(seed)
    places = [(250 + step * radius * 0.6, 255 + rng.uniform(-radius, radius)) for step in range(30)]
    places += [(rng.gauss(508, radius), rng.gauss(500, radius)) for _ in range(80)]
    places += [(rng.uniform(1, 900), rng.uniform(1, 900)) for _ in range(60)]
    places += [(40.9, 40.2)] * 9 + [(40 + radius, 40), (41 + radius, 40)]
    places = [(max(float(x), 1.0), max(float(y), 1.0)) for x, y in places]
    ids = rng.sample(range(1000), len(places))
    rows = spark.createDataFrame([(i, *p) for i, p in zip(ids, places, strict=True)], "line_id long, x float, y float")
    got = {tuple(r) for r in density_clusters(rows, radius, min_points=4, min_share=0.02).collect()}
    whole = {i: (int(x), int(y)) for i, (x, y) in zip(ids, places, strict=True)}
    assert got == brute_force(whole, radius, 4, 0.02)


def test_no_points_and_no_clusters(spark):
    rows = spark.createDataFrame([(1, 5.0, 5.0), (2, 500.0, 5.0)], "line_id long, x float, y float")
    assert {tuple(r) for r in density_clusters(rows).collect()} == {(1, False, None), (2, False, None)}
    assert density_clusters(rows.limit(0)).count() == 0
