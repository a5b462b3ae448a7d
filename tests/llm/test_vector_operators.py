"""Vector operators against brute force, with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.vector_dedup import duplicate_vectors
from tessera.llm.vector_search import nearest


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(3)
    v = draw.standard_normal((300, 16))
    v[100:140] = v[0] + 0.02 * draw.standard_normal((40, 16))
    v[141] = v[140]
    rows = [(i, x.tolist(), i % 100 // 90) for i, x in enumerate(v.astype(np.float32))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, rows[0][1], None)]
    return spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int"), v.astype(np.float32)


def test_nearest_equal_brute_force(vectors):
    table, v = vectors
    found = nearest(table, F.col("vec_id") % 20 == 0, k=5).collect()
    exact = np.vstack([v, v[:1]]).astype(np.float64)  # the unlabelled copy of vector 0 is searched too
    ids = np.array([*range(300), 904])
    for query in range(0, 300, 20):
        scores = exact @ exact[query]
        order = [ids[i] for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == order
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_duplicates_equal_brute_force(vectors):
    table, v = vectors
    found = {r.vec_id: r for r in duplicate_vectors(table).collect()}
    units = v / np.linalg.norm(v.astype(np.float64), axis=1)[:, None]
    label = np.arange(300) % 100 // 90
    linked = (units @ units.T >= 0.98) & (label[:, None] == label)
    for i in range(300):
        assert found[i].n_links == linked[i].sum() - 1
    assert found[101].component_id == 0 and found[141].component_id == 140 and not found[141].kept
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(900, 905))


def test_components_of_a_long_path(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}
    assert connected_components(links.limit(0)).count() == 0
