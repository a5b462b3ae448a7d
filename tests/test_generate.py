import pytest
from pyspark.sql import functions as F

from tessera.sources import landing
from tessera.sources.generate import generate_points, point_text
from tests.conftest import line_table


def test_seeded_points(spark):
    rows = generate_points(spark, n=3, seed=42).orderBy("point_id").collect()
    assert [(r.x, r.y) for r in rows] == [(8663, 5033), (7164, 4550), (4268, 4234)]
    a = generate_points(spark, n=5000, partitions=1).exceptAll(generate_points(spark, n=5000, partitions=7))
    assert a.count() == 0


def test_size_target_rounds_to_row_step(spark):
    df = generate_points(spark, target_bytes=100 * 2**20)
    assert df.agg({"point_id": "max"}).first()[0] + 1 == 11_000_000


def test_generated_text_parses(spark):
    lines = point_text(generate_points(spark, n=100)).withColumn("line_id", F.monotonically_increasing_id())
    assert landing.parse_points(lines).count() == 100


def test_fail_mode(spark):
    with pytest.raises(Exception):
        landing.parse_points(line_table(spark, ["1,1", "bad"]), on_error="fail").collect()
    assert landing.parse_points(line_table(spark, ["1,1", "2,2"]), on_error="fail").count() == 2
    with pytest.raises(Exception):
        landing.parse_transactions(line_table(spark, ["1,A,5"]), on_error="fail").collect()
