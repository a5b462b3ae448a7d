from tessera.operators import quality
from tessera.sources.tables import ROWS_PER_PART
from tests.conftest import line_table


def test_file_audit_counts_gaps_and_copies_without_repeating_lines(spark):
    a = line_table(spark, ["x"] * 130, file="a").where("line_no NOT IN (64, 65, 128)")
    audit = quality.file_audit(a.unionByName(a.where("line_no = 1")).unionByName(line_table(spark, ["y"], start_id=500, file="b")), "s")
    assert sorted(tuple(r) for r in audit.collect()) == [("s", "a", 128, 127, 130, 3, 1), ("s", "b", 1, 1, 1, 0, 0)]
    assert "Expand" not in audit._jdf.queryExecution().executedPlan().toString()


def test_duplicate_points_are_grouped_in_more_parts_the_more_lines_there_are(spark):
    points = spark.createDataFrame([(1.0, 2.0, "a"), (1.0, 2.0, "a"), (1.0, 2.0, "b"), (3.0, 2.0, "a")], "x float, y float, file string")
    repeated = quality.duplicate_points(points, 40 * ROWS_PER_PART)
    assert [tuple(r) for r in repeated.collect()] == [(1.0, 2.0, 3, 2)]
    assert repeated.rdd.getNumPartitions() == 41
