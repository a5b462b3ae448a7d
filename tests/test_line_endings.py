"""Only the true end of a line counts as its end, not the place before a last terminator."""

from pyspark.sql import functions as F

from tessera.functions.text import space_tokens, trim_control
from tessera.operators.words import line_stats_per_file
from tessera.sources import landing
from tests.conftest import line_table


def test_final_terminators_are_ordinary_characters(spark):
    row = spark.range(1).select(
        F.size(space_tokens(F.lit("a  \r"))).alias("tokens"), trim_control(F.lit("a  ")).alias("kept")
    ).first()
    assert (row.tokens, row.kept) == (3, "a  ")


def test_carriage_return_is_a_fifth_field(spark):
    found = landing.classify_transaction_lines(line_table(spark, ["10,E,5,1,\r", "10,E,5,1,"])).orderBy("line_id")
    assert [r.n_fields for r in found.collect()] == [5, 4]


def test_only_spaces_and_tabs_are_blank(spark):
    assert line_stats_per_file(line_table(spark, [" \r", " \t", ""])).first().blank_lines == 1
