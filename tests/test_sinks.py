import pytest

from tessera.functions.text import plain_double_text
from tessera.sources.sinks import read_saved_lines, write_pairs, write_rows
from tessera.sources.tables import new_run_dir
from tessera.sources.textfiles import read_lines


def test_row_format(spark):
    df = spark.createDataFrame([(2, 1450.5, 483.5, 250.0, 600.5), (None, 1.2345e7, 0.0, 1e-4, 1200.0)],
                               "n int, a double, b double, c double, d double")
    out = new_run_dir(spark, "rows")
    write_rows(df, out, order_by=["a"])
    got = [r.line for r in read_saved_lines(spark, out).collect()]
    assert got == ["[2,1450.5,483.5,250.0,600.5]", "[null,1.2345E7,0.0,1.0E-4,1200.0]"]
    with pytest.raises(Exception):
        write_rows(df, out)


def test_pair_format(spark):
    df = spark.createDataFrame([("", 3), ("a,b)", 1)], "word string, count long")
    out = new_run_dir(spark, "pairs")
    write_pairs(df, out, "word", "count", single_file=True)
    assert sorted(r.line for r in read_saved_lines(spark, out).collect()) == ["(,3)", "(a,b),1)"]


def test_plain_double_text(spark):
    vals = [0.0, 1.6, 12.0, 1.2345e7, 1e7, 1.5e-4, 2.6666666666666665, 123456789.0]
    df = spark.createDataFrame([(v,) for v in vals], "d double")
    got = [r.t for r in df.select(plain_double_text("d").alias("t")).collect()]
    assert got == ["0.0", "1.6", "12.0", "12345000.0", "10000000.0", "0.00015", "2.6666666666666665", "123456789.0"]


def test_read_lines_numbers_and_keeps_cr(spark, tmp_path):
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "a.txt").write_text("x\r\ny\n\nz\n", encoding="utf-8", newline="")
    (tmp_path / "b.txt").write_text("only", encoding="utf-8")
    rows = sorted((r.file, r.line_no, r.line) for r in read_lines(spark, str(tmp_path)).collect())
    assert rows == [("b.txt", 1, "only"), ("d/a.txt", 1, "x\r"), ("d/a.txt", 2, "y"), ("d/a.txt", 3, ""), ("d/a.txt", 4, "z")]
