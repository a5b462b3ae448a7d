"""Queries over a table folder, on a few lines made up for the tests, against values worked out by hand."""

import datetime as dt

import pytest

from tessera.plans import points, text, transactions

SCHEMA = "line_id long, file string, line_no int, line string, batch_ts timestamp, arrived_at timestamp"
BATCH = dt.datetime(2026, 3, 1, 0, 0, tzinfo=dt.UTC)

TRANSACTIONS = [
    ("t1,A,100,1,red tea", 10.2),
    ("t2,A,700,2, ", 10.8),
    ("t2,A,650,2,tea", 11.1),
    ("t3, a,-50,1,x", 11.2),
    ("t4,B,abc,2,x", 11.3),
    ("t5,B,200,,x", 12.0),
    ("short,1", 12.1),
]
TEXTS = [("a", "to be  to"), ("a", ""), ("b", " \t"), ("b", "to")]
POINTS = [("p1", "(5,5)", 1), ("p2", "5.0, 5", 30), ("p2", "(25,5)", 2), ("p2", "nothing", 24)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables in which the first transaction line was captured twice."""
    place = str(tmp_path_factory.mktemp("tables"))

    def table(name, lines):
        rows = [(i, file, i, line, BATCH, BATCH + dt.timedelta(hours=hours)) for i, (file, line, hours) in enumerate(lines, 1)]
        return name, rows

    sold = table("trans_lines", [("t", line, hours) for line, hours in TRANSACTIONS])
    sold[1].append(sold[1][0])
    for name, rows in (sold, table("text_lines", [(*t, 1) for t in TEXTS]), table("point_lines", POINTS)):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{place}/{name}.parquet")
    return place


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_customer_summary(spark, folder):
    assert rows(transactions.customer_summary(spark, folder)) == {
        ("A", 3, 1450.0, 1450 / 3, 100.0, 700.0, 2, 2, True),
        (" a", 1, -50.0, -50.0, -50.0, -50.0, 0, 0, False),
        ("B", 1, 200.0, 200.0, 200.0, 200.0, 1, 0, False),
    }


def test_top_customers_by_spend(spark, folder):
    assert rows(transactions.top_customers_by_spend(spark, folder)) == {(1, "A", 1450.0, 3), (2, "B", 200.0, 1), (3, " a", -50.0, 1)}


def test_spend_bands(spark, folder):
    assert rows(transactions.spend_bands(spark, folder)) == {
        ("low", 2, 2, 50.0), ("mid", 1, 1, 200.0), ("high", 2, 1, 1350.0), ("unknown", 1, 1, None)
    }


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])  # half an hour off UTC's hours
def test_hourly_transaction_stats(spark, folder, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        hourly = transactions.hourly_transaction_stats(spark, folder).selectExpr("unix_seconds(hour) AS s", "* EXCEPT (hour)")
        found = {(int(s - BATCH.timestamp()) / 3600, *rest) for s, *rest in rows(hourly)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {(10, 2, 2, 800.0, 1), (11, 3, 2, 600.0, 1), (12, 1, 1, 200.0, 0)}


def test_item_count_rollup(spark, folder):
    assert rows(transactions.stats_by_item_count_rollup(spark, folder)) == {
        (2, False, 2, 1350.0, 675.0, 650.0, 700.0),
        (None, False, 1, 200.0, 200.0, 200.0, 200.0),
        (None, True, 3, 1550.0, 1550 / 3, 200.0, 700.0),
    }


def test_id_conflicts_and_variants(spark, folder):
    assert rows(transactions.transaction_id_conflicts(spark, folder)) == {("t2", 2, 2, 700.0, 650.0)}
    assert rows(transactions.customer_id_variants(spark, folder)) == {("A", 2, 4)}


def test_description_words(spark, folder):
    assert rows(text.description_word_counts(spark, folder)) == {("red", 1), ("tea", 2), ("", 1), ("x", 3)}


def test_words(spark, folder):
    counts = {("to", 3), ("", 3), ("be", 1), ("\t", 1)}
    assert rows(text.word_count_report(spark, folder)) == counts
    assert rows(text.top_words(spark, folder)) == {(1, "", 3), (2, "to", 3), (3, "\t", 1), (4, "be", 1)}
    assert rows(text.word_counts_per_file(spark, folder)) == {
        ("a", "to", 2), ("a", "be", 1), ("a", "", 2), ("b", "", 1), ("b", "\t", 1), ("b", "to", 1)
    }
    assert rows(text.word_file_frequency(spark, folder)) == {("to", 2, 2, 3), ("", 2, 3, 3), ("be", 1, 1, 1), ("\t", 1, 1, 1)}
    assert rows(text.approx_vocabulary_size(spark, folder)) == {(4, 8)}


def test_line_stats(spark, folder):
    assert rows(text.line_stats_per_file(spark, folder)) == {("a", 2, 1, 0, 5, 9), ("b", 2, 0, 1, 3, 2)}


def test_points(spark, folder):
    assert rows(points.duplicate_points(spark, folder)) == {(5.0, 5.0, 2, 2)}
    assert rows(points.late_point_files(spark, folder)) == {("p2", 1, 3, 30.0)}  # 24 hours are not late
    blocks = points.hot_blocks(spark, folder).where("point_count > 0").collect()
    assert sorted((r.point_count, r.block_sum) for r in blocks) == [(1, 3), (2, 3)]
