from tessera.operators import transactions as T
from tessera.plans.transactions import run_transaction_report_as_written, stats_as_written
from tessera.sources import landing
from tests.conftest import line_table

SAMPLE = [
    "1,A,99.5,1,pen", "2,A,200,1,desk", "3,A,1000.0,1,sofa", "4,B,600,2,chair",
    "5,B,600.5,2,table, oak", "6,B,250,2,  lamp", "7,C,700,3,bed", "8,C,300,3,rug", "9,D,50,3,mug",
]


def parsed(spark, lines=SAMPLE):
    return landing.parse_transactions(line_table(spark, lines))


def test_parse_descriptions_and_rejects(spark):
    tx = parsed(spark, SAMPLE + ["10,E,5,1,", "11,E,5"])
    assert tx.count() == 9
    desc = {r.trans_id: r.description for r in tx.collect()}
    assert desc["5"] == "table" and desc["6"] == "lamp"


def test_thresholds(spark):
    tx = parsed(spark)
    assert sorted(r.trans_id for r in T.transactions_at_least(tx).collect()) == list("2345678")
    assert sorted(r.trans_id for r in T.transactions_above(tx).collect()) == ["3", "5", "7"]


def test_stats_default(spark):
    stats = {r.num_items: r for r in T.stats_by_item_count(parsed(spark)).collect()}
    assert (stats[1].sum_total, stats[1].avg_total, stats[1].min_total, stats[1].max_total) == (1200, 600, 200, 1000)
    assert (stats[2].sum_total, stats[2].avg_total, stats[2].min_total, stats[2].max_total) == (1450.5, 483.5, 250, 600.5)
    assert (stats[3].sum_total, stats[3].avg_total, stats[3].min_total, stats[3].max_total) == (1000, 500, 300, 700)


def test_customers(spark):
    tx = parsed(spark)
    assert {r.cust_id: r.tx_count for r in T.customer_counts(tx).collect()} == {"A": 2, "B": 3, "C": 2}
    assert {r.cust_id: r.tx_count for r in T.customer_high_counts(tx).collect()} == {"A": 1, "B": 1, "C": 1}
    assert sorted(r.cust_id for r in T.high_value_customers(tx).collect()) == ["A", "C"]
    detail = {r.cust_id: r.qualifies for r in T.high_value_customer_detail(tx).collect()}
    assert detail == {"A": True, "B": False, "C": True}


def test_as_written(spark):
    raw = landing.raw_transaction_fields(line_table(spark, SAMPLE))
    stats = {r.num_items: r for r in stats_as_written(raw).collect()}
    one = stats["1"]
    assert one.sum_total == 1299.5 and abs(one.avg_total - 433.1666666) < 1e-6
    assert (one.min_total, one.max_total) == ("1000.0", "99.5")
    assert (stats["2"].min_total, stats["2"].max_total) == ("250", "600.5")
    out = run_transaction_report_as_written(line_table(spark, SAMPLE))
    assert sorted(r.cust_id for r in out["high_value_customers"].collect()) == ["A", "B", "C", "D"]


def test_ingest_rules(spark):
    lines = ["", "10,E,5,1,", "transID,custID,transTotal,transNumItems,transDesc", "7,C,700,?,bed", "8,,300,3,rug", "1,A,1e3,01,ok"]
    q = {r.line: r.reason for r in landing.transaction_quarantine(line_table(spark, lines)).collect()}
    assert q == {
        "": "fields",
        "10,E,5,1,": "fields",
        "transID,custID,transTotal,transNumItems,transDesc": "total",
        "7,C,700,?,bed": "items",
        "8,,300,3,rug": "customer",
    }
    ok = landing.accepted_transactions(line_table(spark, lines)).collect()
    assert [(r.total, r.num_items) for r in ok] == [(1000.0, 1)]


def test_duplicate_captures_count_once(spark):
    df = line_table(spark, ["1,A,300,1,x"])
    twice = df.unionByName(df)
    assert landing.parse_transactions(twice).count() == 1


def test_top_and_running_totals(spark):
    tx = landing.parse_transactions(line_table(spark, SAMPLE), keep=("arrived_at", "file", "line_no"))
    top = T.top_transactions_per_customer(tx, 3).where("cust_id = 'A'").orderBy("rank").collect()
    assert [r.total for r in top] == [1000.0, 200.0, 99.5]
    run = {r.line_id: (r.seq, r.running_total) for r in T.running_totals(tx).where("cust_id = 'B'").collect()}
    assert run == {4: (1, 600.0), 5: (2, 1200.5), 6: (3, 1450.5)}


def test_exact_small_distinct_estimate(spark):
    tx = parsed(spark)
    got = {r.num_items: r.customers for r in T.distinct_customers_estimate(tx).collect()}
    assert got == {1: 1, 2: 1, 3: 2}
