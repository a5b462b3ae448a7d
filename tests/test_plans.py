from tessera.operators import grid as G
from tessera.operators import transactions as T
from tessera.plans import points as P
from tessera.plans import transactions as TP


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_density_chain_is_jvm_only(spark, data_dir):
    text = plan(P.top_k_cells(spark, data_dir))
    assert "TakeOrderedAndProject" in text
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scan_prunes_columns(spark, data_dir):
    text = plan(P.cell_counts(spark, data_dir))
    assert "ReadSchema: struct<line:string>" in text


def test_top_per_customer_limits_before_shuffle(spark, data_dir):
    text = plan(T.top_transactions_per_customer(TP.parse_transactions(spark, data_dir), 3))
    assert "WindowGroupLimit" in text


def test_neighbor_join_is_broadcast(spark, data_dir):
    scores = P.relative_density(spark, data_dir)
    text = plan(G.neighbor_scores(G.top_k_cells(scores, 100), scores))
    assert "BroadcastHashJoin" in text
