import duckdb
import pytest

from tessera.plans import points, text, transactions

CASES = [
    (points.parse_points, points.PARSE_POINTS_SQL),
    (points.cell_counts, points.CELL_COUNTS_SQL),
    (points.relative_density, points.RELATIVE_DENSITY_SQL),
    (points.top_k_cells, points.TOP_K_CELLS_SQL),
    (transactions.parse_transactions, transactions.PARSE_TRANSACTIONS_SQL),
    (transactions.stats_by_item_count, transactions.STATS_BY_ITEM_COUNT_SQL),
    (transactions.customer_counts, transactions.CUSTOMER_COUNTS_SQL),
    (transactions.high_value_customers, transactions.HIGH_VALUE_CUSTOMERS_SQL),
    (text.word_counts, text.WORD_COUNTS_SQL),
    (text.count_lines, text.COUNT_LINES_SQL),
]


@pytest.fixture(scope="module")
def con(data_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in ("point_lines", "trans_lines", "text_lines", "grids"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return c


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_dir, con, query, sql):
    got = query(spark, data_dir).toPandas()
    want = con.execute(sql).df()[list(got.columns)]
    cols = list(got.columns)
    got = got.sort_values(cols).reset_index(drop=True)
    want = want.sort_values(cols).reset_index(drop=True)
    assert len(got) == len(want)
    for c in cols:
        if got[c].dtype.kind == "f" or want[c].dtype.kind == "f":
            diff = (got[c].astype(float) - want[c].astype(float)).abs()
            tol = 1e-9 * want[c].astype(float).abs().clip(lower=1)
            assert ((diff <= tol) | (got[c].isna() & want[c].isna())).all(), c
        else:
            assert (got[c].astype(str) == want[c].astype(str)).all(), c
