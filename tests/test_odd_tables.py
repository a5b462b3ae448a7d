import os

import pytest

from tessera.plans import landing, points, text, transactions

BATCH = [
    points.parse_points, points.point_quarantine, points.cell_counts, points.relative_density,
    points.top_k_cells, points.neighbor_report, points.duplicate_points, points.grid_coverage,
    points.density_report_multi_grid, points.windowed_top_cells, points.density_shift,
    points.windowed_cell_counts_late, points.quadtree_cells, points.hotspot_regions,
    transactions.parse_transactions, transactions.transaction_quarantine, transactions.stats_by_item_count,
    transactions.high_value_customers, transactions.customer_summary, transactions.customer_running_totals,
    transactions.transaction_id_conflicts, transactions.customer_id_variants, transactions.approx_distinct_customers,
    text.word_counts, text.bigram_counts, text.normalized_word_counts, text.line_stats_per_file,
    text.word_file_frequency, landing.landing_file_audit,
]


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("query", BATCH, ids=[q.__name__ for q in BATCH])
def test_runs_on_odd_tables(spark, odd_dir, query):
    query(spark, odd_dir).collect()


def test_odd_laws(spark, odd_dir):
    n_lines = points.point_lines(spark, odd_dir).count()
    assert points.parse_points(spark, odd_dir).count() + points.point_quarantine(spark, odd_dir).count() == n_lines
    distinct = transactions.trans_lines(spark, odd_dir).select("line_id").distinct().count()
    accepted = transactions.parse_transactions(spark, odd_dir).where("total is not null and num_items is not null and cust_id != ''")
    quarantined = transactions.transaction_quarantine(spark, odd_dir)
    assert accepted.count() + quarantined.count() == distinct
