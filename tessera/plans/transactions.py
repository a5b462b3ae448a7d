"""Transaction jobs over the ``trans_lines`` table of a folder.

Lines are parsed once (:func:`tessera.sources.landing.parse_transactions`),
capture copies merged by ``line_id``, and handed to the operators of
``tessera.operators.transactions``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators import quality
from tessera.operators import transactions as T
from tessera.operators.spatial import approx_quantiles
from tessera.plans.ingest import latest_transactions
from tessera.sources import landing
from tessera.sources.sinks import read_saved_lines, row_text, write_lines, write_rows
from tessera.sources.tables import new_run_dir, path_exists, read_table
from tessera.sources.textfiles import read_lines

ARRIVAL = ("arrived_at", "file", "line_no")


def trans_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trans_lines")


def parse_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return landing.parse_transactions(trans_lines(spark, folder))


def transaction_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return landing.transaction_quarantine(trans_lines(spark, folder))


def transactions_at_least(spark: SparkSession, folder: str) -> DataFrame:
    return T.transactions_at_least(parse_transactions(spark, folder))


def transactions_above(spark: SparkSession, folder: str) -> DataFrame:
    return T.transactions_above(parse_transactions(spark, folder))


def stats_by_item_count(spark: SparkSession, folder: str) -> DataFrame:
    return T.stats_by_item_count(parse_transactions(spark, folder))


def stats_by_item_count_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return T.stats_by_item_count_rollup(parse_transactions(spark, folder))


def customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return T.customer_counts(parse_transactions(spark, folder))


def customer_high_counts(spark: SparkSession, folder: str) -> DataFrame:
    return T.customer_high_counts(parse_transactions(spark, folder))


def high_value_customers(spark: SparkSession, folder: str) -> DataFrame:
    return T.high_value_customers(parse_transactions(spark, folder))


def high_value_customer_detail(spark: SparkSession, folder: str) -> DataFrame:
    return T.high_value_customer_detail(parse_transactions(spark, folder))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return T.customer_summary(parse_transactions(spark, folder))


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return T.top_customers_by_spend(parse_transactions(spark, folder), 20)


def top_transactions_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return T.top_transactions_per_customer(parse_transactions(spark, folder), 3)


def customer_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    tx = landing.parse_transactions(trans_lines(spark, folder), keep=ARRIVAL)
    return T.running_totals(tx)


def spend_bands(spark: SparkSession, folder: str) -> DataFrame:
    return T.spend_bands(parse_transactions(spark, folder))


def hourly_transaction_stats(spark: SparkSession, folder: str) -> DataFrame:
    tx = landing.parse_transactions(trans_lines(spark, folder), keep=("arrived_at",))
    return T.hourly_stats(tx)


def transaction_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    tx = landing.parse_transactions(trans_lines(spark, folder), keep=(*ARRIVAL, "line"))
    return T.id_conflicts(tx)


def customer_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.id_variants(parse_transactions(spark, folder), "cust_id")


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return T.distinct_customers_estimate(transactions_at_least(spark, folder), "num_items")


def approx_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    totals = parse_transactions(spark, folder).where(F.col("total").isNotNull())
    return approx_quantiles(totals, "total", [0.25, 0.5, 0.75, 0.9, 0.99])


def stored_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every accepted transaction."""
    accepted = landing.accepted_transactions(trans_lines(spark, folder), keep=ARRIVAL)
    return latest_transactions(accepted)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return T.bought_together(stored_transactions(spark, folder), 0.01)


def unusual_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return T.unusual_transactions(stored_transactions(spark, folder), 3.5)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return T.customer_retention(stored_transactions(spark, folder))


def overlapping_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.overlapping_deliveries(trans_lines(spark, folder))


@dataclass
class TransactionReport:
    """Outputs of one run of the transaction job, keyed by view name."""

    results: dict[str, DataFrame]
    path: str | None
    observation: Observation

    @property
    def line_counts(self) -> dict:
        """``lines`` read and ``rejected_lines`` (after the run's first action)."""
        return self.observation.get


def _check_out(spark: SparkSession, out: str | None) -> None:
    if out:
        for name in ("T2", "T6"):
            if path_exists(spark, f"{out.rstrip('/')}/{name}"):
                raise FileExistsError(f"{out}/{name}")


def run_transaction_report(
    lines: DataFrame,
    out: str | None = None,
    min_total: float | None = T.MIN_TOTAL,
    high_total: float | None = T.HIGH_TOTAL,
    factor: int = T.FACTOR,
) -> TransactionReport:
    """The whole transaction job: lines in, statistics and customers out.

    The parsed table is persisted once and every result is registered as a
    temporary view (``transactions``, ``transactions_at_least``,
    ``stats_by_item_count``, ``customer_counts``, ``transactions_above``,
    ``customer_high_counts``, ``high_value_customers``).  With ``out``,
    saves ``<out>/T2`` (statistics rows) and ``<out>/T6`` (customers), one
    file each, failing if either exists.  Rejected lines are counted by an
    observation on the parse, never fatal.
    """
    spark = lines.sparkSession
    _check_out(spark, out)
    obs = Observation("trans_lines")
    classified = landing.classify_transaction_lines(landing.distinct_lines(landing.identified_lines(lines))).observe(
        obs,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("n_fields") < 5).alias("rejected_lines"),
    )
    tx = classified.where(F.col("n_fields") >= 5).select(
        "line_id", "trans_id", "cust_id", "total", "num_items", "description"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    results = {
        "transactions": tx,
        "transactions_at_least": T.transactions_at_least(tx, min_total),
        "stats_by_item_count": T.stats_by_item_count(tx, min_total),
        "customer_counts": T.customer_counts(tx, min_total),
        "transactions_above": T.transactions_above(tx, high_total),
        "customer_high_counts": T.customer_high_counts(tx, high_total),
        "high_value_customers": T.high_value_customers(tx, min_total, high_total, factor),
    }
    for name, df in results.items():
        df.createOrReplaceTempView(name)
    if out:
        stats = results["stats_by_item_count"]
        write_lines(
            stats.select("num_items", row_text(stats).alias("line")),
            f"{out.rstrip('/')}/T2",
            single_file=True,
        )
        hv = results["high_value_customers"]
        write_lines(hv.select(row_text(hv).alias("line")), f"{out.rstrip('/')}/T6", single_file=True)
    return TransactionReport(results, out, obs)


def transaction_report(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction job over ``trans_lines``; returns the high-value customers."""
    run = run_transaction_report(trans_lines(spark, folder), out=new_run_dir(spark, "transaction_report"))
    return run.results["high_value_customers"]


def transaction_report_from_files(spark: SparkSession, source: str, out: str) -> DataFrame:
    """The transaction job from a folder of text files to its two saved results, which are read back.

    Columns: ``output`` ('T2' or 'T6'), ``item``, the line's first value as written, and the four
    statistics of T2 as numbers (null for T6).
    """
    run_transaction_report(read_lines(spark, source), out=out)
    inside = F.regexp_extract("line", r"(?s)^\[(.*)\]\z", 1)
    values = F.split(inside, ",")
    numbers = ["sum_total", "avg_total", "min_total", "max_total"]
    stats = read_saved_lines(spark, f"{out}/T2").select(
        F.lit("T2").alias("output"),
        F.get(values, F.lit(0)).alias("item"),
        *[F.get(values, F.lit(i)).try_cast("double").alias(n) for i, n in enumerate(numbers, 1)],
    )
    customers = read_saved_lines(spark, f"{out}/T6").select(F.lit("T6"), inside, *[F.lit(None).cast("double")] * 4)
    return stats.union(customers)


def stats_as_written(raw: DataFrame) -> DataFrame:
    """Statistics per item-count text with totals compared as text.

    The original job kept every field a string: groups are the exact
    ``num_items`` text ('1' and '01' differ), minimum and maximum are the
    smallest and largest total text in code-point order, and sum and mean
    use the totals that read as numbers.
    """
    return raw.groupBy("num_items").agg(
        F.sum("total_value").alias("sum_total"),
        F.avg("total_value").alias("avg_total"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
    )


def run_transaction_report_as_written(lines: DataFrame, out: str | None = None) -> dict[str, DataFrame]:
    """The original job's actual results: no thresholds, totals as text.

    Without thresholds each customer's two counts are equal, so the
    high-value test passes for every customer: T6 lists them all.
    """
    spark = lines.sparkSession
    _check_out(spark, out)
    raw = landing.raw_transaction_fields(landing.identified_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    stats = stats_as_written(raw)
    customers = T.high_value_customers(
        raw.select("cust_id", F.col("total_value").alias("total")), None, None
    )
    if out:
        write_lines(stats.select(row_text(stats).alias("line")), f"{out.rstrip('/')}/T2", single_file=True)
        write_lines(
            customers.select(row_text(customers).alias("line")), f"{out.rstrip('/')}/T6", single_file=True
        )
    return {"stats_by_item_count": stats, "high_value_customers": customers}


def transaction_report_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction job as originally computed; returns its statistics."""
    results = run_transaction_report_as_written(
        trans_lines(spark, folder), out=new_run_dir(spark, "transaction_report_as_written")
    )
    return results["stats_by_item_count"]


def rows_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per item count saved in the row format and read back as ``line``."""
    out = new_run_dir(spark, "write_rows")
    write_rows(stats_by_item_count(spark, folder), out)
    return read_saved_lines(spark, out)


# Reference SQL (DuckDB) over the table views, used by the tests.  Fields
# come from DuckDB's own split; totals need strict decimal syntax.
PARSE_TRANSACTIONS_SQL = r"""
WITH d AS (SELECT DISTINCT line_id, line FROM trans_lines),
f AS (
  SELECT line_id, string_split(line, ',') AS f,
         len(string_split(regexp_replace(line, ',+$', ''), ',')) AS n
  FROM d
)
SELECT line_id, f[1] AS trans_id, f[2] AS cust_id,
  CASE WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
        AND isfinite(TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE))
       THEN TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS total,
  CASE WHEN regexp_full_match(f[4], '[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*')
       THEN TRY_CAST(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS num_items,
  regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS description
FROM f WHERE n >= 5
"""

STATS_BY_ITEM_COUNT_SQL = f"""
WITH t AS ({PARSE_TRANSACTIONS_SQL})
SELECT num_items, sum(total) AS sum_total, avg(total) AS avg_total,
       min(total) AS min_total, max(total) AS max_total
FROM t WHERE total >= 200 GROUP BY num_items
"""

CUSTOMER_COUNTS_SQL = f"""
WITH t AS ({PARSE_TRANSACTIONS_SQL})
SELECT cust_id, count(*) AS tx_count FROM t WHERE total >= 200 GROUP BY cust_id
"""

# The original formulation: two per-customer counts joined, then the test.
HIGH_VALUE_CUSTOMERS_SQL = f"""
WITH t AS ({PARSE_TRANSACTIONS_SQL}),
base AS (SELECT cust_id, count(*) AS n FROM t WHERE total >= 200 GROUP BY cust_id),
high AS (SELECT cust_id, count(*) AS n FROM t WHERE total > 600 GROUP BY cust_id)
SELECT DISTINCT high.cust_id FROM high JOIN base ON high.cust_id = base.cust_id
WHERE high.n * 3 > base.n
"""
