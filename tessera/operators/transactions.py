"""Transaction analytics: threshold filters, grouped statistics, customer tests.

Inputs are parsed transactions (``trans_id, cust_id, total, num_items,
description`` and usually ``line_id``).  A threshold of ``None`` disables
its filter.  Customer ids compare exactly: case, spaces and the empty
string all matter.  Every per-customer result is one grouped aggregation,
so hot customers are absorbed by partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_day, utc_hour
from tessera.sources.tables import materialize

MIN_TOTAL = 200.0
HIGH_TOTAL = 600.0
FACTOR = 3


def _at_least(min_total: float | None) -> Column:
    return F.lit(True) if min_total is None else F.coalesce(F.col("total") >= min_total, F.lit(False))


def _above(high_total: float | None) -> Column:
    return F.lit(True) if high_total is None else F.coalesce(F.col("total") > high_total, F.lit(False))


def transactions_at_least(tx: DataFrame, min_total: float | None = MIN_TOTAL) -> DataFrame:
    """Rows whose total is at least ``min_total`` (a null total never is)."""
    return tx.where(_at_least(min_total))


def transactions_above(tx: DataFrame, high_total: float | None = HIGH_TOTAL) -> DataFrame:
    """Rows whose total is strictly above ``high_total``."""
    return tx.where(_above(high_total))


def stats_by_item_count(tx: DataFrame, min_total: float | None = MIN_TOTAL) -> DataFrame:
    """Sum, mean, minimum and maximum total per ``num_items`` (null is a group)."""
    return (
        transactions_at_least(tx, min_total)
        .groupBy("num_items")
        .agg(
            F.sum("total").alias("sum_total"),
            F.avg("total").alias("avg_total"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
        )
    )


def stats_by_item_count_rollup(tx: DataFrame, min_total: float | None = MIN_TOTAL) -> DataFrame:
    """Per-``num_items`` statistics plus a grand-total row (``is_total``).

    ``rollup`` computes both levels from one partial aggregation; the
    grouping flag tells the total row from the group of null ``num_items``.
    """
    return (
        transactions_at_least(tx, min_total)
        .rollup("num_items")
        .agg(
            F.grouping("num_items").alias("g"),
            F.count(F.lit(1)).alias("tx_count"),
            F.sum("total").alias("sum_total"),
            F.avg("total").alias("avg_total"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
        )
        .select(
            "num_items",
            (F.col("g") == 1).alias("is_total"),
            "tx_count",
            "sum_total",
            "avg_total",
            "min_total",
            "max_total",
        )
    )


def customer_counts(tx: DataFrame, min_total: float | None = MIN_TOTAL) -> DataFrame:
    """Rows of at least ``min_total`` per customer: ``cust_id, tx_count``."""
    return transactions_at_least(tx, min_total).groupBy("cust_id").agg(F.count(F.lit(1)).alias("tx_count"))


def customer_high_counts(tx: DataFrame, high_total: float | None = HIGH_TOTAL) -> DataFrame:
    """Rows above ``high_total`` per customer: ``cust_id, tx_count``."""
    return transactions_above(tx, high_total).groupBy("cust_id").agg(F.count(F.lit(1)).alias("tx_count"))


def customer_decision_counts(
    tx: DataFrame,
    min_total: float | None = MIN_TOTAL,
    high_total: float | None = HIGH_TOTAL,
) -> DataFrame:
    """``cust_id, base_count, high_count`` in one grouped pass.

    Replaces joining the two per-customer counts: both are conditional
    counts of the same grouping, so one shuffle gives the same customers.
    """
    return tx.groupBy("cust_id").agg(
        F.count_if(_at_least(min_total)).alias("base_count"),
        F.count_if(_above(high_total)).alias("high_count"),
    )


def qualifies(factor: int = FACTOR) -> Column:
    """High-value rule: some high rows, and more than 1/factor of the base rows."""
    return (F.col("high_count") >= 1) & (F.col("high_count") * factor > F.col("base_count"))


def high_value_customers(
    tx: DataFrame,
    min_total: float | None = MIN_TOTAL,
    high_total: float | None = HIGH_TOTAL,
    factor: int = FACTOR,
) -> DataFrame:
    """Customers whose high rows are more than a ``1/factor`` share of base rows."""
    return (
        customer_decision_counts(tx, min_total, high_total)
        .where(F.col("cust_id").isNotNull() & qualifies(factor))
        .select("cust_id")
    )


def high_value_customer_detail(
    tx: DataFrame,
    min_total: float | None = MIN_TOTAL,
    high_total: float | None = HIGH_TOTAL,
    factor: int = FACTOR,
) -> DataFrame:
    """Every customer with a base row, its counts, share and decision."""
    return (
        customer_decision_counts(tx, min_total, high_total)
        .where(F.col("base_count") >= 1)
        .select(
            "cust_id",
            "base_count",
            "high_count",
            (F.col("high_count") / F.col("base_count")).alias("high_share"),
            qualifies(factor).alias("qualifies"),
        )
    )


def customer_summary(
    tx: DataFrame,
    min_total: float | None = MIN_TOTAL,
    high_total: float | None = HIGH_TOTAL,
    factor: int = FACTOR,
) -> DataFrame:
    """Per customer: spending statistics, threshold counts and high-value flag."""
    return (
        tx.where(F.col("total").isNotNull())
        .groupBy("cust_id")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.sum("total").alias("sum_total"),
            F.avg("total").alias("avg_total"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
            F.count_if(_at_least(min_total)).alias("base_count"),
            F.count_if(_above(high_total)).alias("high_count"),
        )
        .withColumn("high_value", qualifies(factor))
    )


def top_customers_by_spend(tx: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the largest summed totals, ties by id."""
    spend = (
        tx.where(F.col("total").isNotNull())
        .groupBy("cust_id")
        .agg(F.sum("total").alias("spend"), F.count(F.lit(1)).alias("tx_count"))
    )
    order = [F.desc("spend"), F.asc("cust_id")]
    top = spend.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "cust_id", "spend", "tx_count"
    )


def top_transactions_per_customer(tx: DataFrame, k: int = 3) -> DataFrame:
    """Each customer's ``k`` largest rows, ties by ascending ``line_id``.

    ``row_number() <= k`` plans with a partial group limit before the
    shuffle, so a customer holding a third of all rows still sends only
    ``k`` rows per task.
    """
    w = Window.partitionBy("cust_id").orderBy(F.desc("total"), F.asc("line_id"))
    return (
        tx.where(F.col("total").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("cust_id", "rank", "line_id", "trans_id", "total")
    )


def running_totals(tx: DataFrame) -> DataFrame:
    """Running spend per customer in arrival order (``arrived_at, file, line_no``).

    A window over a whole customer would put a hot customer in one task.
    The order is therefore cut into chunks that are a prefix of the order
    key, one per customer and landed file: per-chunk sums are aggregated,
    a window over those small rows gives each chunk's offset, and the
    row-level window then runs per customer and file.  The join and the
    last window share one partitioning, so that costs one shuffle of rows.
    """
    rows = tx.where(F.col("total").isNotNull()).select(
        "line_id", "cust_id", "total", "arrived_at", "file", "line_no"
    )
    chunk = ["cust_id", "arrived_at", "file"]
    chunks = rows.groupBy(*chunk).agg(
        F.count(F.lit(1)).alias("chunk_rows"), F.sum("total").alias("chunk_total")
    )
    before = Window.partitionBy("cust_id").orderBy("arrived_at", "file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = chunks.select(
        *chunk,
        F.coalesce(F.sum("chunk_rows").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("chunk_total").over(before), F.lit(0.0)).alias("total_before"),
    )
    inner = Window.partitionBy(*chunk).orderBy("line_no", "line_id")
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(offsets, chunk).select(
        "line_id",
        "cust_id",
        (F.col("rows_before") + F.row_number().over(inner)).cast("long").alias("seq"),
        "total",
        (F.col("total_before") + F.sum("total").over(upto)).alias("running_total"),
    )


def spend_bands(
    tx: DataFrame, min_total: float = MIN_TOTAL, high_total: float = HIGH_TOTAL
) -> DataFrame:
    """Rows, distinct customers and spend per band of the total."""
    band = (
        F.when(F.col("total").isNull(), F.lit("unknown"))
        .when(F.col("total") < min_total, F.lit("low"))
        .when(F.col("total") <= high_total, F.lit("mid"))
        .otherwise(F.lit("high"))
    )
    return (
        tx.withColumn("band", band)
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.countDistinct("cust_id").alias("customers"),
            F.sum("total").alias("sum_total"),
        )
    )


def hourly_stats(tx: DataFrame, high_total: float = HIGH_TOTAL) -> DataFrame:
    """Rows, valid totals, spend and high rows per UTC hour of arrival."""
    return (
        tx.groupBy(utc_hour("arrived_at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.count("total").alias("valid_totals"),
            F.sum("total").alias("sum_total"),
            F.count_if(_above(high_total)).alias("high_count"),
        )
    )


def id_conflicts(tx: DataFrame) -> DataFrame:
    """Transaction ids on two or more lines: versions, first and last totals.

    ``min_by`` / ``max_by`` over the arrival order pick the earliest and
    latest line in the same partial aggregation as the counts.
    """
    order = F.struct("arrived_at", "file", "line_no", "line_id")
    return (
        tx.groupBy("trans_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("line").alias("versions"),
            F.min_by("total", order).alias("first_total"),
            F.max_by("total", order).alias("last_total"),
        )
        .where(F.col("lines") >= 2)
    )


def distinct_customers_estimate(
    tx: DataFrame, by: str = "num_items", rsd: float = 0.01, exact_below: int = 1000
) -> DataFrame:
    """Estimated distinct customers per group, exact for small groups.

    A HyperLogLog++ sketch per group (``approx_count_distinct``) estimates
    large groups in bounded memory.  Groups the sketch puts below
    ``exact_below`` are small by construction, so their rows are counted
    exactly (a two-level grouping restricted to those groups) and replace
    the estimate; the sketch's small-count rounding never shows.
    """
    est = tx.groupBy(by).agg(F.approx_count_distinct("cust_id", rsd).alias("est"))
    small = est.where(F.col("est") < exact_below).select(by)
    exact = (
        tx.join(small, tx[by].eqNullSafe(small[by]), "left_semi")
        .groupBy(by, "cust_id")
        .agg(F.lit(1).alias("one"))
        .groupBy(by)
        .agg(F.count("cust_id").alias("exact"))
    )
    return est.join(exact, est[by].eqNullSafe(exact[by]), "left").select(
        est[by].alias(by), F.coalesce(exact["exact"], est["est"]).cast("long").alias("customers")
    )


def bought_together(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pairs of products that at least ``min_share`` of all customers bought both of.

    The description names the product; empty ones are left out, and a customer counts once for
    each product.  Products that too few customers buy cannot be in such a pair and go before
    pairs are formed, which leaves each customer a bounded set: with b products to a customer
    on average, at most b / ``min_share`` products remain.  ``lift`` says how much more often a pair is bought
    than if customers chose products independently.
    """
    bought = materialize(
        transactions.where("description <> ''").select("cust_id", F.col("description").alias("product")).distinct(),
        "products-bought",
    )
    customers = bought.select("cust_id").distinct().count()
    least = min_share * customers - 1e-9
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least)
    frequent = materialize(buyers, "frequent-products")
    baskets = bought.join(frequent.select("product"), "product").groupBy("cust_id").agg(
        F.array_sort(F.collect_list("product")).alias("products")
    )
    first = baskets.select("products", F.posexplode("products").alias("_at", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("products", F.col("_at") + 2, F.size("products"))).alias("product_b"))
    both = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers_both")).where(
        F.col("customers_both") >= least
    )
    for side in ("a", "b"):
        both = both.join(frequent.toDF(f"product_{side}", f"customers_{side}"), f"product_{side}")
    lift = F.col("customers_both") * F.lit(float(customers)) / (F.col("customers_a") * F.col("customers_b"))
    return both.select("product_a", "product_b", "customers_a", "customers_b", "customers_both", lift.alias("lift"))


def weighted_medians(values: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """The exact median of each key's values, ``key, median``; the mean of the middle two for an even number.

    Equal values come as one row with their number.  Running sums in order of value find the
    middle, so a task reads a large key's values as a sorted stream and holds none of them.
    """
    in_order = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    sums = values.withColumns(
        {"_upto": F.sum(weight).over(in_order), "_all": F.sum(weight).over(Window.partitionBy(key))}
    )
    # Places from 1: the middle one, or two, are those from (all + 1) / 2 rounded down to rounded up.
    low, high = F.floor((F.col("_all") + 1) / 2), F.ceil((F.col("_all") + 1) / 2)
    return sums.groupBy(key).agg(
        (
            (F.min(F.when(F.col("_upto") >= low, F.col(value))) + F.min(F.when(F.col("_upto") >= high, F.col(value)))) / 2
        ).alias("median")
    )


def unusual_transactions(transactions: DataFrame, least: float = 3.5) -> DataFrame:
    """Transactions far from their customer's median total: ``trans_id, cust_id, total, usual_total, spread, score``.

    ``spread`` is the median distance from ``usual_total``; ``score`` is the distance in units of it, scaled to
    standard deviations of a normal distribution and rounded to six decimals.  Customers without
    spread have no rows.  Equal totals of a customer are merged before any shuffle by customer.
    """
    rows = materialize(transactions.select("trans_id", "cust_id", "total"), "customer-totals")
    counts = rows.groupBy("cust_id", "total").agg(F.count(F.lit(1)).alias("n"))
    usual = materialize(weighted_medians(counts, "cust_id", "total", "n"), "usual-totals")
    distance = counts.join(usual, "cust_id").select("cust_id", F.abs(F.col("total") - F.col("median")).alias("distance"), "n")
    spread = weighted_medians(distance, "cust_id", "distance", "n").withColumnRenamed("median", "spread").where("spread > 0")
    known = usual.withColumnRenamed("median", "usual_total").join(spread, "cust_id")
    score = F.round(0.6745 * F.abs(F.col("total") - F.col("usual_total")) / F.col("spread"), 6)
    return rows.join(known, "cust_id").withColumn("score", score).where(F.col("score") > least).select(
        "trans_id", "cust_id", "total", "usual_total", "spread", "score"
    )


def customer_retention(transactions: DataFrame) -> DataFrame:
    """Customers by the week of their first transaction who came back in each week, and their spend.

    Columns: ``cohort_week, week, cohort_size, customers, retention, spend``; weeks start on Monday, UTC.
    """
    week = F.date_trunc("week", utc_day("arrived_at")).cast("date")
    weekly = transactions.groupBy("cust_id", week.alias("week")).agg(F.sum("total").alias("spend"))
    cohorts = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("cust_id")))
    table = cohorts.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("customers"), F.sum("spend").alias("spend"))
    own = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return table.withColumn("cohort_size", own).select(
        "cohort_week", "week", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"), "spend"
    )
