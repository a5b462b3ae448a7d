"""Every version of each transaction, and how the books stood at any time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.ingest import TRANSACTION_COLUMNS
from tessera.plans.store import CommitLog, bucket_of, write_folder
from tessera.sources import landing
from tessera.sources.tables import new_run_dir, read_table

LINE_SCHEMA = (
    "trans_id string, cust_id string, total double, num_items int, description string, line_id bigint, "
    "arrived_at timestamp, file string, line_no int, bucket int"
)
HISTORY_SCHEMA = (
    "trans_id string, version int, cust_id string, total double, num_items int, description string, "
    "valid_from timestamp, valid_to timestamp"
)
VALUES = ("cust_id", "total", "num_items", "description")
HOUR = 3_600_000_000  # microseconds


def transaction_versions(accepted: DataFrame) -> DataFrame:
    """One row per version from accepted lines, each line once.

    In order of arrival, a line opens a version unless its values all equal those of the line before it.
    """
    order = Window.partitionBy("trans_id").orderBy("arrived_at", "file", "line_no", "line_id")
    values = F.struct(*VALUES)
    opening = accepted.withColumn("_same", values.eqNullSafe(F.lag(values).over(order))).where("NOT _same")
    return opening.select(
        "trans_id",
        F.row_number().over(order).alias("version"),
        *VALUES,
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(order).alias("valid_to"),
    )


def run_transaction_history(lines: DataFrame, root: str) -> CommitLog:
    """Bring the stored history at ``root`` up to date with ``lines``.

    Accepted lines are stored in hash buckets of their trans_id.  Only buckets that get new
    lines are worked out again, from all their lines, so a line that comes late finds its place
    between older ones.  Lines and history are committed together: after a stop, the next
    run repeats what was not committed.
    """
    log = CommitLog(lines.sparkSession, root)
    known = log.read("lines", LINE_SCHEMA)
    fresh = landing.accepted_transactions(
        lines.join(known.select("line_id"), "line_id", "left_anti"), keep=("arrived_at", "file", "line_no")
    )
    added = log.new_folder("lines")
    write_folder(fresh.select(*TRANSACTION_COLUMNS, bucket_of("trans_id")).repartition("bucket"), added, "bucket")
    touched = log.buckets_in(added)
    if touched:
        new = log.spark.read.schema(LINE_SCHEMA).option("basePath", added).parquet(added)
        versions = transaction_versions(known.where(F.col("bucket").isin(touched)).unionByName(new.select(*known.columns)))
        history = write_folder(
            versions.withColumn("bucket", bucket_of("trans_id")).repartition("bucket"), log.new_folder("history"), "bucket"
        )
        log.commit({"lines": added, "history": history})
    return log


def stored_history(log: CommitLog) -> DataFrame:
    return log.read_buckets("history", HISTORY_SCHEMA)


def transaction_history(spark: SparkSession, folder: str) -> DataFrame:
    """The versions of all transactions in ``trans_lines``, stored in a new table."""
    log = run_transaction_history(read_table(spark, folder, "trans_lines"), new_run_dir(spark, "transaction_history"))
    return stored_history(log)


def _next_hour(ts: str) -> Column:
    """The first full UTC hour at or after an instant, as a number of hours."""
    micros = F.unix_micros(ts)
    return F.floor((micros + F.pmod(-micros, F.lit(HOUR))) / HOUR).cast("long")


def hourly_balances(versions: DataFrame) -> DataFrame:
    """``as_of, transactions, corrected, sum_total`` at every full hour.

    A version counts from the first hour after it became valid, and no longer from the first one
    after it was replaced.  So each gives two changes, changes are summed by hour, and
    running sums over the hours, of which there are few, give the balance.  No version
    is compared with the hours in between.  Totals are summed as decimals,
    so that what is taken away again leaves no trace; those too large for that are summed apart.
    """
    exact = F.col("total").try_cast("decimal(28,8)")
    columns = {
        "transactions": F.lit(1),
        "corrected": (F.col("version") > 1).cast("int"),
        "exact": F.coalesce(exact, F.lit(0).cast("decimal(28,8)")),
        "large": F.when(exact.isNull(), F.col("total")).otherwise(0.0),
    }
    opened = versions.select(_next_hour("valid_from").alias("hour"), *[c.alias(n) for n, c in columns.items()])
    closed = versions.where("valid_to IS NOT NULL").select(
        _next_hour("valid_to").alias("hour"), *[(-c).alias(n) for n, c in columns.items()]
    )
    changes = opened.unionByName(closed).groupBy("hour").agg(*[F.sum(n).alias(n) for n in columns])
    span = opened.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a IS NOT NULL")
    hours = span.select(F.explode(F.sequence("a", "b")).alias("hour"))
    so_far = Window.orderBy("hour")
    totals = {n: F.coalesce(F.sum(n).over(so_far), F.lit(0)) for n in columns}
    return hours.join(changes, "hour", "left").select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("as_of"),
        totals["transactions"].alias("transactions"),
        totals["corrected"].alias("corrected"),
        (totals["exact"].cast("double") + totals["large"]).alias("sum_total"),
    )


def transactions_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """How the books stood at the end of every hour, by the versions known then."""
    return hourly_balances(transaction_history(spark, folder))
