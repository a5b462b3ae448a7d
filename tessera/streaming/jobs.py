"""Structured Streaming jobs that keep point, word and customer results current.

Each job reads landed lines as a stream, keeps its aggregation state in
Spark's state store (checkpointed under the job's folder), and hands every
micro-batch to ``foreachBatch``, which writes a new data folder and commits
it in a :class:`~tessera.plans.store.CommitLog` keyed by the batch id.  A
batch replayed after a restart finds its key committed and is skipped, so
the stored result is exactly-once: no loss, no double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_hour
from tessera.operators import grid as G
from tessera.operators import transactions as T
from tessera.operators import words as W
from tessera.operators.quality import feed_of
from tessera.operators.timeline import delivery_sessions, drop_late_rows
from tessera.plans.ingest import store_transactions
from tessera.plans.store import CommitLog, bucket_of, replace_rows, write_folder
from tessera.sources import landing
from tessera.sources.tables import materialize

POINT_LINES_SCHEMA = (
    "line_id bigint, file string, line_no int, line string, batch_ts timestamp, arrived_at timestamp"
)
TRANS_LINES_SCHEMA = POINT_LINES_SCHEMA
TEXT_LINES_SCHEMA = "line_id bigint, file string, line_no int, line string, arrived_at timestamp"
CELL_COUNT_SCHEMA = "cell_id bigint, point_count bigint"
TOP_SCHEMA = "rank int, cell_id bigint, score double"
WORD_SCHEMA = "word string, count bigint"
WINDOW_SCHEMA = "window_start timestamp, cell_id bigint, point_count bigint"
DELIVERY_SCHEMA = "feed string, file string, batch_ts timestamp, lines bigint"
SESSION_SCHEMA = (
    "feed string, session_start timestamp, session_end timestamp, files bigint, lines bigint, quiet_hours double"
)
HOUR_MICROS = 3_600_000_000
CUSTOMER_SCHEMA = "cust_id string, base_count bigint, high_count bigint"


def line_stream(spark: SparkSession, source: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """Landed line files under ``source`` as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _run(stream: DataFrame, root: str, mode: str, handle) -> CommitLog:
    """Run ``stream`` until the available input is consumed.

    ``handle(batch_df, log)`` returns the folders to commit for one batch, alone or with the job's state.
    """
    log = CommitLog(stream.sparkSession, root)
    done = log.keys()

    def each(batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) in done:
            return
        result = handle(batch, log)
        folders, state = result if isinstance(result, tuple) else (result, None)
        log.commit(folders, keys=[str(batch_id)], state=state)
        done.add(str(batch_id))

    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(each)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log


def _valid_cells(lines: DataFrame) -> DataFrame:
    return G.assign_cells(landing.parse_points(lines))


def stream_cell_counts(lines: DataFrame, root: str) -> CommitLog:
    """Per-cell point counts, the whole table replaced after each batch."""
    counts = _valid_cells(lines).groupBy("cell_id").agg(F.count(F.lit(1)).alias("point_count"))

    def handle(batch: DataFrame, log: CommitLog) -> dict:
        return {"table": write_folder(batch, log.new_folder("table"))}

    return _run(counts, root, "complete", handle)


def stream_density_top_k(lines: DataFrame, root: str, k: int = 100) -> CommitLog:
    """The ``k`` densest cells relative to their neighbors, after each batch.

    The state is the per-cell counts (bounded by the grid); each batch
    scores the current counts and replaces the stored top-k.
    """
    counts = _valid_cells(lines).groupBy("cell_id").agg(F.count(F.lit(1)).alias("point_count"))

    def handle(batch: DataFrame, log: CommitLog) -> dict:
        cells = batch.withColumns(
            {
                "cell_row": F.floor((F.col("cell_id") - 1) / G.STANDARD_GRID.n_cols).cast("long"),
                "cell_col": (F.col("cell_id") - 1) % G.STANDARD_GRID.n_cols,
            }
        )
        top = G.top_k_cells(G.relative_density(G.neighborhood_totals(cells)), k)
        return {"top": write_folder(top, log.new_folder("top"))}

    return _run(counts, root, "complete", handle)


def stream_word_counts(lines: DataFrame, root: str) -> CommitLog:
    """Token frequencies; each batch rewrites the buckets of words whose counts changed."""
    counts = W.word_counts(W.tokenize(lines, keep=()))

    def handle(batch: DataFrame, log: CommitLog) -> dict:
        return log.upsert("table", WORD_SCHEMA, batch, "word", replace_rows("word"))

    return _run(counts, root, "update", handle)


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop repeated ``line_id`` rows, however late they or their first copy arrive.

    Every id seen is kept as state, so large streams should run with the
    RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
    """
    return lines.dropDuplicates(["line_id"])


def stream_high_value_customers(lines: DataFrame, root: str) -> CommitLog:
    """Per-customer base and high counts; each batch rewrites the buckets of customers that changed."""
    parsed = landing.classify_transaction_lines(_distinct_lines(lines)).where(F.col("n_fields") >= 5)
    counts = T.customer_decision_counts(parsed)

    def handle(batch: DataFrame, log: CommitLog) -> dict:
        return log.upsert("table", CUSTOMER_SCHEMA, batch, "cust_id", replace_rows("cust_id"))

    return _run(counts, root, "update", handle)


def high_value_from(table: DataFrame) -> DataFrame:
    return table.where(T.qualifies()).select("cust_id", "base_count", "high_count")


def stream_ingest_transactions(lines: DataFrame, root: str) -> CommitLog:
    """Merge each batch's lines into the stored table, as batch ingestion does.

    Read it with ``current_transactions`` and ``quarantined`` of
    :mod:`tessera.plans.ingest`.
    """
    classified = landing.classify_transaction_lines(_distinct_lines(lines))

    def handle(batch: DataFrame, log: CommitLog) -> dict:
        return store_transactions(batch, log)

    return _run(classified, root, "append", handle)


def stream_windowed_cell_counts(lines: DataFrame, root: str, delay_hours: int = 24) -> CommitLog:
    """Hourly event-time counts per cell; rows behind the stream by more than ``delay_hours`` are dropped.

    A row is late if its event time lies more than the delay before the latest event time that
    arrived strictly earlier, within its own micro-batch too, so results do not depend on how
    the stream is cut into batches.  A batch must hold whole arrival instants, in order.  The
    latest event time is committed with each batch's counts.

    A window's counts are emitted once, when no later row can belong to it; until then
    they are kept apart.  :func:`windowed_counts` reads both.
    """

    def handle(batch: DataFrame, log: CommitLog) -> tuple[dict, str | None]:
        timed = landing.parse_points(batch.where("batch_ts IS NOT NULL"), keep=("batch_ts", "arrived_at"))
        # One row per delivery and cell, so lines are parsed once and all else is small.
        reduced = materialize(
            G.assign_cells(timed).groupBy("arrived_at", "batch_ts", "cell_id").agg(F.count(F.lit(1)).alias("point_count")),
            "timed-cells",
        )
        seen = log.state()
        latest = F.lit(int(seen) if seen else None).cast("long")
        kept = drop_late_rows(reduced, "batch_ts", "arrived_at", delay_hours, F.timestamp_micros(latest))
        counts = kept.select(utc_hour("batch_ts").alias("window_start"), "cell_id", "point_count")
        newest = reduced.agg(F.max(F.unix_micros("batch_ts"))).first()[0]
        now = max((int(x) for x in (seen, newest) if x is not None), default=None)
        still_open = log.read("open", WINDOW_SCHEMA, latest_only=True).unionByName(counts)
        windows = materialize(
            still_open.groupBy("window_start", "cell_id").agg(F.sum("point_count").alias("point_count")), "open-windows"
        )
        final = F.unix_micros("window_start") + (1 + delay_hours) * HOUR_MICROS <= F.lit(now).cast("long")
        closed = F.coalesce(final, F.lit(False))
        return {
            "final": write_folder(windows.where(closed), log.new_folder("final")),
            "open": write_folder(windows.where(~closed), log.new_folder("open")),
        }, None if now is None else str(now)

    return _run(lines, root, "append", handle)


def windowed_counts(log: CommitLog) -> DataFrame:
    """All windows' counts: the final ones, and the open ones as they stand."""
    return log.read("final", WINDOW_SCHEMA).unionByName(log.read("open", WINDOW_SCHEMA, latest_only=True))


def stream_feed_sessions(lines: DataFrame, root: str) -> CommitLog:
    """Keep every feed's sessions current as its files land.

    Lines are reduced to one row per file and batch time, whose numbers are stored by feed.
    A batch works out the sessions of the feeds it touches again, since a late file can join two.
    :func:`feed_sessions` reads them.
    """

    def handle(batch: DataFrame, log: CommitLog) -> dict:
        landed = batch.where("batch_ts IS NOT NULL").groupBy(feed_of().alias("feed"), "file", "batch_ts").agg(
            F.count(F.lit(1)).alias("lines")
        )

        def add(stored: DataFrame, new: DataFrame) -> DataFrame:
            return stored.unionByName(new).groupBy("feed", "file", "batch_ts").agg(F.sum("lines").alias("lines"))

        folders = log.upsert("deliveries", DELIVERY_SCHEMA, landed, "feed", add)
        if folders:
            path = folders["deliveries"]
            touched = log.spark.read.schema(DELIVERY_SCHEMA).parquet(*[f"{path}/bucket={b}" for b in log.buckets_in(path)])
            sessions = delivery_sessions(touched).withColumn("bucket", bucket_of("feed"))
            folders["sessions"] = write_folder(sessions.repartition("bucket"), log.new_folder("sessions"), "bucket")
        return folders

    return _run(lines, root, "append", handle)


def feed_sessions(log: CommitLog) -> DataFrame:
    return log.read_buckets("sessions", SESSION_SCHEMA)
