"""Event-time views of binned points: daily top cells and day-over-day change."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_day, utc_hour
from tessera.operators.grid import STANDARD_GRID, Grid, neighbor_count, row_and_column, scatter_totals
from tessera.sources.tables import materialize


def daily_cell_counts(cells: DataFrame, ts: str = "batch_ts") -> DataFrame:
    """Points per UTC day of ``ts`` and cell; rows without a time are left out."""
    return (
        cells.where(F.col(ts).isNotNull())
        .groupBy(utc_day(ts).alias("day"), "cell_id")
        .agg(F.count(F.lit(1)).alias("point_count"))
    )


def top_cells_per_day(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fullest cells of each day, ties by ascending cell id.

    The per-day window gets a partial group limit before its shuffle, so a
    day with many cells still forwards only ``k`` rows per task.
    """
    w = Window.partitionBy("day").orderBy(F.desc("point_count"), F.asc("cell_id"))
    return (
        daily.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("day", "rank", "cell_id", "point_count")
    )


def day_over_day(daily: DataFrame) -> DataFrame:
    """Each day's cell count against the same cell on the previous calendar day.

    A cell's days are read in order, and the day before counts only if it is the calendar's.
    """
    w = Window.partitionBy("cell_id").orderBy("day")
    adjacent = F.lag("day").over(w) == F.date_sub("day", 1)
    prev = F.when(adjacent, F.lag("point_count").over(w)).otherwise(0).cast("long")
    return daily.withColumn("prev_count", prev).select(
        "day", "cell_id", "point_count", "prev_count", (F.col("point_count") - F.col("prev_count")).alias("change")
    )


def delivery_sessions(deliveries: DataFrame, gap_hours: int = 1) -> DataFrame:
    """When each feed was delivering: ``feed, session_start, session_end, files, lines, quiet_hours``.

    ``deliveries`` has ``feed, file, batch_ts`` and their number of ``lines``.  One more than ``gap_hours`` after
    the one before it, in order of batch_ts, starts a session; ``quiet_hours`` passed since the feed's last session.
    """
    micros = F.unix_micros("batch_ts")
    in_order = Window.partitionBy("feed").orderBy("batch_ts")
    # Equal instants never start more than one session, and come together in the running sum.
    pause = F.coalesce(micros - F.lag(micros).over(in_order) > gap_hours * 3_600_000_000, F.lit(False))
    session = F.sum(F.col("_pause").cast("int")).over(in_order)
    sessions = (
        deliveries.withColumn("_pause", pause).withColumn("_session", session)
        .groupBy("feed", "_session")
        .agg(
            F.min("batch_ts").alias("session_start"),
            F.max("batch_ts").alias("session_end"),
            F.countDistinct("file").alias("files"),
            F.sum("lines").alias("lines"),
        )
    )
    before = F.lag(F.unix_micros("session_end")).over(Window.partitionBy("feed").orderBy("_session"))
    quiet = (F.unix_micros("session_start") - before) / 3_600_000_000
    return sessions.select("feed", "session_start", "session_end", "files", "lines", quiet.alias("quiet_hours"))


def drop_late_rows(
    rows: DataFrame,
    event: str = "batch_ts",
    arrival: str = "arrived_at",
    delay_hours: int = 24,
    latest_before: Column | None = None,
) -> DataFrame:
    """Keep rows whose event time is not behind the stream's watermark.

    A row's watermark is the latest event time among rows that arrived
    strictly earlier, less ``delay_hours``; rows arriving together share
    it, and the first arrivals have none.  This is the rule a streaming
    watermark applies when each arrival instant is one micro-batch.
    ``latest_before`` is the latest event time of rows that arrived before these.

    The running maximum over arrival instants is computed in two levels so
    that no task holds every instant: a maximum per arrival day, a running
    maximum over days (one row per day), and a running maximum within each
    day (partitioned by day).
    """
    day = utc_day(arrival)
    instants = rows.groupBy(arrival).agg(F.max(event).alias("_m")).withColumn("_day", day)
    per_day = instants.groupBy("_day").agg(F.max("_m").alias("_dm"))
    days_before = per_day.select(
        "_day",
        F.max("_dm").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_days"),
    )
    within = Window.partitionBy("_day").orderBy(arrival).rowsBetween(Window.unboundedPreceding, -1)
    marks = (
        instants.select("_day", arrival, F.max("_m").over(within).alias("_prev_in_day"))
        .join(days_before, "_day")
        .select(
            arrival,
            (
                F.greatest("_prev_days", "_prev_in_day", F.lit(None) if latest_before is None else latest_before) - F.expr(f"INTERVAL {int(delay_hours)} HOURS")
            ).alias("_watermark"),
        )
    )
    return (
        rows.join(marks, arrival)
        .where(F.col("_watermark").isNull() | (F.col(event) >= F.col("_watermark")))
        .drop("_watermark")
    )


def hourly_cell_counts(cells: DataFrame, event: str = "batch_ts") -> DataFrame:
    """Points per UTC hour of ``event`` and cell."""
    return cells.groupBy(utc_hour(event).alias("window_start"), "cell_id").agg(
        F.count(F.lit(1)).alias("point_count")
    )


def space_time_hotspots(cells: DataFrame, grid: Grid = STANDARD_GRID, ts: str = "batch_ts", least: float = 2.576) -> DataFrame:
    """Cells and days whose surroundings hold more points than chance explains (Getis-Ord Gi*).

    Every cell of the grid on every UTC day from the first to the last is a cube, empty or not.
    A cube's block is itself and all cubes at most one row, column and day away.  Its score is the
    distance of the block's points from their expectation, in standard deviations; cubes of
    at least ``least`` are returned: ``day, cell_id, point_count, block_points, score``.

    Only occupied cubes are stored.  Their counts are sent to the cells around them and then
    to the days around those, so empty cubes come up only next to occupied ones; no other can
    have a positive score.
    """
    daily = materialize(
        daily_cell_counts(cells, ts).withColumns(row_and_column(grid.n_cols)), "daily-cells"
    )
    whole = daily.agg(
        F.min("day").alias("first"),
        F.max("day").alias("last"),
        F.sum("point_count").alias("points"),
        F.sum(F.col("point_count").cast("decimal(38,0)") * F.col("point_count")).alias("squares"),
    ).first()
    days = (whole["last"] - whole["first"]).days + 1 if whole["points"] else 0
    n = days * grid.n_cells
    spread = n * int(whole["squares"] or 0) - int(whole["points"] or 0) ** 2  # n * n times the variance
    mean, deviation = (whole["points"] / n, math.sqrt(spread) / n) if n else (0.0, 0.0)
    around = scatter_totals(daily, grid.n_rows, grid.n_cols, keys=("day",)).select(
        "day", "cell_id", "point_count", (F.col("point_count") + F.col("neighbor_sum")).alias("layer")
    )
    steps = F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("_step")
    moved = around.select("*", steps).withColumn("day", F.date_add("day", F.col("_step")))
    blocks = (
        moved.where(F.col("day").between(F.lit(whole["first"]), F.lit(whole["last"])))
        .groupBy("day", "cell_id")
        .agg(
            F.sum(F.when(F.col("_step") == 0, F.col("point_count")).otherwise(0)).alias("point_count"),
            F.sum("layer").alias("block_points"),
        )
        .withColumns(row_and_column(grid.n_cols))
    )
    layers = 1 + (F.col("day") > F.lit(whole["first"])).cast("int") + (F.col("day") < F.lit(whole["last"])).cast("int")
    cubes = (neighbor_count(F.col("cell_row"), F.col("cell_col"), grid.n_rows, grid.n_cols) + 1) * layers
    expected_spread = F.lit(deviation) * F.sqrt((F.lit(float(n)) * cubes - cubes * cubes) / F.lit(float(max(n - 1, 1))))
    score = F.try_divide(F.col("block_points") - F.lit(mean) * cubes, expected_spread)
    return blocks.withColumn("score", score).where(F.col("score") >= least).select(
        "day", "cell_id", "point_count", "block_points", "score"
    )
