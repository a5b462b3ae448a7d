"""Point jobs over the ``point_lines`` and ``grids`` tables of a folder.

Every function takes ``(spark, folder)`` and returns a lazy DataFrame,
except the report job, which also saves its files.  The chain is
lines -> parsed points -> cells -> per-cell counts -> neighborhood totals
-> scores; each step is one of the operators in ``tessera.operators``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import plain_double_text, shortest_float_text
from tessera.operators import grid as G
from tessera.operators import clusters, layouts, quality, spatial, timeline
from tessera.sources import landing
from tessera.sources.sinks import pair_text, write_lines
from tessera.sources.tables import new_run_dir, path_exists, read_table
from tessera.sources.textfiles import read_lines

K = 100
# The original job's bottom-row test compares cell ids with this value.
AS_WRITTEN_ROW_CUTOFF = 24950


def point_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "point_lines")


def parse_points(spark: SparkSession, folder: str) -> DataFrame:
    return landing.parse_points(point_lines(spark, folder))


def point_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return landing.point_quarantine(point_lines(spark, folder))


def assign_cells(spark: SparkSession, folder: str) -> DataFrame:
    cells = G.assign_cells(parse_points(spark, folder))
    return cells.select("line_id", "x", "y", "cell_row", "cell_col", "cell_id")


def cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    return G.cell_counts(G.assign_cells(parse_points(spark, folder)))


def neighbor_cells(spark: SparkSession, folder: str) -> DataFrame:
    return G.neighbor_cells(cell_counts(spark, folder))


def neighborhood_totals(spark: SparkSession, folder: str) -> DataFrame:
    return G.neighborhood_totals(cell_counts(spark, folder))


def relative_density(spark: SparkSession, folder: str) -> DataFrame:
    return G.relative_density(neighborhood_totals(spark, folder))


def top_k_cells(spark: SparkSession, folder: str) -> DataFrame:
    return G.top_k_cells(relative_density(spark, folder), K)


def neighbor_scores(spark: SparkSession, folder: str) -> DataFrame:
    scores = relative_density(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    return G.neighbor_scores(G.top_k_cells(scores, K), scores, k=K)


def neighbor_report(spark: SparkSession, folder: str) -> DataFrame:
    return G.neighbor_report(neighbor_scores(spark, folder))


def isolated_cells(spark: SparkSession, folder: str) -> DataFrame:
    return G.isolated_cells(neighborhood_totals(spark, folder))


def cell_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return G.cell_count_histogram(cell_counts(spark, folder))


def hot_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return G.hot_blocks(neighborhood_totals(spark, folder), K)


def duplicate_points(spark: SparkSession, folder: str) -> DataFrame:
    lines = point_lines(spark, folder)
    return quality.duplicate_points(landing.parse_points(lines, keep=("file",)), lines.count())


def late_point_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_files(point_lines(spark, folder))


def grid_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return layouts.grid_coverage(parse_points(spark, folder), read_table(spark, folder, "grids"))


def density_report_multi_grid(spark: SparkSession, folder: str) -> DataFrame:
    return layouts.top_cells_per_layout(
        parse_points(spark, folder), read_table(spark, folder, "grids"), k=10
    )


def _timed_cells(spark: SparkSession, folder: str) -> DataFrame:
    points = landing.parse_points(point_lines(spark, folder), keep=("batch_ts",))
    return G.assign_cells(points)


def windowed_top_cells(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.top_cells_per_day(timeline.daily_cell_counts(_timed_cells(spark, folder)), 10)


def space_time_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.space_time_hotspots(_timed_cells(spark, folder))


def density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.density_clusters(parse_points(spark, folder))


def density_shift(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.day_over_day(timeline.daily_cell_counts(_timed_cells(spark, folder)))


def sampled_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.sampled_cell_counts(G.assign_cells(parse_points(spark, folder)), 0.01, seed=42)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.approx_quantiles(relative_density(spark, folder), "score", [0.5, 0.9, 0.99, 0.999])


def hotspot_regions(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.hotspot_regions(relative_density(spark, folder), min_score=3.0)


def quadtree_cells(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.quadtree_cells(parse_points(spark, folder), max_points=10_000)


def kmeans_points(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.kmeans(parse_points(spark, folder), k=12, seed=42)


@dataclass
class DensityReport:
    """Outputs of one run of the hotspot job."""

    result: DataFrame
    top: DataFrame
    report: DataFrame
    scores: DataFrame
    path: str | None
    observation: Observation

    @property
    def line_counts(self) -> dict:
        """``lines`` read and ``invalid_lines`` dropped (after the run's first action)."""
        return self.observation.get


def run_density_report(
    lines: DataFrame,
    out: str | None = None,
    run_id: str | None = None,
    k: int = K,
    as_written: bool = False,
    grid: G.Grid = G.STANDARD_GRID,
) -> DensityReport:
    """The whole hotspot job: lines in, top cells and neighbor lists out.

    Invalid lines are dropped and counted by an observation on the parse,
    so counting costs no extra pass.  The scores are persisted because both
    the top-k and the neighbor join read them.  With ``out``, writes
    ``<out>/<run_id>/P2_B`` ('(cell_id,score)' in rank order) and
    ``<out>/<run_id>/P2_C`` ('(cell_id,neighbors_text)', one file), and
    fails if ``<out>/<run_id>`` exists.  ``as_written`` reproduces the
    original job: 32-bit float scores, written as such, and its bottom-row test.
    ``lines`` may be points classified already (:func:`landing.classify_points`).
    """
    classified = lines if "reason" in lines.columns else landing.classify_point_lines(lines, grid)
    spark = lines.sparkSession
    run_id = run_id or datetime.now().strftime("%Y.%m.%d.%H.%M.%S")
    path = f"{out.rstrip('/')}/{run_id}" if out else None
    if path and path_exists(spark, path):
        raise FileExistsError(path)
    obs = Observation("point_lines")
    classified = classified.observe(
        obs,
        F.count(F.lit(1)).alias("lines"),
        F.count(F.col("reason")).alias("invalid_lines"),
    )
    points = classified.where(F.col("reason").isNull()).select("x", "y")
    counts = G.cell_counts(G.assign_cells(points, grid), grid)
    scores = G.relative_density(
        G.neighborhood_totals(counts, grid), grid, float32=as_written
    ).persist(StorageLevel.MEMORY_AND_DISK)
    top = G.top_k_cells(scores, k).persist(StorageLevel.MEMORY_AND_DISK)
    cutoff = AS_WRITTEN_ROW_CUTOFF if as_written else None
    number_text = shortest_float_text if as_written else plain_double_text
    report = G.neighbor_report(G.neighbor_scores(top, scores, grid, k, skip_lower_row_from=cutoff), number_text)
    result = G.density_result(top, report)
    if path:
        b = top.select("rank", "cell_id", number_text("score").alias("score"))
        write_lines(b.select("rank", pair_text(b, "cell_id", "score").alias("line")), f"{path}/P2_B", order_by=["rank"])
        write_lines(
            report.select("cell_id", pair_text(report, "cell_id", "neighbors_text").alias("line")),
            f"{path}/P2_C",
            single_file=True,
        )
    return DensityReport(result, top, report, scores, path, obs)


def density_report(spark: SparkSession, folder: str) -> DataFrame:
    """The hotspot job over ``point_lines``, saved under a new run folder."""
    run = run_density_report(point_lines(spark, folder), out=new_run_dir(spark, "density_report"))
    return run.result


def density_report_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The hotspot job as originally computed (32-bit scores, row-test fault)."""
    run = run_density_report(
        point_lines(spark, folder), out=new_run_dir(spark, "density_report_as_written"), as_written=True
    )
    return run.result


def density_report_generated(spark: SparkSession, folder: str) -> DataFrame:
    """The hotspot job over points that are numbers already, saved under a new run folder."""
    points = landing.classify_points(read_table(spark, folder, "generated_points").select("x", "y"))
    return run_density_report(points, out=new_run_dir(spark, "density_report_generated")).result


def density_report_from_files(spark: SparkSession, source: str, out: str) -> DataFrame:
    """The hotspot job from a folder of text files to one of report files, which are read back.

    Columns: ``output`` ('P2_B' or 'P2_C'), ``line``, and ``pos``, the place in P2_B from 1 (null for P2_C).
    """
    run = run_density_report(read_lines(spark, source), out=out)
    saved = {name: read_lines(spark, f"{run.path}/{name}") for name in ("P2_B", "P2_C")}
    in_order = saved["P2_B"].select(F.lit("P2_B").alias("output"), "line", F.col("line_no").alias("pos"))
    return in_order.union(saved["P2_C"].select(F.lit("P2_C"), "line", F.lit(None).cast("int")))


def windowed_cell_counts_late(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly event-time counts per cell, rows more than a day behind dropped."""
    points = landing.parse_points(point_lines(spark, folder), keep=("batch_ts", "arrived_at"))
    timed = points.where(F.col("batch_ts").isNotNull())
    kept = timeline.drop_late_rows(timed, "batch_ts", "arrived_at", delay_hours=24)
    return timeline.hourly_cell_counts(G.assign_cells(kept))


# Reference SQL (DuckDB) over the table views, used by the tests.  Points:
# delete parentheses, take the first two comma fields, require strict
# decimal syntax and a finite 32-bit value whose truncation is in 1..10000.
PARSE_POINTS_SQL = r"""
WITH f AS (
  SELECT line_id,
         regexp_extract(translate(line, '()', ''), '^([^,]*)', 1) AS fx,
         regexp_extract(translate(line, '()', ''), '^[^,]*,([^,]*)', 1) AS fy,
         regexp_matches(translate(line, '()', ''), '^[^,]*,.*[^,]') AS two
  FROM point_lines
), n AS (
  SELECT line_id, two,
    CASE WHEN regexp_full_match(fx, '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
         THEN TRY_CAST(regexp_replace(fx, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END AS x,
    CASE WHEN regexp_full_match(fy, '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
         THEN TRY_CAST(regexp_replace(fy, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) END AS y
  FROM f
)
SELECT line_id, x, y FROM n
WHERE two AND isfinite(x) AND isfinite(y)
  AND trunc(x) BETWEEN 1 AND 10000 AND trunc(y) BETWEEN 1 AND 10000
"""

CELL_COUNTS_SQL = f"""
WITH p AS ({PARSE_POINTS_SQL}),
c AS (SELECT (10000 - CAST(trunc(y) AS BIGINT)) // 20 AS cell_row,
             (CAST(trunc(x) AS BIGINT) - 1) // 20 AS cell_col FROM p)
SELECT cell_row * 500 + cell_col + 1 AS cell_id, cell_row, cell_col, count(*) AS point_count
FROM c GROUP BY cell_row, cell_col
"""

# Neighborhood by equi-join of every cell with the eight offsets, instead
# of the library's scatter-and-sum.
RELATIVE_DENSITY_SQL = f"""
WITH c AS ({CELL_COUNTS_SQL}),
o AS (SELECT * FROM (VALUES (-1,-1),(-1,0),(-1,1),(0,-1),(0,1),(1,-1),(1,0),(1,1)) t(dr, dc)),
touched AS (
  SELECT DISTINCT c.cell_row + o.dr AS r, c.cell_col + o.dc AS k FROM c, o
  WHERE c.cell_row + o.dr BETWEEN 0 AND 499 AND c.cell_col + o.dc BETWEEN 0 AND 499
  UNION SELECT cell_row, cell_col FROM c
),
sums AS (
  SELECT t.r, t.k, coalesce(max(own.point_count), 0) AS point_count,
         coalesce(sum(nb.point_count), 0) AS neighbor_sum
  FROM touched t
  LEFT JOIN c own ON own.cell_row = t.r AND own.cell_col = t.k
  LEFT JOIN o ON true
  LEFT JOIN c nb ON nb.cell_row = t.r + o.dr AND nb.cell_col = t.k + o.dc
  GROUP BY t.r, t.k
)
SELECT r * 500 + k + 1 AS cell_id, r AS cell_row, k AS cell_col,
       CAST(point_count AS BIGINT) AS point_count, CAST(neighbor_sum AS BIGINT) AS neighbor_sum,
       CAST(((least(r + 1, 499) - greatest(r - 1, 0) + 1) * (least(k + 1, 499) - greatest(k - 1, 0) + 1) - 1) AS INTEGER) AS neighbor_count,
       point_count * ((least(r + 1, 499) - greatest(r - 1, 0) + 1) * (least(k + 1, 499) - greatest(k - 1, 0) + 1) - 1) / CAST(neighbor_sum AS DOUBLE) AS score
FROM sums WHERE neighbor_sum > 0
"""

TOP_K_CELLS_SQL = f"""
WITH s AS ({RELATIVE_DENSITY_SQL})
SELECT CAST(row_number() OVER (ORDER BY score DESC, cell_id) AS INTEGER) AS rank, cell_id, score
FROM s ORDER BY score DESC, cell_id LIMIT 100
"""
