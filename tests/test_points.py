from pyspark.sql import functions as F

from tessera.functions.text import shortest_float_text
from tessera.operators import grid as G
from tessera.plans.points import density_report_from_files, run_density_report
from tessera.sources import landing
from tessera.sources.tables import new_run_dir
from tessera.sources.textfiles import read_lines
from tests.conftest import line_table

# The 13-line point sample of the original job (two corners doubled).
SAMPLE = [
    "(1,1)", "(1,1)", "(1,21)", "(1,21)", "(21,1)", "(21,21)", "(1, 9999)",
    "(9999,9999)", "(9999,1)", "(1,5000)", "(9999,5000)", "(5000,1)", "(5000,9999)",
]


def chain(spark, lines):
    points = landing.parse_points(line_table(spark, lines))
    counts = G.cell_counts(G.assign_cells(points))
    totals = G.neighborhood_totals(counts)
    scores = G.relative_density(totals)
    return points, counts, totals, scores


def test_sample_chain_sizes_and_scores(spark):
    points, counts, totals, scores = chain(spark, SAMPLE)
    assert points.count() == 13
    assert counts.count() == 11
    assert totals.count() == 45
    assert scores.count() == 38
    positive = {r.cell_id: r.score for r in scores.where("score > 0").collect()}
    assert positive == {249501: 1.5, 249001: 2.5, 249502: 1.0, 249002: 1.6}
    top = [r.cell_id for r in G.top_k_cells(scores, 100).orderBy("rank").collect()]
    assert len(top) == 38
    assert top[:5] == [249001, 249002, 249501, 249502, 2]


def test_neighbor_reports_both_modes(spark):
    run = run_density_report(line_table(spark, SAMPLE))
    texts = {r.cell_id: r.neighbors_text for r in run.report.collect()}
    assert texts[249001] == "{248501:0.0};{248502:0.0};{249002:1.6};{249501:1.5};{249502:1.0}"
    assert texts[249501] == "{249001:2.5};{249002:1.6};{249502:1.0}"
    assert texts[2] == "{501:0.0};{502:0.0}"
    pairs = sum(len(r.neighbors) for r in run.result.collect())
    assert pairs == 106
    assert run.line_counts == {"lines": 13, "invalid_lines": 0}

    written = run_density_report(line_table(spark, SAMPLE), as_written=True)
    texts = {r.cell_id: r.neighbors_text for r in written.report.collect()}
    # The double of the 32-bit score is 1.600000023841858; its text is that of the float.
    assert texts[249001] == "{248501:0.0};{248502:0.0};{249002:1.6}"
    assert texts[249501] == "{249001:2.5};{249002:1.6};{249502:1.0}"
    assert sum(len(r.neighbors) for r in written.result.collect()) == 78


def test_cell_boundaries(spark):
    cases = {
        "1,10000": 1, "20,9981": 1, "21,9981": 2, "1,9980": 501, "10000,1": 250000,
        "20.9,10000": 1, "20.9999999,10000": 2, "1,10000,extra": 1,
    }
    lines = list(cases)
    cells = G.assign_cells(landing.parse_points(line_table(spark, lines)))
    got = {r.line_id: r.cell_id for r in cells.collect()}
    assert got == {i + 1: cases[line] for i, line in enumerate(lines)}


def test_parse_accepts_layouts(spark):
    lines = ["(1, 9999)", "1,9999", " 1 ,9999\r", "1.0E0,9999,gps"]
    pts = landing.parse_points(line_table(spark, lines)).collect()
    assert [(p.x, p.y) for p in pts] == [(1.0, 9999.0)] * 4


def test_quarantine_reasons(spark):
    cases = {
        "": "fields", "   ": "fields", "null": "fields", "5,": "fields", "3;4": "fields",
        "abc,def": "number", ",5": "number", "NaN,5": "number", "5,Infinity": "number",
        "1e39,5": "number", "0x10,5": "number", "5d,5": "number",
        "0,10000": "domain", "10001,5": "domain", "-5,5": "domain", "0.5,5": "domain",
    }
    lines = list(cases)
    q = landing.point_quarantine(line_table(spark, lines)).collect()
    got = {r.line: r.reason for r in q}
    assert got == cases


def test_neighbors_at_the_cutoff(spark):
    cells = spark.createDataFrame([(24949,), (24950,), (1,)], "cell_id long").withColumns(
        {"cell_row": F.floor((F.col("cell_id") - 1) / 500).cast("long"), "cell_col": (F.col("cell_id") - 1) % 500}
    )
    n = {r.cell_id: r.n for r in G.neighbor_cells(cells).groupBy("cell_id").agg(F.count("*").alias("n")).collect()}
    assert n == {24949: 8, 24950: 8, 1: 3}
    skipped = G.expand_neighbors(cells, 500, 500, skip_lower_row_from=24950)
    n = {r.cell_id: r.n for r in skipped.groupBy("cell_id").agg(F.count("*").alias("n")).collect()}
    assert n == {24949: 8, 24950: 5, 1: 3}
    assert sorted(r.neighbor_id for r in G.neighbor_cells(cells).where("cell_id = 1").collect()) == [2, 501, 502]


def test_even_grid_scores_one_everywhere(spark):
    grid = G.Grid(1, 100, 1, 100, 20)
    pts = [(float(x), float(y)) for x in range(10, 100, 20) for y in range(10, 100, 20)]
    df = spark.createDataFrame(pts, "x float, y float")
    scores = G.relative_density(G.neighborhood_totals(G.cell_counts(G.assign_cells(df, grid), grid), grid), grid)
    assert scores.count() == 25
    assert {r.score for r in scores.collect()} == {1.0}


def test_one_cell_wide_grid(spark):
    assert G.Grid(1, 20, 1, 10000, 20).n_cols == 1
    df = spark.createDataFrame([(5.0, 5.0), (5.0, 30.0)], "x float, y float")
    grid = G.Grid(1, 20, 1, 60, 20)
    totals = G.neighborhood_totals(G.cell_counts(G.assign_cells(df, grid), grid), grid)
    scores = {r.cell_id: (r.neighbor_count, r.score) for r in G.relative_density(totals, grid).collect()}
    # Rows from the top: y 41..60 is row 0, 21..40 row 1, 1..20 row 2.
    assert scores == {1: (1, 0.0), 2: (2, 2.0), 3: (1, 1.0)}


def test_cell_counts_sum_to_points(spark, data_dir):
    from tessera.plans import points as P

    n = P.parse_points(spark, data_dir).count()
    total = P.cell_counts(spark, data_dir).agg(F.sum("point_count")).first()[0]
    assert total == n
    hist = P.cell_count_histogram(spark, data_dir).agg(F.sum("cells"), F.sum(F.col("cells") * F.col("point_count"))).first()
    assert hist[0] == 250000 and hist[1] == n


def test_quarantine_and_points_partition_lines(spark, data_dir):
    from tessera.plans import points as P

    lines = P.point_lines(spark, data_dir).count()
    assert P.parse_points(spark, data_dir).count() + P.point_quarantine(spark, data_dir).count() == lines


def test_isolated_cells_are_the_unscored_occupied(spark, data_dir):
    from tessera.plans import points as P

    occupied = P.cell_counts(spark, data_dir).select("cell_id")
    scored = P.relative_density(spark, data_dir).select("cell_id")
    iso = P.isolated_cells(spark, data_dir).select("cell_id")
    assert occupied.join(scored, "cell_id", "left_anti").exceptAll(iso).count() == 0
    assert iso.join(scored, "cell_id").count() == 0


def test_text_of_32_bit_scores(spark):
    texts = ["1.6", "0.0", "0.001", "3.1E-4", "1.2345678E7", "9999999.0", "52152.0", "1.0E7", "0.33333334", "0.1"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("score", F.col("t").cast("float").cast("double"))
    assert [r[0] for r in rows.select(shortest_float_text("score")).collect()] == texts


def test_saved_report_as_written_is_read_back(spark):
    out = new_run_dir(spark, "as_written")
    run = run_density_report(line_table(spark, SAMPLE), out=out, as_written=True)
    saved = {r.line for name in ("P2_B", "P2_C") for r in read_lines(spark, f"{run.path}/{name}").collect()}
    assert "(249001,{248501:0.0};{248502:0.0};{249002:1.6})" in saved and not any("000002" in line for line in saved)


def test_report_from_files_equals_the_report(spark):
    source = new_run_dir(spark, "files") + "/a b 50%"
    lines = line_table(spark, [*SAMPLE, "bad", "3,3\r"])
    lines.select("line").repartition(3).write.text(source)
    got = density_report_from_files(spark, source, new_run_dir(spark, "from_files")).collect()
    top = run_density_report(lines).top.orderBy("rank").collect()
    assert [(r.pos, r.line.split(",")[0]) for r in sorted((r for r in got if r.output == "P2_B"), key=lambda r: r.pos)] == [
        (r["rank"], f"({r.cell_id}") for r in top
    ]
    assert {r.pos for r in got if r.output == "P2_C"} == {None}


def test_points_that_are_numbers_give_the_same_report(spark):
    points = landing.parse_points(line_table(spark, SAMPLE)).selectExpr("int(x) x", "int(y) y")
    outside = spark.createDataFrame([(0, 5), (5, 10001)], "x int, y int")
    run = run_density_report(landing.classify_points(points.union(outside)))
    assert run.result.collect() == run_density_report(line_table(spark, SAMPLE)).result.collect()
    assert run.line_counts["invalid_lines"] == 2
