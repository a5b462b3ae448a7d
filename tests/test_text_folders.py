"""Both report jobs from a folder of plain text files."""

import pytest

from tessera.plans.points import run_density_report
from tessera.plans.transactions import run_transaction_report
from tessera.sources.textfiles import read_lines


@pytest.fixture
def folder(tmp_path):
    place = tmp_path / "till 100%+"  # characters that file URIs escape, and one that they keep
    (place / "day 1").mkdir(parents=True)
    return place


def saved(spark, path):
    return sorted(r.value for r in spark.read.text(str(path)).collect())


def test_file_names_and_line_numbers(spark, folder):
    (folder / "day 1" / "a+b é.txt").write_text("x\n\ny \r\n", encoding="utf-8", newline="")
    rows = sorted(tuple(r) for r in read_lines(spark, str(folder)).collect())
    assert rows == [("day 1/a+b é.txt", 1, "x"), ("day 1/a+b é.txt", 2, ""), ("day 1/a+b é.txt", 3, "y \r")]


def test_transaction_report(spark, folder, tmp_path):
    # Made up for the test.  Equal lines are two transactions, as they stand in different places.
    (folder / "day 1" / "t.txt").write_text("1,A,700,2,tea\n1,A,700,2,tea\n2,B,300,1,milk\nbroken\n")
    run = run_transaction_report(read_lines(spark, str(folder)), out=str(tmp_path / "out"))
    assert run.line_counts == {"lines": 4, "rejected_lines": 1}
    stats = {r.num_items: r for r in spark.table("stats_by_item_count").collect()}
    assert (stats[2].sum_total, stats[2].min_total, stats[2].max_total) == (1400, 700, 700)
    assert {r.cust_id: r.tx_count for r in spark.table("customer_counts").collect()} == {"A": 2, "B": 1}
    assert len(saved(spark, tmp_path / "out" / "T2")) == 2
    assert len(saved(spark, tmp_path / "out" / "T6")) == 1
    with pytest.raises(FileExistsError):
        run_transaction_report(read_lines(spark, str(folder)), out=str(tmp_path / "out"))


def test_density_report(spark, folder, tmp_path):
    (folder / "day 1" / "p.txt").write_text("(5,5)\n(6,6)\n(25,5)\nnot a point\n")
    run = run_density_report(read_lines(spark, str(folder)), out=str(tmp_path / "out"), run_id="r", k=2)
    assert run.line_counts == {"lines": 4, "invalid_lines": 1}
    top = [(r.cell_id, r.score) for r in run.top.orderBy("rank").collect()]
    assert saved(spark, tmp_path / "out" / "r" / "P2_B") == sorted(f"({c},{s})" for c, s in top)
    # The first cell has 2 points and one other point in its 3 neighbors.
    assert top[0][1] == pytest.approx(6.0)
    assert len(saved(spark, tmp_path / "out" / "r" / "P2_C")) == 2
