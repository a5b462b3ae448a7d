import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import words as W
from tessera.plans import search as S
from tessera.plans import text
from tessera.sources.tables import new_run_dir
from tests.conftest import line_table


def found(log, query):
    return sorted((r.file, r.line_no) for r in S.search(log, query).collect())


def test_entries_and_searches(spark):
    lines = line_table(spark, ["The cat", "", "the dog, the CAT."], file="f")
    log = S.run_search_index(lines, new_run_dir(spark, "test_index"))
    rows = {r.word: (r.file, r["count"], r.line_nos) for r in S.search_index(log).collect()}
    assert rows == {"cat": ("f", 2, [1, 3]), "dog": ("f", 1, [3]), "the": ("f", 3, [1, 3])}
    assert found(log, "Dog cat") == [("f", 3)]
    assert found(log, "cat CAT the") == [("f", 1), ("f", 3)]
    assert found(log, "bird cat") == found(log, " ... ") == found(log, "") == []


def test_days_are_added_once_and_files_may_span_them(spark):
    first = line_table(spark, ["a b"], file="f", arrived_at=dt.datetime(2026, 11, 1))
    # The same file goes on, and repeats its first line number, on the next day.
    second = line_table(spark, ["b", "b c"], start_id=5, file="f", arrived_at=dt.datetime(2026, 11, 2))
    root = new_run_dir(spark, "test_index_days")
    S.run_search_index(first, root)
    S.run_search_index(first.unionByName(second), root)
    log = S.run_search_index(first.unionByName(second), root)
    rows = {r.word: (r["count"], r.line_nos) for r in S.search_index(log).collect()}
    assert rows == {"a": (1, [1]), "b": (3, [1, 2]), "c": (1, [2])}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_index_of_whole_tables_equals_brute_force(spark, tables):
    lines = text.text_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], tables))
    log = S.run_search_index(lines, new_run_dir(spark, "test_index_whole"))
    index = S.search_index(log)
    totals = {r.word: r.n for r in index.groupBy("word").agg(F.sum("count").alias("n")).collect()}
    assert totals == {r.word: r["count"] for r in W.normalized_word_counts(lines).collect()}
    by_line = {}
    for r in W.normalized_words(lines, keep=("file", "line_no")).collect():
        by_line.setdefault((r.file, r.line_no), set()).add(r.word)
    common = sorted(totals, key=lambda w: (-totals[w], w))
    for words in (common[:1], common[:3], [common[0], common[40]], [common[-1]]):
        assert found(log, " ".join(words)) == sorted(k for k, held in by_line.items() if held >= set(words))


def test_a_search_hands_its_words_to_the_scan(spark, capsys):
    log = S.run_search_index(line_table(spark, ["a b c"]), new_run_dir(spark, "test_index_plan"))
    S.search(log, "b c").explain("formatted")
    assert "In(word, [b,c])" in capsys.readouterr().out.replace("[c,b]", "[b,c]")
