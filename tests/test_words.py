from pyspark.sql import functions as F

from tessera.operators import words as W
from tests.conftest import line_table

SAMPLE = ["a b a", " a  B", "b.  ", "", "   ", "a\tb"]


def test_tokens(spark):
    toks = W.tokenize(line_table(spark, SAMPLE))
    by_line = {}
    for r in toks.orderBy("line_id", "pos").collect():
        by_line.setdefault(r.line_id, []).append(r.word)
    assert by_line == {1: ["a", "b", "a"], 2: ["", "a", "", "B"], 3: ["b."], 4: [""], 6: ["a\tb"]}


def test_word_counts(spark):
    counts = {r.word: r["count"] for r in W.word_counts(W.tokenize(line_table(spark, SAMPLE))).collect()}
    assert counts == {"a": 3, "": 3, "b": 1, "B": 1, "b.": 1, "a\tb": 1}
    assert W.count_lines(line_table(spark, SAMPLE)).first()[0] == 6


def test_bigrams_law(spark):
    lines = line_table(spark, SAMPLE)
    pairs = W.bigram_counts(lines).agg(F.sum("count")).first()[0]
    toks = W.tokenize(lines)
    lines_with_tokens = toks.select("line_id").distinct().count()
    assert pairs == toks.count() - lines_with_tokens


def test_normalized_words(spark):
    lines = ["Café CAFÉ café", "STRASSE straße", "co-op, (co-op)!", "a b\tc"]
    counts = {r.word: r["count"] for r in W.normalized_word_counts(line_table(spark, lines)).collect()}
    assert counts == {"café": 3, "strasse": 2, "co-op": 2, "a": 1, "b": 1, "c": 1}


def test_heavy_words_bounds(spark):
    lines = ["the the the of a"] * 200 + [f"w{i}" for i in range(5000)]
    toks = W.tokenize(line_table(spark, lines))
    heavy = {r.word: r.est_count for r in W.heavy_words(toks, share=0.01, capacity=100).collect()}
    n = toks.count()
    assert {"the", "of", "a"} <= set(heavy)
    assert all(abs(heavy[w] - c) <= 0.01 * n for w, c in [("the", 600), ("of", 200), ("a", 200)])
    assert not any(w.startswith("w") for w in heavy)


def test_vocabulary_size(spark):
    lines = line_table(spark, SAMPLE)
    row = W.vocabulary_size(lines, W.tokenize(lines)).first()
    assert (row.distinct_words, row.total_tokens, row.line_count) == (6, 10, 6)
