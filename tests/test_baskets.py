import datetime as dt
import random
from itertools import combinations
from math import log
from statistics import median

import pytest

from tessera.operators import quality, words
from tessera.operators import transactions as T


def test_pairs_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(f"c{rng.randrange(40)}", rng.choice(["lamp", "desk", "Rug", "é", "", "vase", "cup"])) for _ in range(150)]
    got = {tuple(r) for r in T.bought_together(spark.createDataFrame(rows, "cust_id string, description string"), 0.2).collect()}
    kept = [r for r in rows if r[1]]
    n = len({c for c, _ in kept})
    buyers = {p: {c for c, q in kept if q == p} for _, p in kept}
    expected = set()
    for a, b in combinations(sorted(buyers), 2):
        both = len(buyers[a] & buyers[b])
        if both >= 0.2 * n:
            expected.add((a, b, len(buyers[a]), len(buyers[b]), both, both * n / (len(buyers[a]) * len(buyers[b]))))
    assert got == expected and expected


def test_unusual_transactions_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(str(i), f"c{rng.randrange(6)}", float(rng.choice([10, 12, 14, 16, 18, 100, -50]))) for i in range(150)]
    rows += [("a", "one", 5.0), ("b", "same", 3.0), ("c", "same", 3.0), ("d", "same", 90.0)]
    got = {tuple(r) for r in T.unusual_transactions(spark.createDataFrame(rows, "trans_id string, cust_id string, total double")).collect()}
    expected = set()
    for cust in {c for _, c, _ in rows}:
        own = [r for r in rows if r[1] == cust]
        usual = median(t for *_, t in own)
        spread = median(abs(t - usual) for *_, t in own)
        for trans_id, _, total in own if spread else []:
            score = round(0.6745 * abs(total - usual) / spread, 6)
            if score > 3.5:
                expected.add((trans_id, cust, total, usual, spread, score))
    assert got == expected and expected


def test_retention_by_first_week(spark):
    monday = dt.datetime(2026, 11, 2)
    rows = [("a", 5.0, monday), ("a", 7.0, monday + dt.timedelta(days=15)), ("b", 1.0, monday + dt.timedelta(days=6, hours=23)), ("c", 2.0, monday + dt.timedelta(days=7))]
    got = T.customer_retention(spark.createDataFrame(rows, "cust_id string, total double, arrived_at timestamp")).collect()
    day = monday.date()
    week = dt.timedelta(days=7)
    assert {tuple(r) for r in got} == {
        (day, day, 2, 2, 1.0, 6.0), (day, day + 2 * week, 2, 1, 0.5, 7.0), (day + week, day + week, 1, 1, 1.0, 2.0)
    }


@pytest.mark.parametrize("bucket_hours", [1, 6])
def test_overlapping_files_equal_brute_force(spark, bucket_hours):
    rng = random.Random(3)
    start = dt.datetime(2026, 11, 1)
    files = {}
    for i in range(40):
        a = start + dt.timedelta(minutes=10 * rng.randrange(300))
        files[f"landing/x/feed{i % 2}-{i}.txt"] = (a, a + dt.timedelta(minutes=10 * rng.choice([-1, 0, 3, 40, 200])))
    rows = [(f, *span) for f, span in files.items()] + [("landing/x/feed0-none.txt", None, start)]
    got = {tuple(r) for r in quality.overlapping_deliveries(
        spark.createDataFrame(rows, "file string, batch_ts timestamp, arrived_at timestamp"), bucket_hours
    ).collect()}
    expected = set()
    whole = {f: s for f, s in files.items() if s[0] <= s[1]}
    for x, y in combinations(whole, 2):
        (sa, a), (sb, b) = sorted(((whole[f][0], f) for f in (x, y)))
        ea, eb = whole[a][1], whole[b][1]
        if a.split("-")[0] == b.split("-")[0] and sb <= ea:
            expected.add((a.split("/")[-1].split("-")[0], a, b, sb, min(ea, eb), sb > sa and eb < ea))
    assert got == expected and expected


def test_file_keywords_equal_brute_force(spark):
    """Invented words; one is in every file, and ties are common."""
    rng = random.Random(4)
    files = {f"f{i}": ["all"] + [f"w{rng.randrange(25)}" for _ in range(rng.randrange(3, 40))] for i in range(5)}
    rows = [(f, "“" + " ".join(part).upper() + "!”") for f, own in files.items() for part in (own[:4], own[4:])] + [("empty", " . ")]
    got = {(r.file, r["rank"], r.word, r["count"], r.files, r.score) for r in words.file_keywords(
        words.normalized_words(spark.createDataFrame(rows, "file string, line string"), keep=("file",)), 10
    ).collect()}
    expected = set()
    for file, own in files.items():
        spread = {w: sum(w in other for other in files.values()) for w in own}
        score = {w: round(own.count(w) * log(len(files) / spread[w]), 6) for w in own}
        for rank, word in enumerate(sorted(score, key=lambda w: (-score[w], w))[:10], 1):
            expected.add((file, rank, word, own.count(word), spread[word], score[word]))
    assert got == expected
    assert any(row[2] == "all" and row[-1] == 0 for row in got)  # kept where fewer than ten words score higher
