import random
from collections import defaultdict

import numpy as np
import pytest

from tessera.llm import near_dedup

VOCABULARY = [f"w{i}" for i in range(2000)]


def edited(words, share, rng):
    """A copy in which this share of the words is replaced, dropped or doubled."""
    out = []
    at = set(rng.sample(range(len(words)), round(share * len(words))))
    for i, word in enumerate(words):
        out += [word] if i not in at else rng.choice([[rng.choice(VOCABULARY)], [], [word, rng.choice(VOCABULARY)]])
    return out


def common_subsequence(a, b):
    """By the plain table of all prefixes."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_common_words_equal_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(12))] for _ in range(2))
        assert near_dedup.common_words(a, b) == common_subsequence(a, b)


@pytest.mark.parametrize("share", [0.0, 0.03, 0.1, 0.18, 0.5])
def test_alignment_is_close_to_the_longest_one(share):
    rng = random.Random(2)
    for _ in range(20):
        a = rng.choices(VOCABULARY[:300], k=rng.randrange(40, 200))
        b = edited(a, share, rng)
        exact = common_subsequence(a, b) / max(len(a), len(b))
        found = near_dedup.aligned_similarity(*(np.array([int(w[1:]) * 7919 for w in x], dtype=np.uint64) for x in (a, b)), 0.8)
        assert found <= exact + 1e-9
        if exact >= 0.8:
            assert found >= exact - 0.02


@pytest.mark.parametrize(("share", "least"), [(0.01, 1.0), (0.03, 0.99), (0.05, 0.95), (0.1, 0.85)])
def test_edited_copies_are_linked_and_others_are_not(spark, share, least):
    """Texts of 300 words with one edited copy each; unrelated ones share a passage of 60 words."""
    rng = random.Random(3)
    passage = rng.choices(VOCABULARY, k=60)
    texts = {}
    for i in range(100):
        words = rng.choices(VOCABULARY, k=240) + passage
        texts[2 * i], texts[2 * i + 1] = words, edited(words, share, rng)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    classes = defaultdict(set)
    for row in near_dedup.near_duplicate_classes(docs).collect():
        classes[row.class_id].add(row.doc_id)
    for members in classes.values():
        assert members <= {min(members), min(members) + 1} and min(members) % 2 == 0 or len(members) == 1
    assert sum(len(m) == 2 for m in classes.values()) >= least * 100


def test_large_groups_equal_brute_force(spark):
    """A group of many copies of copies: classes are the components of all pairs that are similar enough."""
    rng = random.Random(4)
    first = rng.choices(VOCABULARY, k=60)
    texts = [first]
    for _ in range(60):
        texts.append(edited(rng.choice(texts[-8:]), 0.04, rng))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    root = list(range(len(texts)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if common_subsequence(a, b) >= 0.8 * max(len(a), len(b)):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    assert found == {i: top(i) for i in range(len(texts))}
