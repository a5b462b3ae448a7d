import random

import numpy as np
import pytest

from tessera.llm.spelling_variants import WordIndex, letter_words, near_words, spelling_variants


def one_error(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``, by trying all."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def invented_words(n, seed=3):
    rng = random.Random(seed)
    return sorted({"".join(rng.choices("abé", k=rng.randrange(6, 9))) for _ in range(n)})


def test_index_finds_errors_behind_the_exact_part():
    words = invented_words(150)
    index = WordIndex(words[::2])
    exact = [len(w) // 2 for w in words]
    query, hit = index.near(words, np.array(exact))
    expected = {
        (q, h)
        for q, a in enumerate(words)
        for h, b in enumerate(words[::2])
        if one_error(a, b) and a[: exact[q]] == b[: exact[q]]
    }
    assert set(zip(query.tolist(), hit.tolist(), strict=True)) == expected


@pytest.mark.parametrize("index_words", [20, 8192])
def test_near_words_equal_brute_force(spark, index_words):
    """With small indexes, groups of one beginning are dealt into several."""
    rng = random.Random(4)
    number = {w: rng.randrange(5, 9) for w in invented_words(300)}
    rows = spark.createDataFrame(list(number.items()), "word string, n long")
    got = {r.word: (r.near, r.best_n, r.best) for r in near_words(rows, index_words).collect()}
    expected = {}
    for a in number:
        near = [b for b in number if one_error(a, b)]
        if near:
            best = min(near, key=lambda b: (-number[b], b))
            expected[a] = len(near), number[best], best
    assert got == expected


def test_forms_lead_to_their_root(spark):
    times = {"spelling": 200, "speling": 30, "spelin": 6, "spelink": 5, "another": 7, "anather": 4, "short": 90}
    rows = spark.createDataFrame([(w,) for w, n in times.items() for _ in range(n)] + [(None,)], "word string")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(rows).collect()}
    assert got == {
        "spelling": (None, "spelling", 200, 1, None),
        "speling": ("spelling", "spelling", 30, 3, 200),
        "spelin": ("speling", "spelling", 6, 2, 30),
        "spelink": ("speling", "spelling", 5, 2, 30),
        "another": (None, "another", 7, 0, None),
    }
    assert spelling_variants(rows.limit(0)).count() == 0


def test_letter_words(spark):
    docs = spark.createDataFrame([(1, "Ábcdef-GHIJKL mnopq Ærstuv9wxyzab", 5), (2, None, 5)], "doc_id long, text string, word int")
    assert [tuple(r) for r in letter_words(docs).collect()] == [(1, "Ábcdef"), (1, "ghijkl"), (1, "Ærstuv"), (1, "wxyzab")]
