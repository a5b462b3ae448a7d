"""Spelling variants among the words of a corpus, found with an FM-index.

Two words are near if one inserted, deleted or replaced code point turns one into
the other.  One error leaves one half of a word untouched, so each word is
searched twice: its first half is matched exactly and the second with one error,
then the second half exactly and the first with one error.  Each search runs in
one direction, so it needs one of the two indexes of a bidirectional FM-index:
over the words reversed, and over the words as they are.

The index of a set of words is the Burrows-Wheeler transform of all of them, each
closed by a delimiter.  A search state is an interval of ranks of suffixes; one
table row gives the intervals after every possible next letter, so all branches
of thousands of words advance together.

A half has three code points at least.  So words that share their first (or last) three
are dealt to the same task, and no index ever holds the whole vocabulary.  Groups
too large for one index are dealt into several, which each see all words of the group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import sorted_groups
from tessera.llm.storage import materialize

MIN_LETTERS = 6  # at least; shorter halves would not fill the group key
KEY_LETTERS = 3
INDEX_WORDS = 8192  # to one index
SEARCHED_AT_ONCE = 2048
VARIANT_RATIO = 5
_SCHEMA = "word string, near long, best_n long, best string"


class WordIndex:
    """An FM-index over words, read from their first letter on."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)[:-1]))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        self.alphabet = np.unique(letters)
        self.codes = np.searchsorted(self.alphabet, letters) + 1  # 0 is the delimiter
        # Backward search reads a text from its end, so every word is stored reversed, before its delimiter.
        ends = np.cumsum(self.lengths + 1) - 1
        text = np.zeros(len(letters) + len(words), dtype=np.int64)
        place = np.arange(len(letters)) - np.repeat(self.starts, self.lengths)
        text[np.repeat(ends, self.lengths) - 1 - place] = self.codes
        # Delimiters sort by word, so no comparison of suffixes goes past one.
        rank = text + len(words) - 1
        rank[ends] = np.arange(len(words))
        step = 1
        while True:
            later = np.zeros(len(rank), dtype=np.int64)
            later[:-step] = rank[step:] + 1
            _, rank = np.unique(rank * (len(rank) + len(self.alphabet) + 1) + later, return_inverse=True)
            if rank.max() == len(rank) - 1:
                break
            step *= 2
        order = np.argsort(rank)
        before = text[order - 1]  # the transform; the first word starts behind the last delimiter
        self.counts = np.zeros((len(text) + 1, len(self.alphabet) + 1), dtype=np.int32)
        self.counts[np.arange(1, len(text) + 1), before] = 1
        np.cumsum(self.counts, axis=0, out=self.counts)
        self.first = np.concatenate(([0], np.cumsum(self.counts[-1])[:-1]))
        whole = order[before == 0]  # suffixes that are a whole word, in rank order
        self.word_of = np.searchsorted(ends, whole)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Letter codes of all words, where each starts, and their lengths; -1 for letters unknown here."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        at = np.searchsorted(self.alphabet, letters)
        known = self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == letters
        return np.where(known, at + 1, -1), np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths

    def _step(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter; empty where no word goes on with it."""
        first = self.first[code]
        known = code > 0
        return first + np.where(known, self.counts[low, code], 0), first + np.where(known, self.counts[high, code], 0)

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, indexed word) that differ by one error behind the first ``exact`` letters."""
        codes, starts, lengths = self.encode(words)
        codes = np.append(codes, -1)
        query = np.arange(len(words))
        low, high = np.zeros(len(words), dtype=np.int64), np.full(len(words), len(self.lengths), dtype=np.int64)
        for i in range(int(exact.max(initial=0))):
            on = i < exact[query]
            after = self._step(codes[starts[query] + np.where(on, i, 0)], low, high)
            low, high = np.where(on, after[0], low), np.where(on, after[1], high)
            query, low, high = (x[low < high] for x in (query, low, high))
        at = exact[query]
        one: list[tuple[np.ndarray, ...]] = []  # states with their error behind them
        while len(query):
            inside = at < lengths[query]
            expected = np.where(inside, codes[starts[query] + np.where(inside, at, 0)], -1)
            one.append((query[inside], at[inside] + 1, low[inside], high[inside]))  # a letter is missing
            lows, highs = self.counts[low], self.counts[high]
            state, code = np.nonzero(highs[:, 1:] > lows[:, 1:])
            code += 1
            to_low, to_high = self.first[code] + lows[state, code], self.first[code] + highs[state, code]
            same = code == expected[state]
            other, replaced = ~same, ~same & inside[state]
            one.append((query[state[replaced]], at[state[replaced]] + 1, to_low[replaced], to_high[replaced]))
            one.append((query[state[other]], at[state[other]], to_low[other], to_high[other]))  # a letter is added
            query, at, low, high = query[state[same]], at[state[same]] + 1, to_low[same], to_high[same]
        query, at, low, high = (np.concatenate(x) for x in zip(*one, strict=True)) if one else [np.empty(0, int)] * 4
        found = []
        while len(query):
            done = at == lengths[query]
            word = self.counts[low[done], 0], self.counts[high[done], 0]
            hit = word[1] > word[0]
            found.append(query[done][hit] * len(self.lengths) + self.word_of[word[0][hit]])
            query, at, low, high = (x[~done] for x in (query, at, low, high))
            low, high = self._step(codes[starts[query] + at], low, high)
            query, at, low, high = (x[low < high] for x in (query, at + 1, low, high))
        pairs = np.unique(np.concatenate(found)) if found else np.empty(0, dtype=np.int64)
        return np.divmod(pairs, len(self.lengths))


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word searched in an index: how many near words that has, and the most frequent one."""
    for group in sorted_groups(batches, "_index"):
        reverse = group["_reverse"][0].as_py()
        words = group["word"].to_pylist()
        turned = [w[::-1] for w in words] if reverse else words
        held = np.flatnonzero(group["_held"].to_numpy())
        number = group["n"].to_numpy()[held]
        index = WordIndex([turned[i] for i in held])
        # Among the near words, the most frequent one comes first, then the first by code points.
        order = np.lexsort((np.argsort(np.argsort(np.array([words[i] for i in held], dtype=object))), -number))
        place = np.empty(len(held), dtype=np.int64)
        place[order] = np.arange(len(held))
        for start in range(0, len(words), SEARCHED_AT_ONCE):
            part = turned[start : start + SEARCHED_AT_ONCE]
            length = np.array([len(w) for w in part])
            query, hit = index.near(part, length - length // 2 if reverse else length // 2)
            if reverse:  # those with the same first half were found from there
                new = [
                    not words[held[h]].startswith(words[start + q][: length[q] // 2])
                    for q, h in zip(query.tolist(), hit.tolist(), strict=True)
                ]
                query, hit = query[np.array(new, dtype=bool)], hit[np.array(new, dtype=bool)]
            if not len(query):
                continue
            searched, first, near = np.unique(query, return_index=True, return_counts=True)
            best = order[np.minimum.reduceat(place[hit], first)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([words[start + q] for q in searched], pa.string()),
                    pa.array(near, pa.int64()),
                    pa.array(number[best], pa.int64()),
                    pa.array([words[held[b]] for b in best], pa.string()),
                ],
                ["word", "near", "best_n", "best"],
            )


def near_words(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """``word, near, best_n, best``: how many words are near, and the most frequent of them.

    ``words`` has distinct ``word`` of six code points or more, and ``n``.  Words with no near
    word have no row.  Ties of ``best`` go to the first word in code-point order.
    """
    ways = F.array(
        F.struct(F.lit(False).alias("_reverse"), F.substring("word", 1, KEY_LETTERS).alias("_key")),
        F.struct(F.lit(True).alias("_reverse"), F.substring("word", -KEY_LETTERS, KEY_LETTERS).alias("_key")),
    )
    keyed = words.select("word", "n", F.inline(ways))
    shared = math.ceil(2 * words.count() / index_words) or 1  # indexes that small groups are dealt to
    groups = keyed.groupBy("_reverse", "_key").agg(F.ceil(F.count("*") / index_words).cast("int").alias("_indexes"))
    placed = keyed.join(groups, ["_reverse", "_key"]).withColumn(
        "_own", F.pmod(F.xxhash64("word"), F.col("_indexes")).cast("int")
    )
    dealt = placed.withColumn("_at", F.explode(F.sequence(F.lit(0), F.col("_indexes") - 1))).select(
        "word",
        "n",
        "_reverse",
        (F.col("_at") == F.col("_own")).alias("_held"),
        F.when(F.col("_indexes") == 1, F.xxhash64("_reverse", F.pmod(F.xxhash64("_key"), F.lit(shared))))
        .otherwise(F.xxhash64("_reverse", "_key", "_at"))
        .alias("_index"),
    )
    found = dealt.repartition("_index").sortWithinPartitions("_index").mapInArrow(_searched, _SCHEMA)
    first = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word"))).alias("_first")
    return found.groupBy("word").agg(F.sum("near").alias("near"), first).select(
        "word", "near", (-F.col("_first.less")).alias("best_n"), F.col("_first.word").alias("best")
    )


def letter_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``doc_id, word``: every run of at least ``min_letters`` Latin letters in ``text``, A-Z in lower case.

    Letters are A-Z, a-z and U+00C0 to U+00FF.  A null text has no words.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all("text", F.lit("[A-Za-z\\u00C0-\\u00FF]{%d,}" % min_letters), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", capitals, capitals.lower())
    )


def spelling_variants(
    occurrences: DataFrame, min_count: int = 5, ratio: int = VARIANT_RATIO, index_words: int = INDEX_WORDS
) -> DataFrame:
    """The usual form of every word: ``word, form, root, n, n_near, form_n``.

    ``occurrences`` has one row for each time a ``word`` occurs.  Words are those of six code
    points or more that occur ``min_count`` times or more (``n``); null is no word.  ``n_near``
    words are one error away.  ``form`` is the most frequent of them if it occurs ``ratio``
    times as often as the word, with ``form_n`` occurrences, and null otherwise.  ``root`` is where
    the forms of forms end; a word without a form is its own root.  Without words there are no rows.
    """
    counted = (
        occurrences.filter(F.length("word") >= MIN_LETTERS)
        .groupBy("word").agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    words = materialize(counted, "words")
    usual = F.col("best_n") >= ratio * F.col("n")
    forms = materialize(
        words.join(near_words(words, index_words), "word", "left").select(
            "word",
            F.when(usual, F.col("best")).alias("form"),
            "n",
            F.coalesce("near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best_n")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each form is ``ratio`` times as frequent as the word before it, which bounds the way to the root.
    longest = math.log(max(forms.agg(F.max("n")).first()[0] or 1, 1), ratio)
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        roots = materialize(
            roots.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root")), "roots"
        )
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
