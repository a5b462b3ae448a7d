"""Near-duplicate documents by Order MinHash and banded alignment.

To find candidates, a document is its sequence of runs of five words, each labelled
with its occurrence number so that repeats count.  A sketch is the few runs with the
smallest hashes under one random order, kept in the order of the text: two
documents share it only if they share these runs and have them in the same
order, which follows the edit similarity where plain MinHash sees only sets.
Documents that share one of several sketches are candidates.

A candidate pair is verified by aligning its words.  Shared runs, in order and within
the band that the threshold leaves room for, anchor the alignment, and the words
between them are aligned exactly.  A changed word thus costs one word, not the
five runs that it breaks.

Large groups of near copies never become all their pairs.  First each document is
aligned only with the first document of each of its sketches.  That joins
most groups into one component; only sketches whose documents still lie in
several components are then compared further, in blocks, and pairs already
joined are skipped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.groups import block_pairs, sorted_groups
from tessera.llm.storage import materialize
from tessera.llm.words import label_repeats, mix, run_hashes, text_slices, word_hashes

RUN_WORDS = 5
SKETCHES = 16  # two texts that differ in one word of 20 share none of them with probability 0.0003, and in one of 10 with 0.04
SKETCH_RUNS = 2
BLOCK_ROWS = 500
_LAST = np.uint32((1 << 32) - 1)
_ORDERS = (mix(np.arange(1, 2 * 64 + 1, dtype=np.uint64)).reshape(-1, 2) | np.uint64(1)).astype(np.uint32)


def order_sketches(runs: np.ndarray, sketches: int = SKETCHES, size: int = SKETCH_RUNS) -> np.ndarray:
    """The ``size`` smallest runs under each random order, hashed in text order."""
    keys = np.empty((sketches, size + 1), dtype=np.uint64)
    short = (runs >> np.uint64(32)).astype(np.uint32)  # runs are well mixed, and half the width is ordered faster
    for i, (change, factor) in enumerate(_ORDERS[:sketches]):
        order = (short ^ change) * factor
        least = []
        for _ in range(min(size, len(order))):
            least.append(int(order.argmin()))
            order[least[-1]] = _LAST
        keys[i] = i
        keys[i, : len(least)] = runs[sorted(least)]
    return np.array([run_hashes(key, size + 1)[0] for key in keys])


def common_words(a: list[int], b: list[int]) -> int:
    """The length of the longest common subsequence, a whole row of the table at a time in the bits of one number."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every = free = (1 << len(a)) - 1  # the zeros of ``free`` are words of ``a`` that end a longer alignment
    for word in b:
        if found := free & places.get(word, 0):
            free = (free + found | free - found) & every
    return len(a) - free.bit_count()


def _longest_increasing(places: np.ndarray) -> np.ndarray:
    """Where the members of a longest increasing subsequence are, by patience sorting."""
    if (places[1:] > places[:-1]).all():
        return np.arange(len(places))
    tails: list[int] = []
    last: list[int] = []
    before = np.full(len(places), -1)
    for i, place in enumerate(places.tolist()):
        at = bisect_left(tails, place)
        before[i] = last[at - 1] if at else -1
        tails[at : at + 1] = [place]
        last[at : at + 1] = [i]
    chain = [last[-1]]
    while before[chain[-1]] >= 0:
        chain.append(before[chain[-1]])
    return np.array(chain[::-1])


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Words that ``a`` and ``b`` share in the same order, over the words of the longer one.

    0.0 may be returned for any similarity under ``least``.
    """
    longer = max(len(a), len(b))
    needed = least * longer - 1e-9
    if min(len(a), len(b)) < needed:
        return 0.0
    if not longer:
        return 1.0
    _, at_a, at_b = np.intersect1d(_runs(a), _runs(b), assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= longer - needed
    in_a = np.argsort(at_a[near])
    at_a, at_b = at_a[near][in_a], at_b[near][in_a]
    if len(at_a):
        chain = _longest_increasing(at_b)
        at_a, at_b = at_a[chain], at_b[chain]
    # Runs that follow each other in both texts make one stretch of equal words.
    new = np.flatnonzero((np.diff(at_a, prepend=-2) != 1) | (np.diff(at_b, prepend=-2) != 1))
    length = np.diff(np.append(new, len(at_a))) + min(RUN_WORDS, len(a), len(b)) - 1
    common = i = j = 0
    stretches = zip(at_a[new].tolist(), at_b[new].tolist(), length.tolist(), strict=True)
    for start_a, start_b, size in [*stretches, (len(a), len(b), 0)]:
        overlap = max(i - start_a, j - start_b, 0)
        if overlap >= size > 0:
            continue
        start_a, start_b = start_a + overlap, start_b + overlap
        if common + min(len(a) - i, len(b) - j) < needed:
            return 0.0
        if start_a > i and start_b > j:
            common += common_words(a[i:start_a].tolist(), b[j:start_b].tolist())
        common += size - overlap
        i, j = start_a + size - overlap, start_b + size - overlap
    return common / longer


def _runs(words: np.ndarray) -> np.ndarray:
    return label_repeats(run_hashes(words.astype(np.uint64), RUN_WORDS))


def _words(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, dtype=np.uint32)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        keys = np.concatenate([order_sketches(_runs(w)) for w in word_hashes(batch["text"].to_pylist())]).view(np.int64)
        node = np.repeat(batch["node"].to_numpy(), SKETCHES)
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(keys)], ["node", "key"])


def _worded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        words = [w.astype(np.uint32).tobytes() for w in word_hashes(batch["text"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(words, pa.binary())], ["node", "words"])


def text_links(texts: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that join all near duplicates among ``texts`` (``node, text``; equal texts have equal nodes).

    Each link is a pair of at least ``similarity``.  Not every such pair is
    returned, but every one that shares a sketch is joined through links.
    """
    sketches = materialize(texts.mapInArrow(_sketched, "node long, key long").distinct(), "sketches")
    first = sketches.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("_n")).filter("_n > 1")
    shared = materialize(sketches.join(first.drop("_n"), "key"), "shared-sketches")
    # Both sides of the joins below grow with the corpus, so none is broadcast at any size.
    candidates = texts.join(shared.select("node").distinct().hint("merge"), "node", "left_semi")
    words = materialize(candidates.mapInArrow(_worded, "node long, words binary").dropDuplicates(["node"]), "words")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["words_a"], batch["words_b"], strict=True)
            linked = [aligned_similarity(_words(a.as_py()), _words(b.as_py()), similarity) >= similarity for a, b in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    pairs = shared.filter("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    both = pairs.join(words.toDF("b", "words_b").hint("merge"), "b").join(words.toDF("a", "words_a").hint("merge"), "a")
    to_first = materialize(both.select("a", "b", "words_a", "words_b").mapInArrow(aligned, "a long, b long"), "links")
    joined = connected_components(to_first)

    # Sketches whose documents are not yet one component; with two documents, their only pair is done.
    placed = shared.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = placed.groupBy("key").agg(
        F.count("*").alias("_n"), F.min("component").alias("_low"), F.max("component").alias("_high")
    )
    open_keys = apart.filter("_n > 2 and _low < _high").select("key")
    keys_of = sketches.groupBy("node").agg(F.sort_array(F.collect_set("key")).alias("keys"))  # at most SKETCHES each
    rest = placed.join(open_keys, "key").filter("node <> first").select("key", "node", "component")
    met = block_pairs(materialize(rest, "open-sketches"), "key", "node", BLOCK_ROWS).join(keys_of, "node").join(words, "node")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "_pair"):
            if links := _compare(group, similarity):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], ["a", "b"])

    columns = ["_pair", "_side", "key", "node", "component", "keys", "words"]
    further = met.select(columns).repartition("_pair").sortWithinPartitions("_pair").mapInArrow(compared, "a long, b long")
    return to_first.union(further)


def _compare(group: pa.Table, similarity: float) -> list[tuple[int, int]]:
    """Links that join components of two blocks of one sketch; pairs that meet under an earlier sketch are left to it."""
    side, node = group["_side"].to_pylist(), group["node"].to_pylist()
    keys, here = [set(k) for k in group["keys"].to_pylist()], group["key"][0].as_py()
    words = [_words(w) for w in group["words"].to_pylist()]
    root = {c: c for c in group["component"].to_pylist()}
    component = group["component"].to_pylist()

    def top(c: int) -> int:
        while root[c] != c:
            root[c] = c = root[root[c]]
        return c

    # No alignment shares more words than the two texts have in common.
    size = np.array([len(w) for w in words])
    common = _in_common([label_repeats(w.astype(np.uint64)) for w in words])
    enough = common >= similarity * np.maximum(size[:, None], size) - 1e-6
    links = []
    for i, j in zip(*map(np.ndarray.tolist, np.nonzero(np.triu(enough, 1))), strict=True):
        if side[i] == side[j] != 2 or top(component[i]) == top(component[j]) or min(keys[i] & keys[j]) != here:
            continue
        if aligned_similarity(words[i], words[j], similarity) >= similarity:
            links.append((node[i], node[j]))
            root[top(component[i])] = top(component[j])
    return links


def _in_common(words: list[np.ndarray]) -> np.ndarray:
    """How many labelled words each two texts have in common."""
    text = np.repeat(np.arange(len(words)), [len(w) for w in words])
    _, column, number = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
    shared = number[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    text, column = text[shared][order], column[order]
    common = np.zeros((len(words), len(words)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):  # so many words at a time
        a, b = np.searchsorted(column, (start, start + 4096))
        has = np.zeros((len(words), 4096), dtype=np.float32)
        has[text[a:b], column[a:b] - start] = 1
        common += has @ has.T
    return common


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, text_id, class_id, kept`` for every row of ``docs``.

    Documents whose texts are equal, or joined by pairs of at least
    ``similarity`` (words in common and in order, over those of the longer text), share
    ``class_id``: the smallest doc_id among them.
    ``kept`` marks one row of each class.  A null text counts as empty, and
    empty texts are copies of each other.  Texts of fewer than five words are
    only joined if all their words are equal.  A class whose doc_ids are all null has a null
    class_id.  ``text_id`` is a hash of the text.
    """
    low = F.lit(-(1 << 63))  # stands for a null doc_id
    texts = docs.select("doc_id", text_id(), F.coalesce("text", F.lit("")).alias("text")).withColumnRenamed("text_id", "node")
    ids = materialize(
        texts.select("doc_id", "node", F.coalesce(F.col("doc_id").cast("long"), low).alias("_id")).withColumn(
            "_row", F.monotonically_increasing_id()
        ),
        "document-ids",
    )
    component = connected_components(text_links(texts.select("node", "text"), similarity))
    labelled = ids.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = labelled.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.min(F.struct(F.col("doc_id").isNull(), "_id", "_row")).alias("_first")
    )
    return labelled.join(classes, "component").select(
        "doc_id", F.col("node").alias("text_id"), "class_id", (F.col("_row") == F.col("_first._row")).alias("kept")
    )


def text_id() -> Column:
    """What equal texts have in common: a 64-bit hash; a null text counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id")


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, all columns as they were."""
    kept = near_duplicate_classes(docs, similarity).filter("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_id").alias("_kept_text")
    )
    found = docs.withColumn("_text_id", text_id()).join(
        kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text_id") == F.col("_kept_text"))
    )
    # Repeated rows of one document are all found; one of them stays.
    return found.dropDuplicates(["_kept_id", "_kept_text"]).select(docs.columns)
