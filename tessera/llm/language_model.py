"""Scoring texts with a hierarchical Pitman-Yor language model.

Every word seen in training has a restaurant for the words that follow it, and so
has the start of a text.  A following word is a customer there, at a table of its
word; each table is in turn a customer of the parent restaurant, which all
contexts share.  Words that a context hasn't seen are thus predicted by the
parent, and words that no text has seen by the mass the parent keeps for new
words.

Tables are seated by Gibbs sampling: all customers of a word in a restaurant are
seated anew, given the rest, and the new seating is accepted by its weight.
Words are sampled side by side, given the restaurants' totals of the pass
before.  Scores use predictive probabilities averaged over the last seatings.
A single customer has a single table, so passes go over repeated pairs only.

Pairs of words are dealt into buckets of bounded size by their rarer side, so no
task gathers a frequent word from the whole corpus.  Pairs of two common words
are scored where their text is read, from a table of bounded size.  The totals of
frequent restaurants are a bounded table too; those of all others are summed up and
sent to the buckets that ask for them, before each pass and before scoring.  Nothing
that grows with the corpus reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import sorted_groups
from tessera.llm.storage import materialize
from tessera.llm.words import mix, word_hashes

FREQUENT_WORDS = 1 << 16  # have small codes, by falling frequency; 0 is the border between texts
COMMON_WORDS = 1 << 10  # the first of them
RARE = np.uint64(1 << 63)  # marks the codes of all other words, which are hashes
CHUNK_TOKENS = 500_000
BUCKET_BYTES = 20_000_000  # of text, on average, whose pairs make a bucket
STRENGTH = 1.0
SWEEPS, BURN_IN = 6, 3


@dataclass(frozen=True)
class Vocabulary:
    """Codes of the frequent words, and how pairs are dealt."""

    hashes: np.ndarray  # sorted
    ranks: np.ndarray
    common: int
    buckets: int

    @property
    def frequent(self) -> int:
        return len(self.hashes) + 1

    def encode(self, words: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return words | RARE
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.ranks[at], words | RARE)

    def bucket(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        both = words * np.uint64(self.common) + contexts
        rarer = np.where(words >= self.common, words, np.where(contexts >= self.common, contexts, both))
        return (mix(rarer + np.uint64(1)) % np.uint64(self.buckets)).astype(np.int32)


@dataclass(frozen=True)
class Totals:
    """What all restaurants share."""

    customers: np.ndarray  # of each frequent word's restaurant
    tables: np.ndarray
    counts: np.ndarray  # of each common word in the corpus
    served: np.ndarray  # its tables in all restaurants
    tokens: int
    all_tables: int
    words: int
    once: int  # pairs seen once, and twice
    twice: int
    single: int  # words with one table in all restaurants, and with two
    double: int

    @property
    def discount(self) -> float:
        return _discount(self.once, self.twice)

    @property
    def parent_discount(self) -> float:
        return _discount(self.single, self.double)

    def back_off(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Probability that a restaurant leaves to its parent."""
        return (STRENGTH + self.discount * tables) / (STRENGTH + customers)

    def parent(self, tables_of_word: np.ndarray) -> np.ndarray:
        """Probability of words in the parent restaurant; those without tables are one event, a new word."""
        new = STRENGTH + self.parent_discount * self.words
        return np.where(tables_of_word > 0, tables_of_word - self.parent_discount, new) / (STRENGTH + self.all_tables)


def _discount(once: int, twice: int) -> float:
    return min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start."""
    new = np.ones(len(columns[0]), dtype=bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _run_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def _stable_order(numbers: np.ndarray, end: int) -> np.ndarray:
    """``np.argsort(numbers, kind="stable")`` of whole numbers from 0 to below ``end``, mostly by a plain sort, which is faster."""
    bits = len(numbers).bit_length()
    if int(end).bit_length() + bits > 63:
        return np.argsort(numbers, kind="stable")
    return np.sort((numbers.astype(np.int64) << bits) | np.arange(len(numbers))) & ((1 << bits) - 1)


def _seat(customers: np.ndarray, opening: np.ndarray, discount: float, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seat each word's customers one after the other: tables, and log weight of the seating.

    ``customers`` must fall.  Beyond eight customers, an eighth more is seated at a time.
    """
    tables, weight = np.ones(len(customers)), np.zeros(len(customers))
    seated = 1
    while n := int(np.searchsorted(-customers, -seated, side="left")):  # those with more customers than seated
        step = np.minimum(max(1, seated // 8), customers[:n] - seated)
        room = opening[:n] + seated - discount * tables[:n]
        weight[:n] += step * np.log(room)
        tables[:n] += draw.binomial(step, opening[:n] / room)
        seated += max(1, seated // 8)
    return tables, weight


def sample_tables(
    words: np.ndarray,
    contexts: np.ndarray,
    customers: np.ndarray,
    totals: Totals,
    seed: int,
    in_context: np.ndarray | None = None,
    elsewhere: np.ndarray | int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Seatings after burn-in: tables of each pair, and tables of each of the sorted ``words`` in all restaurants.

    ``in_context`` are all tables of each pair's restaurant, needed where some aren't frequent, and
    ``elsewhere`` the tables of each distinct word in pairs that aren't given.
    """
    draw = np.random.default_rng(seed)
    first = _starts(words)
    word_of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words))))
    common = words[first] < len(totals.served)  # have pairs elsewhere, too
    served = totals.served[np.where(common, words[first], 0).astype(np.int64)]
    seated = np.flatnonzero(customers > 1)  # a single customer has a single table
    seated = seated[np.argsort(-customers[seated], kind="stable")]
    in_context = totals.tables[contexts.astype(np.int64)] if in_context is None else in_context
    opened = STRENGTH + totals.discount * in_context[seated]
    tables, weight = (customers > 0).astype(np.float64), np.full(len(seated), -np.inf)
    for sweep in range(SWEEPS):
        of_word = np.where(common, served, elsewhere + _run_sums(tables, first))
        proposed, new_weight = _seat(customers[seated], opened * totals.parent(of_word)[word_of[seated]], totals.discount, draw)
        better = np.log(draw.random(len(seated))) < new_weight - weight
        tables[seated[better]], weight[better] = proposed[better], new_weight[better]
        if sweep >= BURN_IN:
            yield tables, np.where(common, served, elsewhere + _run_sums(tables, first))


def _frequent_words(most: int):
    """The most frequent words of some texts at a time, with their counts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                texts = batch["text"].slice(start, 2000).to_pylist()
                words, counts = np.unique(np.concatenate([*word_hashes(texts), np.empty(0, np.uint64)]), return_counts=True)
                top = np.argsort(-counts, kind="stable")[:most]
                yield pa.RecordBatch.from_arrays([pa.array(words[top].view(np.int64)), pa.array(counts[top])], ["word", "n"])

    return counted


def _pack(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, compressed."""
    planes = np.empty((values.itemsize, len(values)), np.uint8)
    for plane, column in zip(planes, values.view(np.uint8).reshape(len(values), values.itemsize).T, strict=True):
        plane[:] = column
    return zstandard.compress(planes, 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    values = np.empty(planes.shape[1], kind)
    for column, plane in zip(values.view(np.uint8).reshape(len(values), values.itemsize).T, planes, strict=True):
        column[:] = plane
    return values


def _pack_words(words: np.ndarray) -> bytes:
    return _pack(np.diff(words, prepend=np.uint64(0)))  # sorted, so mostly zeros


def _unpack_words(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


@dataclass(frozen=True)
class Chunk:
    """Some texts as distinct (word, context, document), sorted, with their counts; the first ``learning`` texts train."""

    number: int
    learning: int
    ids: list[int | None]
    tokens: np.ndarray
    words: np.ndarray
    contexts: np.ndarray
    documents: np.ndarray
    times: np.ndarray


def _chunks(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[Chunk]:
    def chunk(number: int, texts: list[tuple[bool, int | None, np.ndarray]]) -> Chunk:
        texts.sort(key=lambda t: t[0])  # held out last
        tokens = np.array([len(words) + 1 for _, _, words in texts])
        distinct = pa.array(np.concatenate([x for _, _, words in texts for x in (words, border)])).dictionary_encode()
        hashes = distinct.dictionary.to_numpy()
        codes = np.where(hashes == 0, np.uint64(0), vocabulary.encode(hashes))  # each distinct word is looked up once
        names, name = np.unique(codes, return_inverse=True)
        word = name[distinct.indices.to_numpy()]
        context = np.concatenate(([0], word[:-1]))  # the border that ends a text is the context of the next one's start
        pair = word * len(names) + context
        order = _stable_order(pair, len(names) ** 2)  # documents stay in order
        pair, document = pair[order], np.repeat(np.arange(len(texts), dtype=np.uint32), tokens)[order]
        first = _starts(pair, document)
        times = np.diff(np.append(first, len(pair))).astype(np.uint32)
        word, context = np.divmod(pair[first], len(names))
        learning = sum(not held for held, _, _ in texts)
        return Chunk(number, learning, [i for _, i, _ in texts], tokens, names[word], names[context], document[first], times)

    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    border = np.zeros(1, np.uint64)
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            for words, out, i in zip(word_hashes(part["text"].to_pylist()), part["held_out"], part["doc_id"], strict=True):
                held.append((out.as_py(), i.as_py(), words))
                size += len(words) + 1
            if size >= CHUNK_TOKENS:
                yield chunk(number, held)
                number, held, size = number + 1, [], 0
    if held:
        yield chunk(number, held)


def _slices(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the places of its rows, in order."""
    order = _stable_order(buckets, int(buckets.max(initial=0)) + 1)
    first = _starts(buckets[order])
    for start, places in zip(first, np.split(order, first[1:]), strict=False):
        yield int(buckets[order[start]]), places


PAIRS = "bucket int, words binary, contexts binary, customers binary"


def _pairs(vocabulary: Vocabulary):
    """Texts to counts of pairs in training; pairs of held-out texts alone count 0."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, vocabulary):
            first = _starts(chunk.words, chunk.contexts)
            words, contexts = chunk.words[first], chunk.contexts[first]
            customers = _run_sums(chunk.times * (chunk.documents < chunk.learning).astype(np.int64), first)
            for bucket, at in _slices(vocabulary.bucket(words, contexts)):
                yield _pair_row(bucket, words[at], contexts[at], customers[at])

    return counted


def _pair_row(bucket: int, words: np.ndarray, contexts: np.ndarray, customers: np.ndarray) -> pa.RecordBatch:
    packed = [pa.array([x], pa.binary()) for x in (_pack_words(words), _pack(contexts), _pack(customers))]
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), *packed], ["bucket", "words", "contexts", "customers"])


def _unpack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row["bucket"], _unpack_words(row["words"]), _unpack(row["contexts"], np.uint64), _unpack(row["customers"], np.int64)


def _merged(group: pa.Table) -> pa.Table:
    """One row with all pairs of a bucket."""
    rows = list(_unpack_pairs(group.to_batches()))
    words, contexts, customers = (np.concatenate([row[i] for row in rows]) for i in (1, 2, 3))
    order = np.lexsort((contexts, words))
    words, contexts = words[order], contexts[order]
    first = _starts(words, contexts)
    return pa.Table.from_batches([_pair_row(rows[0][0], words[first], contexts[first], _run_sums(customers[order], first))])


def _first_sums(frequent: int, common: int):
    """What some buckets add to the totals while each pair has one table."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * frequent + 2 * common + 7, np.int64)
        of_context, of_word, rest = np.split(sums, [2 * frequent, 2 * frequent + 2 * common])  # views
        for _, words, contexts, customers in _unpack_pairs(batches):
            tables = customers > 0
            for sum_up, codes, size in ((of_context, contexts, frequent), (of_word, words, common)):
                at = codes < size
                for half, x in enumerate((customers, tables)):
                    sum_up[half * size : (half + 1) * size] += np.bincount(codes[at].astype(np.int64), x[at], size).astype(np.int64)
            first = _starts(words)
            served = _run_sums(tables.astype(np.int64), first)[words[first] >= common]
            pairs = [customers.sum(), tables.sum(), (served > 0).sum(), (customers == 1).sum(), (customers == 2).sum()]
            rest += np.array([*pairs, (served == 1).sum(), (served == 2).sum()])
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some])], ["i", "n"])

    return summed


def _summed_changes(size: int):
    """Changes to the totals, packed by bucket, to their sums."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                sums[_unpack(row["places"], np.int64)] += _unpack(row["changes"], np.int64)
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some])], ["i", "n"])

    return summed


def _collected(added: DataFrame, size: int) -> np.ndarray:
    rows = added.groupBy("i").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(size, np.int64)
    sums[rows["i"].to_numpy()] = rows["n"].to_numpy()
    return sums


def _totals(sums: np.ndarray, frequent: int, common: int) -> Totals:
    ends = np.cumsum([frequent, frequent, common, common])
    customers, tables, counts, served, rest = np.split(sums, ends)
    tokens, all_tables, words, once, twice, single, double = map(int, rest)
    words, single, double = words + int((served > 0).sum()), single + int((served == 1).sum()), double + int((served == 2).sum())
    return Totals(customers, tables, counts, served, tokens, all_tables, words, once, twice, single, double)


REPEATED = PAIRS + ", others binary"


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs seen more than once, and how many ``others`` each of their words has."""
    for bucket, words, contexts, customers in _unpack_pairs(batches):
        first, again = _starts(words), customers > 1
        others = _run_sums((customers == 1).astype(np.int64), first)[_run_sums(again.astype(np.int64), first) > 0]
        row = _pair_row(bucket, words[again], contexts[again], customers[again])
        yield row.append_column("others", pa.array([_pack(others)], pa.binary()))


SHARES = "home int, bucket int, contexts binary, customers binary, tables binary"
SHARE_TYPES = pa.schema([("home", pa.int32()), ("bucket", pa.int32())] + [(c, pa.binary()) for c in ("contexts", "customers", "tables")])
SEATED_TYPES = pa.schema([*SHARE_TYPES, ("places", pa.binary()), ("changes", pa.binary())])
WHOLE_TYPES = pa.schema([SHARE_TYPES.field(c) for c in ("bucket", "contexts", "customers", "tables")])


def _shares(bucket: int, contexts: np.ndarray, customers: np.ndarray, tables: np.ndarray, frequent: int, homes: int) -> list[dict]:
    """What a bucket's pairs add to the restaurants beyond the frequent ones, by the home where each is summed up."""
    rare = contexts >= frequent
    names, context = np.unique(contexts[rare], return_inverse=True)
    sums = [np.bincount(context, x[rare], len(names)).astype(np.int64) for x in (customers, tables)]
    return [
        {"home": home, "bucket": bucket, "contexts": _pack_words(names[at]), "customers": _pack(sums[0][at]), "tables": _pack(sums[1][at])}
        for home, at in _slices((mix(names) % np.uint64(homes)).astype(np.int32))
    ]


def _first_shares(frequent: int, homes: int, only_ask: bool = False):
    """Shares while each pair has one table; or empty ones, which ask for the sums."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, _, contexts, customers in _unpack_pairs(batches):
            customers = customers * (not only_ask)
            yield pa.RecordBatch.from_pylist(_shares(bucket, contexts, customers, customers > 0, frequent, homes), SHARE_TYPES)

    return shared


def _whole_restaurants(group: pa.Table) -> pa.Table:
    """Sum up the restaurants of one home, and answer each bucket that has a share; those without a bucket only add."""
    rows = group.to_pylist()
    contexts = [_unpack_words(r["contexts"]) for r in rows]
    names, context = np.unique(np.concatenate(contexts), return_inverse=True)
    sums = {c: np.bincount(context, np.concatenate([_unpack(r[c], np.int64) for r in rows])).astype(np.int64) for c in ("customers", "tables")}
    out, start = [], 0
    for row, n in zip(rows, map(len, contexts), strict=True):
        if row["bucket"] is not None:
            at = context[start : start + n]
            out.append({"bucket": row["bucket"], "contexts": row["contexts"], **{c: _pack(x[at]) for c, x in sums.items()}})
        start += n
    return pa.Table.from_pylist(out, WHOLE_TYPES)


def _restaurants_of(contexts: np.ndarray, totals: Totals, rarer: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Customers and tables of each context's restaurant; several rows of ``rarer`` on one add up."""
    frequent = contexts < len(totals.tables)
    at = np.where(frequent, contexts, 0).astype(np.int64)
    found = (totals.customers[at], totals.tables[at])
    if not frequent.all():
        rows = rarer.to_pylist()
        names, context = np.unique(np.concatenate([_unpack_words(r["contexts"]) for r in rows]), return_inverse=True)
        asking = np.searchsorted(names, contexts[~frequent])
        for known, column in zip(found, ("customers", "tables"), strict=True):
            known[~frequent] = np.bincount(context, np.concatenate([_unpack(r[column], np.int64) for r in rows]))[asking]
    return found


def _seated(before: Totals, homes: int):
    """Seat the repeated pairs of a bucket given the totals ``before``; what they add to the first totals and shares."""
    frequent, common = len(before.tables), len(before.served)

    def seated(repeated: pa.Table, rarer: pa.Table) -> pa.Table:
        if not repeated.num_rows:
            return SEATED_TYPES.empty_table()
        bucket, words, contexts, customers = next(_unpack_pairs(repeated.to_batches()))
        others = _unpack(repeated["others"][0].as_py(), np.int64)
        in_context = _restaurants_of(contexts, before, rarer)[1]
        for tables, _ in sample_tables(words, contexts, customers, before, bucket, in_context, others):
            pass
        more = tables.astype(np.int64) - 1
        changes = np.zeros(2 * frequent + 2 * common + 7, np.int64)
        for codes, start, size in ((contexts, frequent, frequent), (words, 2 * frequent + common, common)):
            at = codes < size
            changes[start : start + size] = np.bincount(codes[at].astype(np.int64), more[at], size)
        first = _starts(words)
        rarer_word = words[first] >= common
        served = (others + np.diff(np.append(first, len(words))))[rarer_word]
        now = served + _run_sums(more, first)[rarer_word]
        changes[-6] = more.sum()
        changes[-2:] = [(now == n).sum() - (served == n).sum() for n in (1, 2)]
        some = np.flatnonzero(changes)
        rows = _shares(bucket, contexts, np.zeros(len(more)), more, frequent, homes)
        return pa.Table.from_pylist([*rows, {"places": _pack(some), "changes": _pack(changes[some])}], SEATED_TYPES)

    return seated


def _common_pairs(common: int):
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, contexts, customers in _unpack_pairs(batches):
            at = (words < common) & (contexts < common) & (customers > 0)
            columns = [pa.array((words[at] * np.uint64(common) + contexts[at]).view(np.int64)), pa.array(customers[at])]
            yield pa.RecordBatch.from_arrays(columns, ["pair", "customers"])

    return chosen


def _predict(
    words: np.ndarray, contexts: np.ndarray, customers: np.ndarray, restaurants: tuple[np.ndarray, np.ndarray], totals: Totals, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For distinct pairs, sorted: whether training knows the word, and log10 of its base and model probability.

    ``restaurants`` are the customers and tables of each pair's context.
    """
    own, parent, seatings = np.zeros(len(words)), 0.0, 0
    for tables, of_word in sample_tables(words, contexts, customers, totals, seed, restaurants[1]):
        own += customers - totals.discount * tables
        parent = parent + totals.parent(of_word)
        seatings += 1
    first = _starts(words)
    common = words[first] < len(totals.counts)
    count = np.where(common, totals.counts[np.where(common, words[first], 0).astype(np.int64)], _run_sums(customers, first))
    base = np.log10((count + 0.1) / (totals.tokens + 0.1 * (totals.words + 1)))
    size = np.diff(np.append(first, len(words)))
    count, base, parent = (np.repeat(x, size) for x in (count, base, parent / seatings))
    chance = own / seatings / (STRENGTH + restaurants[0]) + totals.back_off(*restaurants) * parent
    return count > 0, base, np.log10(chance)


SUMS = ("present", "known", "base", "model")
HEAD = "chunk long, learning int, ids array<bigint>, tokens array<bigint>, " + ", ".join(f"{c} binary" for c in SUMS)
ASKED_TYPES = pa.schema(
    [("bucket", pa.int32()), ("chunk", pa.int64()), ("learning", pa.int32())]
    + [(c, pa.binary()) for c in ("words", "contexts", "documents", "times")]
    + [("ids", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))]
    + [(c, pa.binary()) for c in SUMS]
)
OUT_TYPES = pa.schema([ASKED_TYPES.field(c) for c in ("chunk", "learning", "ids", "tokens", *SUMS)])


def _document_sums(documents: np.ndarray, times: np.ndarray, values: tuple[np.ndarray, ...]) -> dict[str, bytes]:
    """Packed sums per document; documents that aren't present have none."""
    if not len(documents):
        return {}
    present = np.bincount(documents) > 0
    known, base, model = (np.bincount(documents, times * x)[present] for x in values)
    packed = (np.packbits(present), known.astype(np.uint32), base, model.astype(np.float32))
    return {name: x.tobytes() for name, x in zip(SUMS, packed, strict=True)}


def _asked(vocabulary: Vocabulary, common: tuple[np.ndarray, ...]):
    """Texts to one row per chunk, with the sums of its common pairs, and its other pairs by bucket."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, vocabulary):
            local = (chunk.words < vocabulary.common) & (chunk.contexts < vocabulary.common)
            pair = (chunk.words[local] * np.uint64(vocabulary.common) + chunk.contexts[local]).astype(np.int64)
            sums = _document_sums(chunk.documents[local], chunk.times[local], tuple(x[pair] for x in common))
            shared = {"chunk": chunk.number, "learning": chunk.learning}
            home = int(mix(np.array([chunk.number + 1], np.uint64))[0]) % vocabulary.buckets
            head = {"bucket": home, "ids": chunk.ids, "tokens": chunk.tokens.tolist(), **shared, **sums}
            yield pa.RecordBatch.from_pylist([head], ASKED_TYPES)
            words, contexts, documents, times = (x[~local] for x in (chunk.words, chunk.contexts, chunk.documents, chunk.times))
            for bucket, at in _slices(vocabulary.bucket(words, contexts)):
                packed = {"words": _pack_words(words[at]), "contexts": _pack(contexts[at])}
                packed |= {"documents": _pack(documents[at]), "times": _pack(times[at])}
                yield pa.RecordBatch.from_pylist([{"bucket": bucket, **shared, **packed}], ASKED_TYPES)

    return asked


def _scored(totals: Totals):
    """Sums per document over the pairs of one bucket, given the rarer restaurants it asks for."""

    def scored(asked: pa.Table, restaurants: pa.Table) -> pa.Table:
        heads = asked.filter(asked["words"].is_null()).select(OUT_TYPES.names).cast(OUT_TYPES)
        rows = asked.filter(asked["words"].is_valid()).select(["chunk", "learning", "words", "contexts", "documents", "times"]).to_pylist()
        if not rows:
            return heads
        words = np.concatenate([_unpack_words(r["words"]) for r in rows])
        contexts = np.concatenate([_unpack(r["contexts"], np.uint64) for r in rows])
        documents = [_unpack(r["documents"], np.uint32) for r in rows]
        times = [_unpack(r["times"], np.uint32) for r in rows]
        learned = np.concatenate([t * (d < r["learning"]) for r, d, t in zip(rows, documents, times, strict=True)]).astype(np.int64)
        order = np.lexsort((contexts, words))
        words, contexts = words[order], contexts[order]
        first = _starts(words, contexts)
        pair_of = np.empty(len(order), np.int64)
        pair_of[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
        words, contexts, customers = words[first], contexts[first], _run_sums(learned[order], first)

        of_context = _restaurants_of(contexts, totals, restaurants)
        values = _predict(words, contexts, customers, of_context, totals, asked["bucket"][0].as_py())
        out, start = [], 0
        for row, document, n in zip(rows, documents, times, strict=True):
            pair = pair_of[start : start + len(n)]
            out.append({"chunk": row["chunk"], **_document_sums(document, n, tuple(x[pair] for x in values))})
            start += len(n)
        return pa.concat_tables([heads, pa.Table.from_pylist(out, OUT_TYPES)])

    return scored


def _per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, "chunk"):
        rows = group.to_pylist()
        head = next(r for r in rows if r["ids"] is not None)
        sums = np.zeros((3, len(head["ids"])))
        for row in rows:
            if row["present"] is not None:
                present = np.flatnonzero(np.unpackbits(np.frombuffer(row["present"], np.uint8)))
                for i, (name, kind) in enumerate((("known", np.uint32), ("base", np.float64), ("model", np.float32))):
                    sums[i, present] += np.frombuffer(row[name], kind)
        held = np.arange(len(head["ids"])) >= head["learning"]
        yield pa.RecordBatch.from_arrays(
            [pa.array(head["ids"], pa.int64()), pa.array(held), pa.array(head["tokens"], pa.int64()), pa.array(np.rint(sums[0]).astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])],
            ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
        )


def score_texts(
    docs: DataFrame,
    held_out: Column,
    passes: int = 2,
    frequent_words: int = FREQUENT_WORDS,
    common_words: int = COMMON_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` per row of ``docs``.

    The model learns from the rows where ``held_out`` is false, and scores all.
    Tokens are the words between ASCII white space, A-Z in lower case, and one
    end per text; a null text is empty.  Scores are log10 probabilities of the
    whole text, in which all words unknown to training are one event.
    ``base_score`` is that of single words with 0.1 added to each count.
    Repeated rows count and are scored each; a null doc_id is kept.

    ``frequent_words``, ``common_words`` (at most as many) and ``bucket_bytes``
    bound what a task holds; every word has its restaurant whatever they are.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    top = (
        texts.filter(~F.col("held_out")).select("text").mapInArrow(_frequent_words(frequent_words), "word long, n long")
        .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(frequent_words - 1).toArrow()
    )
    hashes = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    common = min(common_words, len(hashes) + 1)
    vocabulary = Vocabulary(hashes[order], (order + 1).astype(np.uint64), common, 1 + size // bucket_bytes)
    frequent = vocabulary.frequent

    pairs = materialize(
        texts.mapInArrow(_pairs(vocabulary), PAIRS).groupBy("bucket").applyInArrow(_merged, PAIRS), "word-pairs"
    )
    size_of_totals, homes = 2 * frequent + 2 * common + 7, vocabulary.buckets
    first_sums = _collected(pairs.mapInArrow(_first_sums(frequent, common), "i long, n long"), size_of_totals)
    totals = _totals(first_sums, frequent, common)

    def whole(shares: DataFrame) -> DataFrame:
        return shares.groupBy("home").applyInArrow(_whole_restaurants, "bucket int, contexts binary, customers binary, tables binary")

    no_answer = F.lit(None).cast("int").alias("bucket")
    shares = pairs.mapInArrow(_first_shares(frequent, homes), SHARES)
    silent = shares.select("home", no_answer, "contexts", "customers", "tables")
    added = None
    if passes:
        repeated = materialize(pairs.mapInArrow(_repeated, REPEATED), "repeated-pairs")
        asking = repeated.drop("others").mapInArrow(_first_shares(frequent, homes, only_ask=True), SHARES)
        first_tables = materialize(whole(silent.union(asking)), "first-tables")
    for _ in range(passes):
        known = first_tables if added is None else first_tables.union(whole(added))
        seated = materialize(
            repeated.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(
                _seated(totals, homes), SHARES + ", places binary, changes binary"
            ),
            "seated-pairs",
        )
        changes = seated.where("places IS NOT NULL").select("places", "changes")
        changed = _collected(changes.mapInArrow(_summed_changes(size_of_totals), "i long, n long"), size_of_totals)
        totals = _totals(first_sums + changed, frequent, common)
        added = seated.where("home IS NOT NULL").select("home", "bucket", "contexts", "customers", "tables")

    # At most one row for each two common words.
    often = pairs.mapInArrow(_common_pairs(common), "pair long, customers long").toArrow()
    customers = np.zeros(common * common, np.int64)
    customers[often["pair"].to_numpy()] = often["customers"].to_numpy()
    words, contexts = np.divmod(np.arange(common * common, dtype=np.uint64), np.uint64(common))
    at = contexts.astype(np.int64)
    known, base, model = _predict(words, contexts, customers, (totals.customers[at], totals.tables[at]), totals, vocabulary.buckets)

    if added is not None:
        shares = shares.union(added.select("home", no_answer, "contexts", "customers", "tables"))
    restaurants = whole(shares)
    asked = texts.mapInArrow(
        _asked(vocabulary, (known, base, model.astype(np.float32))),
        "bucket int, chunk long, learning int, words binary, contexts binary, documents binary, times binary, "
        + HEAD.split(", ", 2)[2],
    )
    sums = asked.groupBy("bucket").cogroup(restaurants.groupBy("bucket")).applyInArrow(_scored(totals), HEAD)
    scored = sums.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(
        _per_document, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
