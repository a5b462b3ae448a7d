"""Packing tokenized documents into as few fixed-length sequences as possible.

Lengths are whole numbers up to the sequence length, so the packing problem is
fully described by how many pieces there are of each length.  That histogram,
bounded by the sequence length, is all the driver sees.  It is first shrunk by
dominance: if a longest piece fits with no other, or with at most one other, or
fits exactly with one other, then the best such pair is at least as good as any
other set holding that piece, and is fixed for good.  The remainder is packed
best-fit in decreasing length.  Both work on whole counts, never on single pieces, and
yield runs: "pieces 0 to 999 of length 700 go to sequences 50 to 1049 at offset
1300".  Spark then numbers the pieces of each length and looks up their runs.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.ranks import add_rank
from tessera.llm.storage import held_model, materialize
from tessera.llm.words import text_slices

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}


class ByteLevelIds:
    """Token ids of texts as the ``tokenizers`` library gives them, without special tokens added.

    The vocabulary of ``tokenizer_file`` is run by the faster ``tiktoken``
    engine, which merges by the same ranks.  Only texts that contain an added
    token's string need the original library, which treats it as one token.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        self._library = Tokenizer.from_file(tokenizer_file)
        self._added = [token["content"] for token in spec["added_tokens"]]
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        in_order = all(
            vocabulary["".join(m if isinstance(m, list) else m.split(" "))] == 256 + i for i, m in enumerate(merges)
        )
        if spec["pre_tokenizer"] != BYTE_LEVEL or spec["normalizer"] or not in_order:
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE vocabulary")
        # Bytes that print are written as themselves, the others as the characters from 256 on.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printed]
        byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.get, piece)): i for piece, i in vocabulary.items() if piece not in self._added}
        self._engine = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> list[int]:
        if any(token in text for token in self._added):
            return self._library.encode(text, add_special_tokens=False).ids
        return self._engine.encode_ordinary(text)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each document's token ids and ``end_id``.

    Only documents longer than ``capacity`` are cut; then all pieces but the
    first are full.  A null text is empty: one piece holding ``end_id``.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = held_model(ByteLevelIds, tokenizer_file)
        for batch in text_slices(batches, "text"):
            rows: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch["text"]):
                ids = np.array([*encode(text.as_py() or ""), end_id], dtype="<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                rows += [
                    (row, piece, start, end - start, zlib.crc32(ids[start:end]))
                    for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False))
                ]
            row, piece, start, length, crc = (np.array(rows, dtype=np.int64).reshape(-1, 5)).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), *map(pa.array, (piece.astype(np.int32), start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


#: length, first piece, pieces per sequence, first sequence, offset
Run = tuple[int, int, int, int, int]


def plan_packing(counts: np.ndarray) -> tuple[list[Run], int]:
    """Runs that place ``counts[length]`` pieces of each length, and the number of sequences.

    ``counts`` has one entry per length from 0 to the sequence length.
    """
    plan = _Plan(counts)
    plan.fix_dominating_sets()
    plan.best_fit()
    return plan.runs, plan.sequences


class _Plan:
    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64).copy()
        self.used = np.zeros_like(self.left)
        self.capacity = len(counts) - 1
        self.sequences = 0
        self.runs: list[Run] = []

    def take(self, length: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.used[length]), each, sequence, offset))
        self.used[length] += pieces
        self.left[length] -= pieces

    def open(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number

    def fix_dominating_sets(self) -> None:
        """Fix sets that are at least as good as any other set with their longest piece."""
        changed = True
        while changed:
            changed = False
            for long in range(self.capacity, 0, -1):
                while self.left[long]:
                    partner = self._dominating_partner(long)
                    if partner is None:
                        break
                    changed = True
                    number = int(self.left[long])
                    if partner:
                        number = number // 2 if partner == long else min(number, int(self.left[partner]))
                    first = self.open(number)
                    self.take(long, number, 1, first, 0)
                    if partner:
                        self.take(partner, number, 1, first, long)

    def _dominating_partner(self, long: int) -> int | None:
        """The length that dominates as company of ``long``; 0 for none at all; None if nothing is proven."""
        others = self.left.copy()
        others[long] -= 1
        fitting = np.flatnonzero(others[: self.capacity - long + 1])
        if not len(fitting):
            return 0
        best, shortest = int(fitting[-1]), int(fitting[0])
        next_shortest = shortest if others[shortest] > 1 else int(fitting[1]) if len(fitting) > 1 else self.capacity
        exact, only_one_fits = long + best == self.capacity, long + shortest + next_shortest > self.capacity
        return best if exact or only_one_fits else None

    def best_fit(self) -> None:
        """Pack what is left, longest first, each into the fullest sequence that has room."""
        rooms: dict[int, list[tuple[int, int]]] = {}  # free room -> ranges (first sequence, number)
        for length in np.flatnonzero(self.left)[::-1].tolist():
            while pieces := int(self.left[length]):
                room = min((r for r in rooms if r >= length), default=0)
                if room:
                    first, number = rooms[room].pop()
                    if not rooms[room]:
                        del rooms[room]
                else:
                    room, number = self.capacity, -(-pieces // (self.capacity // length))
                    first = self.open(number)
                each = min(room // length, pieces)
                filled = min(number, pieces // each)
                self.take(length, filled * each, each, first, self.capacity - room)
                if rest := room - each * length:
                    rooms.setdefault(rest, []).append((first, filled))
                if filled < number:
                    rooms.setdefault(room, []).append((first + filled, number - filled))


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Place every document's tokens: ``token_pieces`` plus ``sequence_id`` and ``offset``.

    Sequences hold at most ``capacity`` tokens and no gaps before their last
    piece.  Repeated rows and ids are packed separately, and a null doc_id is
    kept.  An empty table gives an empty result.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = materialize(token_pieces(docs, file, capacity, end_id), "token-pieces")
    histogram = pieces.groupBy("length").count().collect()  # one row per length, `capacity` at most
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in histogram:
        counts[row["length"]] = row["count"]
    runs, _ = plan_packing(counts)
    by_length: list[list[dict[str, int]]] = [[] for _ in counts]
    for length, start, each, sequence, offset in runs:
        by_length[length].append({"first": start, "each": each, "sequence": sequence, "at": offset})
    plan = F.from_json(
        F.lit(json.dumps(by_length)), "array<array<struct<first:bigint,each:bigint,sequence:bigint,at:bigint>>>"
    )
    parts = 1 + int(counts.max()) // 100_000
    numbered = add_rank(
        pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts))),
        ["length"], "_part", ["doc_id", "piece", "ids_crc32"], "_place",
    )
    own_runs = F.element_at(plan, (F.col("length") + 1).cast("int"))
    run = F.element_at(F.filter(own_runs, lambda r: r["first"] <= F.col("_place")), -1)
    index = F.col("_place") - F.col("_run.first")
    return numbered.withColumn("_run", run).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("_run.sequence") + F.floor(index / F.col("_run.each"))).alias("sequence_id"),
        (F.col("_run.at") + index % F.col("_run.each") * F.col("length")).alias("offset"),
    )
