"""Removing passages that repeat text seen earlier in the corpus.

Texts are cut into sentences, and sentences of ``UNIT_WORDS`` words or more into shorter
units, at words chosen by their hash, so that the same words are cut alike wherever
they stand.  From every unit on, a run of consecutive units with at least
``RUN_WORDS`` words is hashed.  Of all places where a run occurs, the first (lowest
doc_id, then position) keeps it; at every other place its units are removed.

Runs overlap, so a long passage is covered by the runs inside it.  They are so short
that every passage of ``PASSAGE_WORDS`` words holds a whole one, whatever its sentences
are and wherever it starts, and so long that phrases which recur by chance do not count.
At an end of a passage, fewer than ``UNIT_WORDS`` words may stay.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tessera.llm.storage import materialize
from tessera.llm.words import mix, powers, text_slices, word_hashes

PASSAGE_WORDS = 51
UNIT_WORDS = 8
RUN_WORDS = PASSAGE_WORDS - 3 * (UNIT_WORDS - 1)  # up to a unit is lost at each end of a passage, and one at the run's end
#: A sentence ends after its closing marks and white space, or with its line.
SENTENCE = re.compile(r"[^.!?。！？\n]*(?:[.!?。！？]+[\"'”’)\]]*(?:\s+|$)|[.!?。！？]+|\n\s*|$)")
WORD = re.compile(r"[^ \t-\r]+")
ADDED = ("n_sentences", "n_removed")
_LOW = np.uint64((1 << 32) - 1)


def sentences(text: str) -> list[str]:
    """``text`` in sentences, which join to the same text again."""
    return [s for s in SENTENCE.findall(text) if s]


def text_runs(parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and end of each run in a text of the sentences ``parts``."""
    hashes = word_hashes(parts)
    flat = np.concatenate([*hashes, np.empty(0, np.uint64)])
    sentence_ends = np.cumsum([len(h) for h in hashes if len(h)], dtype=np.int64)  # blank lines are no sentences
    start = unit_starts(flat, sentence_ends)
    bounds = np.append(start, len(flat))
    end = bounds[np.minimum(np.searchsorted(bounds, start + RUN_WORDS), len(start))]
    # A sentence that ends within the next few words ends the run too, so that passages are found to their last sentence.
    if len(sentence_ends):
        whole = sentence_ends[np.minimum(np.searchsorted(sentence_ends, start + RUN_WORDS), len(sentence_ends) - 1)]
        end = np.where(whole < start + RUN_WORDS + UNIT_WORDS, whole, end)
    fits = end - start >= RUN_WORDS
    start, end = start[fits], end[fits]
    # Prefix sums of place-weighted hashes give the hash of any run by one subtraction.
    power = powers(len(flat) + 1)
    prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(flat * power[:-1])))
    # Shift each run to a common place: weights up to the text's last word.
    run = (prefix[end] - prefix[start]) * _inverse_powers(len(flat) + 1)[start]
    return mix(run + (end - start).astype(np.uint64)).view(np.int64), start, end


def unit_starts(words: np.ndarray, sentence_ends: np.ndarray) -> np.ndarray:
    """Where units begin: at every sentence, and at the words with the least hash among ``UNIT_WORDS`` of one sentence."""
    least = (words & ~_LOW) | np.arange(len(words), dtype=np.uint64)
    size = 1
    while size < UNIT_WORDS:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    first = np.arange(len(least))
    within = np.searchsorted(sentence_ends, first, "right") == np.searchsorted(sentence_ends, first + UNIT_WORDS - 1, "right")
    starts = np.concatenate(([0], sentence_ends[:-1])) if len(sentence_ends) else sentence_ends
    return np.union1d(starts, (least[within] & _LOW).astype(np.int64))


def _inverse_powers(n: int) -> np.ndarray:
    steps = np.full(n, pow(int(powers(2)[1]), -1, 1 << 64), dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["run", "doc", "text_key", "span"]
    for batch in text_slices(batches, "text"):
        found = [text_runs(sentences(text or "")) for text in batch["text"].to_pylist()]
        if not found:
            continue
        each = np.array([len(run) for run, _, _ in found])
        run, start, end = (np.concatenate(x) for x in zip(*found, strict=True))
        ids = [np.repeat(batch[c].to_numpy(), each) for c in ("doc", "text_key")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(run), *map(pa.array, ids), pa.array(start << 32 | end)], names  # both in one number: less to shuffle
        )


def _without(text: str | None, spans: list[dict[str, int]] | None) -> tuple[str | None, int, int]:
    """The text without the spans of words; sentences before, and those removed or shortened."""
    if not text:
        return text, 0, 0
    parts = sentences(text)
    if not spans:
        return text, len(parts), 0
    # A word goes with the white space after it, and a sentence's first word with that before it.
    begin, end, bounds = [], [], [0]
    for part in parts:
        inner = [bounds[-1] + word.start() for word in WORD.finditer(part)][1:]
        bounds.append(bounds[-1] + len(part))
        if WORD.search(part):
            begin += [bounds[-2], *inner]
            end += [*inner, bounds[-1]]
    kept, at, removed = [], 0, np.zeros(len(parts), dtype=bool)
    for a, b in sorted((begin[span["start"]], end[span["end"] - 1]) for span in spans):
        kept.append(text[at:a])
        at = max(at, b)
        removed[bisect_right(bounds, a) - 1 : bisect_left(bounds, b)] = True
    return "".join([*kept, text[at:]]), len(parts), int(removed.sum())


def remove_repeated_sentences(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``.

    Adds ``n_sentences`` and ``n_removed``, the number of sentences that went or
    lost words, in place of columns with these names; all other columns and rows stay, and
    texts without repeats are unchanged.  A text may become empty.  Null and
    empty texts stay as they are.  Rows with equal doc_id and text are one
    document and get the same result; a null doc_id comes before all others.
    """
    others = [c for c in docs.columns if c not in ("text", *ADDED)]
    keyed = docs.select(
        F.struct(*others).alias("_others"),  # whatever they are called
        "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_doc"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text_key"),
    )
    spans = materialize(
        keyed.select(F.col("_doc").alias("doc"), F.col("_text_key").alias("text_key"), "text").mapInArrow(
            _spans, "run long, doc long, text_key long, span long"
        ),
        "text-runs",
    )
    place = F.struct("doc", "text_key", "span")
    # Written first, so that Spark knows its size: it is broadcast if small, and the task of a
    # run with very many places is split otherwise, which an aggregation in the same stage prevents.
    first = materialize(
        spans.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n"),
        "repeated-runs",
    )
    # A run may overlap its own first place, as in a row of equal words, which keeps all its words.
    same_text = (F.col("doc") == F.col("first.doc")) & (F.col("text_key") == F.col("first.text_key"))
    start, end = F.shiftright("span", 32).cast("int"), F.col("span").bitwiseAND(0xFFFFFFFF).cast("int")
    kept_until = F.when(same_text, F.col("first.span").bitwiseAND(0xFFFFFFFF).cast("int"))
    repeats = spans.join(first, "run").select(
        "doc", "text_key", F.greatest(start, kept_until).alias("start"), end.alias("end")
    ).filter("start < end")
    # Each word starts one run at most, so a document's spans grow with its own length only.
    by_document = repeats.groupBy(F.col("doc").alias("_doc"), F.col("text_key").alias("_text_key")).agg(
        F.collect_set(F.struct("start", "end")).alias("_spans")
    )

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            results = [
                _without(text.as_py(), spans.as_py()) for text, spans in zip(batch["text"], batch["_spans"], strict=True)
            ]
            texts, n, removed = zip(*results, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["_others"], pa.array(texts, batch["text"].type), pa.array(n, pa.int32()), pa.array(removed, pa.int32())],
                ["_others", "text", *ADDED],
            )

    joined = keyed.join(by_document, ["_doc", "_text_key"], "left").select("_others", "text", "_spans")
    added = [StructField(name, IntegerType()) for name in ADDED]
    result = joined.mapInArrow(cleaned, StructType([*joined.schema.fields[:2], *added]))
    kept = [F.col("text") if c == "text" else F.col("_others")[c].alias(c) for c in docs.columns if c not in ADDED]
    return result.select(*kept, *ADDED)
