"""License notices in texts, by an exact set-similarity join with templates.

A template is the set of words of a known notice.  It is found wherever a stretch of
text about as long as the template holds a given share of its words, so notices are
recognised when words were changed, moved or added.

Texts are cut into overlapping blocks, such that every stretch lies whole in one of
them.  The words of blocks and templates are put in one global order, rarest in the corpus
first.  Three filters leave few pairs to look at closely:

* prefix: a block that holds enough words of a template also holds one of its few
  rarest, so only those are joined;
* length: the block must have enough words;
* position: so must what follows the common word on either side.

Fixed phrases are found likewise and then compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tessera.llm.storage import materialize
from tessera.llm.words import LETTERS_AND_DIGITS, text_slices, word_hashes

CONTAINMENT = 0.9
BLOCK_STEP = 32  # blocks are twice as long, so that any 33 words in a row lie in one
MAX_TEMPLATES = 10_000  # they travel to every task
_PLACES = pa.list_(pa.int32())

# Notices as they stand in files, by the license they name.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met"
    ],
    "cc-by-4.0": ["licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0"],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0"],
    "gpl-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "gpl-notice": ["you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class Template:
    """``words`` are places in the vocabulary, in text order; ``stretch`` words of text are compared with them."""

    label: str
    words: tuple[int, ...]
    phrase: bool
    need: int
    stretch: int


def _templates(notices: dict[str, list[str]], phrases: dict[str, str], containment: float) -> tuple[np.ndarray, list[Template]]:
    """The sorted hashes of all words used, and the templates in terms of them."""
    texts = [(label, text, False) for label, several in notices.items() for text in several]
    texts += [(label, text, True) for text, label in phrases.items()]
    hashes = word_hashes([text for _, text, _ in texts], LETTERS_AND_DIGITS)
    if not texts:
        raise ValueError("there are no templates")
    vocabulary = np.unique(np.concatenate(hashes))
    templates = []
    for (label, text, phrase), words in zip(texts, hashes, strict=True):
        size = len(set(words.tolist()))
        stretch = len(words) if phrase else math.ceil(1.25 * len(words))
        if not 0 < stretch <= BLOCK_STEP + 1:
            raise ValueError(f"a template has from 1 to {int((BLOCK_STEP + 1) / 1.25)} words: {text!r}")
        need = size if phrase else max(1, math.ceil(containment * size - 1e-9))
        templates.append(Template(label, tuple(np.searchsorted(vocabulary, words).tolist()), phrase, need, stretch))
    if len(templates) > MAX_TEMPLATES:
        raise ValueError(f"{len(templates)} templates; at most {MAX_TEMPLATES} are allowed")
    return vocabulary, templates


def _known_words(vocabulary: np.ndarray):
    """Each text's number of words, and the places of those in the vocabulary."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            total, at, known = [], [], []
            for words in word_hashes(batch["text"].to_pylist(), LETTERS_AND_DIGITS):
                place = np.searchsorted(vocabulary[:-1], words)
                hit = np.flatnonzero(vocabulary[place] == words)
                total.append(len(words))
                at.append(hit.astype(np.int32))
                known.append(place[hit].astype(np.int32))
            columns = [batch["doc_id"], pa.array(total, pa.int64()), *(pa.array(x, _PLACES) for x in (at, known))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "_at", "_words"])

    return found


def _blocks(rank: np.ndarray, rare: np.ndarray):
    """All blocks with a word that some template has among its rarest; ``_order`` has their different words.

    From here on words are ranks in the global order.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, at, words in zip(*(batch[c] for c in ("_row", "_at", "_words")), strict=True):
                at, words = at.values.to_numpy(), rank[words.values.to_numpy()]
                own = at[rare[words]] // BLOCK_STEP
                for block in np.union1d(own, own[own > 0] - 1).tolist():
                    a, b = np.searchsorted(at, (block * BLOCK_STEP, (block + 2) * BLOCK_STEP))
                    rows.append((row.as_py(), block, np.unique(words[a:b]), at[a:b], words[a:b]))
            if rows:
                types = [pa.int64(), pa.int64(), _PLACES, _PLACES, _PLACES]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    ["_row", "_block", "_order", "_at", "_words"],
                )

    return cut


def _best_stretch(template: Template, at: np.ndarray, words: np.ndarray, block: int) -> tuple[float, list[int]]:
    """The largest share of the template's words in one stretch, and where stretches with enough of them begin.

    Only beginnings in the first half of the block count; the next block has the others.
    """
    mine = np.isin(words, template.words)
    at, words = at[mine], words[mine]
    best, starts = 0, []
    for i in np.flatnonzero(at < (block + 1) * BLOCK_STEP).tolist():
        end = np.searchsorted(at, at[i] + template.stretch)
        if template.phrase and tuple(words[i:end].tolist()) != template.words:
            continue
        held = len(np.unique(words[i:end]))
        if held >= template.need:
            starts.append(int(at[i]))
            best = max(best, held)
    return best / len(set(template.words)), starts


def _compared(templates: list[Template]):
    """Where candidates really hold their template."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, block, number, at, words in zip(
                *(batch[c] for c in ("_row", "_block", "_template", "_at", "_words")), strict=True
            ):
                template, block = templates[number.as_py()], block.as_py()
                share, starts = _best_stretch(template, at.values.to_numpy(), words.values.to_numpy(), block)
                if starts:
                    found = template.label, template.phrase, share, len(starts), starts[0], starts[-1]
                    rows.append((row.as_py(), block, number.as_py(), *found))
            if rows:
                types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.float64(), *[pa.int64()] * 3]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    ["_row", "_block", "_template", "label", "phrase", "share", "places", "first", "last"],
                )

    return compare


def scan_licenses(
    docs: DataFrame,
    notices: dict[str, list[str]] = NOTICES,
    phrases: dict[str, str] = PHRASES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """The licenses that each text names, one row per row of ``docs``.

    Words are runs of letters and digits, A-Z in lower case; every character beyond ASCII is a letter.
    A null text has none.  ``notices`` are known notices by label; a text has the label if some stretch a
    quarter longer than the notice holds the share ``containment`` of its different words.
    ``phrases`` give their label where their words stand in a row.  Columns:

    * ``doc_id`` and ``n_words``;
    * ``n_base``, ``first_word`` and ``last_word``: how many places phrases stand at, and
      the smallest and largest first word of them, from 0 (null without any);
    * ``base_labels`` of phrases, and ``labels`` of phrases and notices: different ones, sorted, joined by commas;
    * ``score``: the largest share of a notice's words found, 1 for a phrase and 0 without a label.
    """
    vocabulary, templates = _templates(notices, phrases, containment)
    array = ArrayType(IntegerType())
    schema = StructType(
        [docs.schema["doc_id"], StructField("n_words", LongType()), StructField("_at", array), StructField("_words", array)]
    )
    words = materialize(
        docs.select("doc_id", "text").mapInArrow(_known_words(vocabulary), schema)
        .withColumn("_row", F.monotonically_increasing_id()),
        "known-words",
    )
    # One row per word of the templates comes to the driver.
    counts = words.select(F.explode("_words").alias("word")).groupBy("word").count().collect()
    frequency = np.zeros(len(vocabulary), dtype=np.int64)
    for word, count in counts:
        frequency[word] = count
    rank = np.empty(len(vocabulary), dtype=np.int32)
    rank[np.argsort(frequency, kind="stable")] = np.arange(len(vocabulary))
    templates = [replace(t, words=tuple(rank[list(t.words)].tolist())) for t in templates]

    prefixes, rare = [], np.zeros(len(vocabulary), dtype=bool)
    for number, template in enumerate(templates):
        order = sorted(set(template.words))
        for place, word in enumerate(order[: len(order) - template.need + 1]):
            rare[word] = True
            prefixes.append((word, number, len(order) - place, template.need))
    prefix = docs.sparkSession.createDataFrame(prefixes, "_word int, _template int, _left int, _need int")
    blocks = words.select("_row", "_at", "_words").mapInArrow(
        _blocks(rank, rare), "_row long, _block long, _order array<int>, _at array<int>, _words array<int>"
    )
    candidates = (
        blocks.select("_row", "_block", "_at", "_words", F.size("_order").alias("_size"), F.posexplode("_order").alias("_place", "_word"))
        .join(F.broadcast(prefix), "_word")
        # From their first common word on, both must have enough words left.
        .filter((F.col("_left") >= F.col("_need")) & (F.col("_size") - F.col("_place") >= F.col("_need")))
    )
    found = candidates.select("_row", "_block", "_template", "_at", "_words").mapInArrow(
        _compared(templates),
        "_row long, _block long, _template int, label string, phrase boolean, share double, places long, first long, last long",
    ).dropDuplicates(["_row", "_block", "_template"])  # joined by several words
    phrase = F.col("phrase")

    def joined(label: Column | str) -> Column:
        return F.array_join(F.array_sort(F.collect_set(label)), ",")

    per_text = found.groupBy("_row").agg(
        F.sum(F.when(phrase, F.col("places"))).alias("n_base"),
        F.min(F.when(phrase, F.col("first"))).alias("first_word"),
        F.max(F.when(phrase, F.col("last"))).alias("last_word"),
        joined(F.when(phrase, F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"),
        F.max("share").alias("score"),
    )
    return words.select("_row", "doc_id", "n_words").join(per_text, "_row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
