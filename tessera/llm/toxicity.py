"""Toxicity of texts by a weighted lexicon.

Texts are folded first: case and accents go, and look-alike letters, digits and
signs become the letter that they stand for, so that ``1d10t`` and ``іdiot``
(with a Cyrillic letter) read as ``idiot``.  Folding keeps every character's
place.  An Aho-Corasick automaton then finds all lexicon terms in one pass;
terms count only as whole words, and not inside an exception phrase that makes
them harmless.  The sum of the weights found, normalised by the text's length,
is turned into a probability by a logistic curve.

Term weights and the curve are learned from labelled texts.  Terms are the words
whose share of toxic texts cannot be chance, next to a small given lexicon.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import held_model, materialize

#: Insults that count even where no label shows them.
INSULTS = ("idiot", "moron", "imbecile", "stupid", "dumb", "loser", "scum", "worthless", "pathetic", "disgusting", "retard", "bastard")
#: Phrases in which a term is harmless.
HARMLESS = ("trash can", "trash bin", "circus clown", "clown fish", "pond scum", "sore loser", "worthless currency")
GIVEN_WEIGHT = 2.0
#: Characters that stand for a letter: Cyrillic, Greek, digits and signs.  i, l and 1 look alike and fold to one.
LOOK_ALIKES = str.maketrans(
    "авеікмнорстухѕјԁɡαβεικνορτυχ0134578@$|l",
    "abeikmhopctyxsjdgabeikvoptuxoieastbasii",
)
_HIDDEN = re.compile("[​-‍⁠﻿­]")
_WORD = re.compile(r"[^\W\d_]+")


class _Folding(dict):
    """Character to folded character, worked out when first met."""

    def __missing__(self, code: int) -> str:
        base = unicodedata.normalize("NFKD", chr(code))[:1].lower()[:1] or " "
        self[code] = base.translate(LOOK_ALIKES)
        return self[code]


_FOLD = _Folding()


def visible(text: str) -> str:
    """Composed characters without invisible ones."""
    text = unicodedata.normalize("NFC", text)
    return _HIDDEN.sub("", text) if not text.isascii() else text


def fold(text: str) -> str:
    """``text`` with each character folded, in place."""
    return text.translate(_FOLD)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of folded terms, and the logistic curve over a text's features."""

    weights: tuple[tuple[str, float], ...]
    harmless: tuple[str, ...] = HARMLESS
    curve: tuple[float, float, float] = (-3.0, 2.0, 2.0)

    def score(self, text: str | None) -> float:
        return self.scores([text])[0]

    def scores(self, texts: Iterable[str | None]) -> list[float]:
        matcher = held_model(Matcher, self.weights, self.harmless)
        found = []
        for text in texts:
            z = float(np.dot(self.curve, features(*matcher.total(text or ""))))
            found.append(1 / (1 + math.exp(-min(max(z, -30.0), 30.0))))
        return found


def features(total: float, words: int) -> tuple[float, float, float]:
    """Constant, weight found, and weight found for the length."""
    return 1.0, math.log1p(total), 10 * total / (words + 10)


class Matcher:
    def __init__(self, weights: tuple[tuple[str, float], ...], harmless: tuple[str, ...]):
        self._terms = ahocorasick.Automaton()
        for phrase in harmless:
            self._terms.add_word(fold(phrase), (len(phrase), 0.0))
        for term, weight in weights:
            if term not in self._terms:
                self._terms.add_word(term, (len(term), weight))
        self._terms.make_automaton()

    def total(self, text: str) -> tuple[float, int]:
        """Weight of the terms in ``text``, and its words."""
        text = visible(text)
        found, spared = [], []
        for end, (length, weight) in self._terms.iter(fold(text)):
            start = end - length + 1
            if text[start - 1 : start].isalpha() or text[end + 1 : end + 2].isalpha():
                continue  # part of a longer word
            (found if weight else spared).append((start, end, weight))
        total = sum(w for a, b, w in found if not any(c <= a and b <= d for c, d, _ in spared))
        return total, len(text.split())


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 20_000) -> ToxicityModel:
    """Learn a model from the texts of ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, toxic``).

    At most ``max_texts`` labelled documents are used, chosen by a hash of the
    doc_id; labels other than 0 and 1 are left out.  The lexicon holds every term
    whose share of toxic texts is beyond chance; these texts bound their number.  Without labels of both kinds, the given
    lexicon and a fixed curve are used.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    # The ids are bounded, so they go to the texts and no text is shuffled.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = materialize(texts.dropDuplicates(["doc_id"]).select("text", "toxic"), "labelled-texts")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(_WORD.findall(fold(visible(t))))) for t in batch["text"].to_pylist()]
            label = np.repeat(batch["toxic"].to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for f in found for w in f], pa.string()), pa.array(label.astype(np.int64))], ["term", "toxic"]
            )

    sizes = sample.agg(F.count("*"), F.sum("toxic")).first()
    n, toxic = sizes[0], sizes[1] or 0
    given = {fold(term): GIVEN_WEIGHT for term in INSULTS}
    if not 0 < toxic < n:
        return ToxicityModel(tuple(sorted(given.items())))
    rate = toxic / n
    counts = sample.mapInArrow(words, "term string, toxic long").groupBy("term").agg(
        F.sum("toxic").alias("t"), F.count("*").alias("n")
    )
    share = (F.col("t") + rate) / (F.col("n") + 1)
    # Log-likelihood ratio of the term's own share of toxic texts against the common one.
    clean = F.col("n") - F.col("t")
    gain = F.col("t") * F.ln(share / rate) + clean * F.ln((1 - share) / (1 - rate))
    terms = (
        counts.filter((share > rate) & (F.col("t") >= 3))
        .withColumns({"gain": gain, "weight": F.ln(share / (1 - share)) - math.log(rate / (1 - rate))})
        .filter(F.col("gain") > math.log(1e7))  # beyond what chance gives among ten million words
        .collect()
    )
    weights = tuple(sorted((given | {r["term"]: r["weight"] for r in terms}).items()))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = held_model(Matcher, weights, HARMLESS)
        for batch in batches:
            totals, lengths = zip(*[matcher.total(t) for t in batch["text"].to_pylist()], strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(totals, pa.float64()), pa.array(lengths, pa.int64()), batch["toxic"].cast(pa.int64())],
                ["total", "words", "toxic"],
            )

    rows = sample.mapInArrow(measured, "total double, words long, toxic long").collect()  # max_texts at most
    x = np.array([features(r["total"], r["words"]) for r in rows])
    return ToxicityModel(weights, curve=_fit_curve(x, np.array([r["toxic"] for r in rows], dtype=float)))


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, float, float]:
    """Logistic regression by Newton steps; slopes stay at or above 0, so more insults never lower a score."""
    active = [0, 1, 2]
    while True:
        curve = np.zeros(3)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
            a = x[:, active]
            penalty = np.diag([1e-6 if i == 0 else ridge for i in active])
            step = np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + penalty, a.T @ (y - p) - penalty @ curve[active])
            curve[active] += step
            if np.abs(step).max() < 1e-8:
                break
        negative = [i for i in active[1:] if curve[i] < 0]
        if not negative:
            return tuple(map(float, curve))
        active.remove(min(negative, key=lambda i: curve[i]))


def toxicity_of(model: ToxicityModel, text: str = "text") -> Column:
    """A text's toxicity, from 0 to 1; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts), dtype=float)

    return toxicity(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, in place of a column with this name.

    All rows and other columns stay; only ``text`` decides the score.
    """
    return docs.withColumn("toxicity", toxicity_of(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """``docs`` without those of at least this toxicity, all columns as they were."""
    return docs.filter(toxicity_of(model) < least)
