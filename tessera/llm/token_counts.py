"""Token counts of whole texts under a SentencePiece BPE model.

Most words of running text are a vocabulary entry of their own, so running the
merges for them is wasted work.  When a worker starts, every vocabulary string
is encoded once by itself; those that come back as a single token are proven to
cost one token wherever they stand alone between spaces.  A text is cut at its
spaces, the proven pieces are counted directly, and only the rest is merged by
the library.

The cut is exact as long as no vocabulary entry contains a space mark after
another character: then no merge can cross it.  ``PieceCounter`` checks this
on the vocabulary, and refuses models it does not hold for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how SentencePiece writes a space
_PIECES = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LEARNED_PIECES = 300_000  # merged pieces remembered per worker before starting over


class PieceCounter:
    """Counts tokens of texts exactly as the model's library encodes them."""

    def __init__(self, model_file: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        vocabulary = [self._model.id_to_piece(i) for i in range(len(self._model))]
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in vocabulary):
            raise ValueError("the vocabulary merges across spaces; its texts cannot be cut at them")
        alone = [piece for piece in vocabulary if piece.startswith(SPACE)]
        self.single = {p: 1 for p, n in zip(alone, self._merge(alone), strict=True) if n == 1}
        self._counts = dict(self.single)

    def _merge(self, pieces: list[str]) -> list[int]:
        """Token counts by the library; it puts the first space back itself, but not before an empty text."""
        return [len(ids) or 1 for ids in self._model.encode([p[1:] for p in pieces], num_threads=1)]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        pieces = _PIECES.findall(SPACE + text.replace(" ", SPACE))
        counts = self._counts
        try:
            return sum(map(counts.__getitem__, pieces))
        except KeyError:
            pass
        if len(counts) > LEARNED_PIECES + len(self.single):
            counts = self._counts = dict(self.single)
        rest = list({p for p in pieces if p not in counts})
        counts.update(zip(rest, self._merge(rest), strict=True))
        return sum(map(counts.__getitem__, pieces))


@lru_cache(maxsize=1)
def _counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Whole texts are counted, without begin or end tokens.  A null text counts
    as empty (0 bytes, 0 tokens).  Repeated rows and ids, and a null doc_id,
    are kept as they are; other columns of ``docs`` are not read.
    ``model_file`` must exist on every executor.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(counted, schema).withColumn("over_limit", F.col("n_tokens") > limit)
