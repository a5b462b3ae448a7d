"""Vectorised 64-bit hashes of words and of runs of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15  # odd, so that its powers never vanish
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
# The bytes between words that are made of letters and digits alone; all beyond ASCII belongs to words.
LETTERS_AND_DIGITS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash (a 64-bit finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    steps = np.full(n, _STEP, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts with at most ``size`` bytes of text, or one row with more."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right"))
            end = max(end, start + 1)
            yield batch.slice(start, end - start)
            start = end


def word_hashes(texts: list[str | None], separators: np.ndarray = _SPACE) -> list[np.ndarray]:
    """One array of word hashes per text.

    Words stand between ``separators`` (whether each byte is one), ASCII white
    space unless given; A-Z are lower-cased.  A null or blank text has no words.
    """
    data = [(text or "").encode("utf-8", "surrogatepass").lower() for text in texts]
    joined = np.frombuffer(b" " + b" ".join(data) + b" ", dtype=np.uint8)
    space = separators[joined]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return [np.empty(0, dtype=np.uint64) for _ in texts]
    letters = joined[~space].astype(np.uint64) + np.uint64(1)
    lengths = ends - starts
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    hashes = mix(np.add.reduceat(letters * powers(int(lengths.max()))[place], first) + lengths.astype(np.uint64))
    text_starts = 1 + np.concatenate(([0], np.cumsum([len(d) + 1 for d in data])))
    bounds = np.searchsorted(starts, text_starts)
    return [hashes[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run by itself."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i, power in enumerate(powers(size + 1)[1:]):
        total += mix(words[i : i + len(total)] ^ power)  # position counts, through the power
    return mix(total)


def label_repeats(hashes: np.ndarray) -> np.ndarray:
    """Make equal hashes distinct by their occurrence number, in text order."""
    order = np.argsort(hashes, kind="stable")
    in_order = hashes[order]
    new = np.concatenate(([True], in_order[1:] != in_order[:-1])) if len(hashes) else np.empty(0, dtype=bool)
    if new.all():
        return hashes
    at = np.arange(len(hashes))
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    labelled = hashes.copy()
    again = occurrence > 0
    labelled[order[again]] = mix(in_order[again] + occurrence[again].astype(np.uint64) * np.uint64(_STEP))
    return labelled
