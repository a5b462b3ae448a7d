"""One-bit codes of randomly rotated vectors.

A vector is rotated at random, and each coordinate keeps only its sign.  With one
stored correction factor per vector, the signs give an unbiased estimate of its
inner product with any other vector, and a bound that the error passes only
with known, small probability.  Vectors with fewer dimensions than bits are
padded with zeros first, so more bits give tighter estimates.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_WIDTH = 3.0  # standard deviations allowed for the estimate's error


def is_usable(vector: str) -> Column:
    """Whether a vector column holds finite numbers only, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def dimensions(vectors: DataFrame, vector: str) -> int:
    """The one length of all vectors, 0 for an empty table."""
    low, high = vectors.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if low != high:
        raise ValueError(f"vectors have {low} to {high} dimensions")
    return low or 0


def matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """A list column as a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, dims)


@lru_cache(maxsize=2)
def rotation(dims: int, bits: int, seed: int = 0) -> np.ndarray:
    """``dims`` orthonormal columns of a random rotation in ``bits`` dimensions."""
    drawn = np.random.default_rng(seed).standard_normal((bits, dims))
    q, r = np.linalg.qr(drawn)
    return (q * np.sign(np.diag(r))).astype(np.float32)


def unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length one, and their lengths before; scaled first, so that squares neither vanish nor overflow."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    length = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / length, (largest * length)[:, 0]


def encode(units: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs and correction factor of each unit vector."""
    turned = units.astype(np.float32) @ rotation(units.shape[1], bits).T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(bits)


def estimate(codes: np.ndarray, factors: np.ndarray, units: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosine of each coded vector (rows) with each unit vector (columns), and each row's error bound."""
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    turned = units.astype(np.float32) @ rotation(units.shape[1], bits).T
    cosine = (signs @ turned.T) / (np.sqrt(bits) * factors[:, None])
    error = ERROR_WIDTH * np.sqrt(np.maximum(1 / factors**2 - 1, 0) / (bits - 1))
    return cosine, error.astype(np.float32)
