"""Near-duplicate vectors within each label, through one-bit codes.

Vectors get a code of rotated signs.  Two vectors at the threshold agree in each
bit with a known probability, so they agree on a whole band of bits often enough
that a few dozen bands find nearly all such pairs.  Bands are as long as the
logarithm of the table, which keeps chance meetings per vector constant.
Within a band, the codes estimate each cosine, and only pairs whose bound
reaches the threshold are computed exactly.

Groups of copies never become lists of pairs: equal vectors are one class, and
blocks of a band report per vector how many links it has and which component it
falls into.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.codes import dimensions, encode, estimate, is_usable, matrix, unit
from tessera.llm.components import connected_components
from tessera.llm.groups import block_pairs, sorted_groups
from tessera.llm.storage import materialize
from tessera.llm.words import mix

BLOCK_ROWS = 1000
MISSED = 1e-5  # probability that a pair at the threshold shares no band


def bands(rows: int, cosine: float) -> tuple[int, int]:
    """Bits per band, and bands, for a table of ``rows`` vectors."""
    width = max(8, math.ceil(math.log2(max(rows, 2))))
    agree = (1 - math.acos(cosine) / math.pi) ** width
    return width, math.ceil(math.log(MISSED) / math.log(1 - agree))


def duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors link if their labels are equal and their cosine, in double
    precision, is at least ``cosine``.  ``n_links`` counts the other rows linked
    directly; ``component_id`` is the smallest vec_id reachable through links;
    ``kept`` marks it.  Vectors that are null, zero or hold null or non-finite
    numbers, and rows without label or vec_id, link with nothing.
    """
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable("embedding"))
    dims = dimensions(usable, "embedding")
    classes = materialize(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    width, number = bands(classes.count(), cosine)
    bits = -(-max(width * number, dims) // 64) * 64

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, factors = encode(unit(matrix(batch["embedding"], dims))[0], bits)
            salt = mix(batch["salt"].to_numpy().view(np.uint64)[:, None] + np.arange(number, dtype=np.uint64))
            keys = mix(_band_bits(codes, width, number) ^ salt).view(np.int64)
            new = [pa.array(list(keys)), pa.array(map(bytes, codes), pa.binary()), pa.array(factors.astype(np.float64))]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["copies"], batch["embedding"], *new],
                ["id", "copies", "embedding", "keys", "code", "factor"],
            )

    kind = classes.schema["embedding"].dataType.simpleString()
    index = materialize(
        classes.withColumn("salt", F.xxhash64("label")).mapInArrow(
            coded, f"id long, copies long, embedding {kind}, keys array<bigint>, code binary, factor double"
        ),
        "vector-codes",
    )
    met = block_pairs(index.select("id", F.posexplode("keys").alias("band", "key")), "key", "id", BLOCK_ROWS)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "_pair"):
            ids, links, lowest = _compare(group, dims, bits, width, cosine)
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(lowest)], ["id", "links", "to"])

    found = materialize(
        met.join(index.drop("keys"), "id").repartition("_pair").sortWithinPartitions("_pair")
        .mapInArrow(compared, "id long, links long, to long"),
        "vector-links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    per_class = (
        classes.join(links, "id", "left")
        .join(component.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label", "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return vectors.join(per_class, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def _band_bits(codes: np.ndarray, width: int, number: int) -> np.ndarray:
    """The bits of the first ``number`` bands of each code, one whole number per band."""
    place = np.uint64(1) << np.arange(width, dtype=np.uint64)
    signs = np.unpackbits(codes, axis=1, count=width * number).reshape(len(codes), number, width)
    return (signs * place).sum(axis=2, dtype=np.uint64)


def _compare(group: pa.Table, dims: int, bits: int, width: int, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of each vector of two blocks in one band, and the smallest id of its component there."""
    side, ids = group["_side"].to_numpy(), group["id"].to_numpy()
    units = unit(matrix(group["embedding"], dims))[0]
    codes = np.frombuffer(b"".join(group["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
    estimated, error = estimate(codes, group["factor"].to_numpy().astype(np.float32), units, bits)
    near = estimated + error[:, None] >= cosine
    near |= near.T  # a pair is computed if either of its two bounds allows it
    near &= (side[:, None] != side[None, :]) | (side == 2)
    np.fill_diagonal(near, False)
    earlier = _band_bits(codes, width, group["band"][0].as_py())
    a, b = np.nonzero(np.triu(near))
    linked = np.zeros_like(near)
    for start in range(0, len(a), 100_000):
        i, j = a[start : start + 100_000], b[start : start + 100_000]
        # A pair that also meets in an earlier band is counted there.
        new = ~(earlier[i] == earlier[j]).any(axis=1)
        i, j = i[new], j[new]
        linked[i, j] = np.einsum("ij,ij->i", units[i], units[j]) >= cosine
    linked |= linked.T
    some = linked.any(axis=1)
    if not some.any():
        return ids[:0], ids[:0], ids[:0]
    linked, ids, copies = linked[some][:, some], ids[some], group["copies"].to_numpy()[some]
    lowest = ids
    while True:  # each vector takes the smallest id among itself and those linked
        lower = np.minimum(lowest, np.where(linked, lowest, np.iinfo(np.int64).max).min(axis=1))
        if (lower == lowest).all():
            return ids, linked @ copies, lowest
        lowest = lower
