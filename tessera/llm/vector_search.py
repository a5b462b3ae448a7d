"""Nearest vectors by inner product, through one-bit codes.

Every vector is stored with its packed code and scalars.  Vectors and queries
meet block by block.  In a block, inner products are estimated from the codes;
only vectors whose upper bound reaches the k-th best lower bound are computed
exactly.  Each block returns its best k per query, and the best k of those are
the result.  No vector is left out of the search, so recall depends on the error
bounds alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.codes import dimensions, encode, estimate, is_usable, matrix, unit
from tessera.llm.groups import sorted_groups
from tessera.llm.storage import materialize

BITS = 512
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 8192  # a vector is sent once per block of queries, so these are large
QUERIES_AT_ONCE = 512


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product per query.

    Queries are the rows where ``is_query`` holds; each searches all rows but
    those with its own id.  Ranks start at 1, and ties go to the smaller id.
    Rows with a null id, or a vector that is null, zero or holds null or
    non-finite numbers, take no part.  Vectors of different lengths are an error.
    """
    usable = vectors.filter(F.col(id_column).isNotNull() & is_usable(vector)).select(
        F.col(id_column).alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    dims = dimensions(usable, "vector")
    bits = max(BITS, -(-dims // 64) * 64)
    id_type = usable.schema["id"].dataType.simpleString()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units, lengths = unit(matrix(batch["vector"], dims))
                codes, factors = encode(units, bits)
                new = [pa.array(map(bytes, codes), pa.binary()), pa.array(factors.astype(np.float64)), pa.array(lengths)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "code", "factor", "length"])

    schema = usable.schema.simpleString()[len("struct<") : -1] + ",code:binary,factor:double,length:double"
    index = materialize(usable.mapInArrow(coded, schema), "vector-index")
    n, asking = index.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-n // BLOCK_VECTORS), -(-asking // BLOCK_QUERIES)

    def meet(rows: DataFrame, own: int, others: int, is_asking: bool) -> DataFrame:
        """Rows in their own block, once for each block of the other kind."""
        block = F.pmod(F.xxhash64("id"), F.lit(max(own, 1)))
        other = F.explode(F.sequence(F.lit(0), F.lit(max(others, 1) - 1)))
        pair = F.col("_other") * blocks + F.col("_own") if not is_asking else F.col("_own") * blocks + F.col("_other")
        return rows.withColumn("_own", block).withColumn("_other", other).select(
            pair.cast("long").alias("_pair"), F.lit(is_asking).alias("asks"), "id", "vector", "code", "factor", "length"
        )

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "_pair"):
            asks = group["asks"].to_numpy()
            for found in _search(group.filter(pa.array(~asks)), group.filter(pa.array(asks)), dims, bits, k):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    together = meet(index, blocks, query_blocks, False).union(
        meet(index.filter("asks"), query_blocks, blocks, True)
    )
    found = together.repartition("_pair").sortWithinPartitions("_pair").mapInArrow(
        searched, f"query_id {id_type}, vec_id {id_type}, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search(
    rows: pa.Table, queries: pa.Table, dims: int, bits: int, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, found ids and scores, for some queries at a time."""
    ids, asking = rows["id"].to_numpy(), queries["id"].to_numpy()
    if not len(ids) or not len(asking):
        return
    vectors, wanted = matrix(rows["vector"], dims), matrix(queries["vector"], dims)
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
    factors, lengths = (rows[c].to_numpy().astype(np.float32) for c in ("factor", "length"))
    for start in range(0, len(asking), QUERIES_AT_ONCE):
        some = slice(start, start + QUERIES_AT_ONCE)
        cosine, error = estimate(codes, factors, unit(wanted[some])[0], bits)
        # Estimates are in units of the query's length, which doesn't change its order.
        inner, spread = (cosine * lengths[:, None]).T, error * lengths
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for query, vector, estimated in zip(asking[some], wanted[some], inner, strict=True):
            other = ids != query
            lower = (estimated - spread)[other]
            least = np.partition(lower, len(lower) - k)[len(lower) - k] if len(lower) > k else -np.inf
            near = np.flatnonzero(other & (estimated + spread >= least))
            exact = vectors[near] @ vector
            best = np.lexsort((ids[near], -exact))[:k]
            out.append((np.full(len(best), query), ids[near[best]], exact[best]))
        yield tuple(np.concatenate(x) for x in zip(*out, strict=True))
