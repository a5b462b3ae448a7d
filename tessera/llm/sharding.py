"""Uniform shuffle of rows into shards of exactly equal size.

The shuffle follows a communication matrix.  Rows lie in source blocks; how
many rows of each block go to each shard is drawn from the multivariate
hypergeometric distribution, which is exactly how a uniform permutation of all
rows would divide them.  Each block is then permuted by itself and dealt out by
its row of the matrix, rows are exchanged, and each shard is permuted again.
Shard sizes are therefore exact, not merely even on average, and no step needs
the rows in one place: only the matrix of counts does.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.ranks import add_rank
from tessera.llm.storage import materialize

MATRIX_BLOCKS = 4096  # rows of the matrix at most; blocks hold partitions, not rows


def communication_matrix(block_rows: list[int], n_shards: int, seed: int) -> np.ndarray:
    """How many rows of each block go to each shard, as a uniform permutation has it.

    Row sums are ``block_rows``; column sums are at most one apart.
    """
    total = sum(block_rows)
    left = np.full(n_shards, total // n_shards, dtype=np.int64)
    left[: total % n_shards] += 1
    draw = np.random.default_rng(seed)
    matrix = np.zeros((len(block_rows), n_shards), dtype=np.int64)
    for block, rows in enumerate(block_rows):
        remaining, taken = int(left.sum()), 0
        for shard in range(n_shards):
            # The next column given the earlier ones: rows still to place, of those this shard still takes.
            remaining -= int(left[shard])
            open_rows = rows - taken
            if open_rows and left[shard]:
                matrix[block, shard] = _hypergeometric(draw, int(left[shard]), remaining, open_rows)
            taken += int(matrix[block, shard])
        left -= matrix[block]
    return matrix


def _hypergeometric(draw: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """One draw; numpy's own sampler is limited to 10**9, so larger counts are drawn from their list of chances."""
    total = good + bad
    if total < 10**9:
        return int(draw.hypergeometric(good, bad, sample))
    mode = (good + 1) * (sample + 1) // (total + 2)
    # What lies further out has less than a double's precision of the chance.
    reach = 60 + int(12 * (sample * (good / total) * (bad / total) * ((total - sample) / (total - 1))) ** 0.5)
    low, high = max(mode - reach, sample - bad, 0), min(mode + reach, good, sample)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) / (k + 1)) + np.log((sample - k) / (bad - sample + k + 1))
    chance = np.concatenate(([0.0], np.cumsum(steps)))
    up_to = np.cumsum(np.exp(chance - chance.max()))
    return low + int(np.searchsorted(up_to, draw.random() * up_to[-1], side="right"))


ROWS_PER_RANGE = 100_000


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in its shard).

    Shard sizes are at most one apart, and every assignment of rows to places
    is equally likely.  Nulls, repeated rows and empty tables need no care: a
    row's place depends on random keys, never on its values.  ``rows`` should
    be slim (ids and sizes), since it is written once to fix the random keys.
    """
    inner = ("_block", "_key", "_shard_key", "_range", "_rank")
    if clash := {*inner, "shard", "slot"} & set(rows.columns):
        raise ValueError(f"columns {sorted(clash)} are made by the shuffle")
    keyed = materialize(
        rows.withColumns(
            {
                "_block": F.pmod(F.spark_partition_id(), F.lit(MATRIX_BLOCKS)),
                "_key": F.rand(seed),
                "_shard_key": F.rand(seed + 1),
            }
        ),
        "shuffle-keys",
    )
    sizes = {r["_block"]: r["count"] for r in keyed.groupBy("_block").count().collect()}  # MATRIX_BLOCKS rows at most
    if not sizes:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    blocks = [sizes.get(b, 0) for b in range(max(sizes) + 1)]
    # Rows of a block up to its first end go to shard 0, up to the second to shard 1, and so on.
    ends = np.cumsum(communication_matrix(blocks, n_shards, seed), axis=1)
    matrix = F.from_json(F.lit(json.dumps(ends.tolist())), "array<array<bigint>>")

    permuted = _permute(keyed, "_block", "_key", max(blocks)).withColumnRenamed("_rank", "_dealt")
    own_ends = F.element_at(matrix, F.col("_block") + 1)
    dealt = permuted.withColumn("shard", F.size(F.filter(own_ends, lambda end: end <= F.col("_dealt"))))
    placed = _permute(dealt.drop("_dealt"), "shard", "_shard_key", sum(blocks) // n_shards)
    return placed.withColumnRenamed("_rank", "slot").drop(*inner)


def _permute(rows: DataFrame, group: str, key: str, group_rows: int) -> DataFrame:
    """Add ``_rank``, each row's place in its group by a uniform random ``key``."""
    ranges = 1 + group_rows // ROWS_PER_RANGE
    ranged = rows.withColumn("_range", F.floor(F.col(key) * ranges))
    return add_rank(ranged, [group], "_range", [key], "_rank").drop("_range")
