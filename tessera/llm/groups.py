"""Comparing the rows of large groups with each other, in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, key: str, row: str, block_rows: int) -> DataFrame:
    """Repeat rows so that each two rows of a group meet in exactly one pair of blocks.

    Groups (equal ``key``) are dealt into blocks of about ``block_rows`` by a hash
    of column ``row``, so a recomputed task deals them alike.  The
    result has ``_pair``, which names a pair of blocks, and ``_side``: 0 or 1
    for the two blocks of a pair, and 2 where a block meets itself.  Groups of
    one row are left out.  A group of n rows is repeated n / block_rows times.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    blocks = F.ceil(F.col("_rows") / block_rows).cast("int")
    dealt = rows.join(sizes, key).withColumn("_blocks", blocks).withColumn(
        "_own", F.pmod(F.xxhash64(row), F.col("_blocks")).cast("int")
    )
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return met.withColumns(
        {
            "_pair": F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")),
            "_side": F.when(F.col("_own") == F.col("_other"), 2).when(F.col("_own") < F.col("_other"), 0).otherwise(1),
        }
    ).drop("_rows", "_blocks", "_own", "_other")


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of equal ``key`` in a sorted stream of batches, each as one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key]
        changes = pc.indices_nonzero(pc.not_equal(keys[1:], keys[:-1])).to_pylist() if len(keys) > 1 else []
        cuts = [0, *(c + 1 for c in changes), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            part = batch.slice(start, end - start)
            if held and held[0][key][0] != part[key][0]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)
