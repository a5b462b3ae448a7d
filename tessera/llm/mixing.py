"""Mixing sources to target weights by systematic sampling.

Each source gets a target size.  A document's expected number of copies is its
source's target over the source's size.  Documents of a source are laid end to
end on a line, each as long as its expected copies; a comb of unit spacing with
one random offset is put on the line, and each document is taken once per tooth
that falls on it.  A document is thus taken ``floor`` or ``ceil`` of its
expected copies.

Two things keep the total size taken close to the target also in small sources
with a few long documents: the line is ordered by document size, and of several
random offsets the one whose total is nearest is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.ranks import add_rank
from tessera.llm.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Add ``target`` to one row per source (``source, source_size``).

    Sources in code point order, null last, weigh ``weights`` in turn and
    divide ``share`` times all sizes by weight.  A target stops at ``most``
    times its source's size, and the excess goes to the others by weight
    until none is above.

    A source stops exactly when its size per weight is below a common level,
    so with sources ordered by that ratio the stopped ones are a prefix, and
    running sums find the level without repeated passes.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    listed = sizes.withColumn("_turn", (F.row_number().over(order) - 1) % len(weights)).withColumn(
        "_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_turn") + 1).cast("int"))
    )
    full = F.lit(most) * F.col("source_size")
    by_ratio = Window.orderBy(full / F.col("_weight"), F.col("source").asc_nulls_last())
    before, all_rows = by_ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.lit(share) * F.sum("source_size").over(all_rows) - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / (
        F.sum("_weight").over(all_rows) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    )
    leveled = listed.withColumn("_level", level).withColumn("_open", F.col("_level") * F.col("_weight") <= full)
    # The level at the first source that doesn't stop holds for all after it.
    common = F.min_by(F.when(F.col("_open"), F.col("_level")), F.when(F.col("_open"), full / F.col("_weight"))).over(all_rows)
    return leveled.withColumn("target", F.least(full, F.coalesce(common * F.col("_weight"), full))).drop(
        "_turn", "_weight", "_level", "_open"
    )


SIZE_STEPS = 8  # size classes per doubling of the size
SPREAD = 256  # hash ranges per size class, ranked apart
OFFSETS = 16  # random offsets tried per source


MOST_BROADCAST = 100_000  # sources; beyond, they are joined by shuffles


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size, source_size, target, copies`` to every document, in place of columns with these names.

    ``copies`` says how often the mix takes the document; 0 leaves it out.
    It depends only on the table's rows and ``seed``, not on partitions, so
    reruns agree.  A null text has size 0; null sources form one source.
    Repeated rows are drawn separately.  A source without words, whose target
    is 0, is taken 0 times.
    """
    added = ["size", "source_size", "target", "copies"]
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c not in added]
    return _drawn(docs, weights, share, most, seed).select(*kept, *added)


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The documents that :func:`mix_sources` takes, as often as it does, all columns as they were."""
    taken = _drawn(docs, **options).filter("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")


def _drawn(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """Whole documents as ``_row``, next to what the mix adds."""
    sized = docs.select(
        F.struct("*").alias("_row"),  # whatever its columns are called
        word_count().alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),  # never null, for joins
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("_tie"),
    ).withColumn(
        "_part",
        # Never null, and known to be so: the join of parts then doesn't work it out again for a filter.
        F.coalesce(F.floor(F.log2(F.col("size") + 1) * SIZE_STEPS) * SPREAD + F.pmod("_tie", F.lit(SPREAD)), F.lit(0)),
    )
    # Words are counted here, and once more where the whole documents are read.
    sizes = materialize(sized.select("_source", "size", "_tie", "_part"), "document-sizes")
    totals = sizes.groupBy("_source").agg(F.sum("size").alias("source_size")).withColumn(
        "source", F.when(F.col("_source") != "", F.substr("_source", F.lit(2)))  # null again where it was
    )
    targets = source_targets(totals, weights, share, most).withColumn(
        "_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )
    targets = materialize(targets.drop("source"), "source-targets")
    # One row per source goes to all documents, so that no task gets a whole source.
    spread = F.broadcast if targets.count() <= MOST_BROADCAST else lambda rows: rows
    # Equal ties are repeated rows, which are interchangeable.

    def placed(rows: DataFrame) -> DataFrame:
        ranked = add_rank(rows, ["_source"], "_part", ["size", "_tie"], "_place", counted=sizes)
        return ranked.join(spread(targets), "_source")

    drawn = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    offsets = [drawn + i / OFFSETS for i in range(OFFSETS)]
    misses = placed(sizes).groupBy("_source").agg(
        *[F.abs(F.sum(F.col("size") * _copies(o)) - F.first("target")).alias(f"_{i}") for i, o in enumerate(offsets)]
    )
    nearest = F.array_min(
        F.array(*[F.struct(F.col(f"_{i}").alias("miss"), o.alias("offset")) for i, o in enumerate(offsets)])
    )["offset"]
    chosen = misses.select("_source", nearest.alias("_offset"))
    return placed(sized).join(spread(chosen), "_source").withColumn("copies", _copies(F.col("_offset")))


def _copies(offset: Column) -> Column:
    """Teeth of the comb that fall on the document at ``_place``, for a comb starting at ``offset``."""

    def teeth_before(place: Column) -> Column:
        return F.floor(place * F.col("_rate") + offset)

    teeth = teeth_before(F.col("_place") + 1) - teeth_before(F.col("_place"))
    # Rounding must not add a tooth where the rate is a whole number.
    return F.least(teeth, F.ceil("_rate")).cast("long")
