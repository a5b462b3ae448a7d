"""Word counting over text lines.

Tokens follow Java's ``String.split(" ")``: split on U+0020 only, trailing
empty tokens dropped, so leading and doubled spaces yield empty tokens
that count like any word.  Words compare by exact code points.  Counting
is a grouped aggregation with partial aggregation before the shuffle, so
the few dominant function words never pile up in one task.
"""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.text import space_tokens
from tessera.sources.tables import materialize

# Unicode White_Space characters, as a Java regular-expression class.
WHITE_SPACE_RUN = r"[\t\n\x0B\f\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"
# Leading or trailing characters of general category P (punctuation).
EDGE_PUNCTUATION = r"^\p{P}+|\p{P}+\z"
MERGE_GROUPS = 200  # of sketches


def count_lines(lines: DataFrame) -> DataFrame:
    """``line_count``: every row, empty and all-space lines included."""
    return lines.agg(F.count(F.lit(1)).alias("line_count"))


def tokenize(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token with its 1-based position: ``*keep, pos, word``."""
    return lines.select(*keep, F.posexplode(space_tokens(text)).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def word_counts(tokens: DataFrame) -> DataFrame:
    """``word, count`` per distinct token."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent words, ties by code-point order."""
    order = [F.desc("count"), F.asc("word")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def word_counts_per_file(tokens: DataFrame) -> DataFrame:
    """``file, word, count``; summing over files gives :func:`word_counts`."""
    return tokens.groupBy("file", "word").agg(F.count(F.lit(1)).alias("count"))


def vocabulary_size(lines: DataFrame, tokens: DataFrame) -> DataFrame:
    """Exact distinct words, all tokens and lines, as one row."""
    none = F.lit(None).cast("long")
    per_word = word_counts(tokens).agg(
        F.count(F.lit(1)).alias("distinct_words"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_tokens"),
        none.alias("line_count"),
    )
    per_line = count_lines(lines).select(
        none.alias("distinct_words"), none.alias("total_tokens"), "line_count"
    )
    # Two one-row results side by side: union, then take each column's value.
    return per_word.unionByName(per_line).agg(
        *[F.max(c).cast("long").alias(c) for c in ("distinct_words", "total_tokens", "line_count")]
    )


def approx_vocabulary_size(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words and the exact token count."""
    return tokens.agg(
        F.approx_count_distinct("word", rsd).alias("distinct_words"),
        F.count(F.lit(1)).alias("total_tokens"),
    )


def word_file_frequency(tokens: DataFrame) -> DataFrame:
    """Per word: distinct files, distinct lines and occurrences.

    Lines nest in files, so three groupings that each shrink the data
    replace two distinct aggregates over all tokens.
    """
    per_line = tokens.groupBy("word", "file", "line_id").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("word", "file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("n").alias("n")
    )
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("n").cast("long").alias("count"),
    )


def line_stats_per_file(lines: DataFrame) -> DataFrame:
    """Per file: lines, empty lines, blank lines, tokens and longest line."""
    return (
        lines.select(
            "file",
            F.length("line").alias("chars"),
            F.size(space_tokens("line")).alias("tokens"),
            F.col("line").rlike(r"^[ \t]+\z").alias("blank"),
        )
        .groupBy("file")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.col("chars") == 0).alias("empty_lines"),
            F.count_if(F.col("blank")).alias("blank_lines"),
            F.sum("tokens").cast("long").alias("token_count"),
            F.max("chars").cast("int").alias("max_line_chars"),
        )
    )


def bigram_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """Adjacent token pairs within a line: ``first, second, count``.

    Pairs are formed inside each line's token array, so no token is
    shuffled to meet its neighbor.
    """
    toks = F.col("_t")
    n = F.size(toks)
    pairs = F.when(
        n >= 2,
        F.arrays_zip(F.slice(toks, 1, n - 1).alias("first"), F.slice(toks, 2, n - 1).alias("second")),
    )
    return (
        lines.select(space_tokens(text).alias("_t"))
        .select(F.inline(pairs))
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("count"))
    )


@F.pandas_udf(StringType())
def nfkc_casefold(s: pd.Series) -> pd.Series:
    """Unicode NFKC normalization followed by full case folding (Arrow-batched)."""
    return s.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t).casefold())


def normalized_words(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word after NFKC, case folding and edge-punctuation stripping: ``*keep, word``.

    Only normalization and folding run in Python, vectorized over Arrow
    batches; splitting on White_Space runs and stripping category-P edges
    are JVM regular expressions.
    """
    pieces = lines.select(*keep, F.explode(F.split(nfkc_casefold(F.col(text)), WHITE_SPACE_RUN, -1)).alias("piece"))
    return pieces.select(*keep, F.regexp_replace("piece", EDGE_PUNCTUATION, "").alias("word")).where(F.col("word") != "")


def normalized_word_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """Counts of :func:`normalized_words`."""
    return word_counts(normalized_words(lines, text))


def file_keywords(words: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that best tell each file from the others: ``file, rank, word, count, files, score``.

    A word scores its ``count`` in the file times the logarithm of all files over the ``files`` that
    hold it, rounded to six decimals; ties go by code-point order.  Words are counted per file first, and each
    file forwards only its best words to the ranking.
    """
    counts = materialize(word_counts_per_file(words), "words-of-files")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    n_files = counts.select("file").distinct().count()
    score = F.round(F.col("count") * F.ln(F.lit(float(n_files)) / F.col("files")), 6)
    best = Window.partitionBy("file").orderBy(F.desc("score"), "word")
    return (
        counts.join(spread, "word").withColumn("score", score)
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("file", "rank", "word", "count", "files", "score")
    )


def heavy_words(tokens: DataFrame, share: float = 0.001, capacity: int = 20_000) -> DataFrame:
    """Words making up at least ``share`` of all tokens, in bounded memory.

    Spark's frequent-items sketch never estimates below the truth, and at most
    (tokens) / ``capacity`` above it, so no word with the share is missed.
    Sketches are merged within ``MERGE_GROUPS`` groups of input partitions
    first, so that the last task merges a fixed number of them.  Columns:
    ``word, est_count``.
    """
    tracked = 4 * capacity  # the sketch's error is at most 3.5 tokens in ``tracked``
    # Fewer words than this can reach the share, their excess included.
    reported = math.ceil(2 / share)
    summaries = (
        tokens.select("word", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("part"))
        .groupBy("part")
        .agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"), F.count("word").alias("n"))
    )
    merged = summaries.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n"))
    return (
        merged.where("n > 0")
        .select("n", F.expr(f"inline(approx_top_k_estimate(sketch, {reported}))"))
        .where(F.col("count") >= share * F.col("n"))
        .select(F.col("item").alias("word"), F.col("count").alias("est_count"))
    )
