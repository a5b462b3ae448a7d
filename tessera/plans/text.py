"""Word-count jobs over the ``text_lines`` table of a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tessera.operators import words as W
from tessera.sources import landing
from tessera.sources.sinks import read_saved_lines, write_pairs
from tessera.sources.tables import new_run_dir, read_table


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return W.count_lines(text_lines(spark, folder))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return W.tokenize(text_lines(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return W.word_counts(tokenize(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return W.top_words(word_counts(spark, folder), 50)


def word_counts_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return W.word_counts_per_file(W.tokenize(text_lines(spark, folder), keep=("file",)))


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    lines = text_lines(spark, folder)
    return W.vocabulary_size(lines, W.tokenize(lines))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    return W.approx_vocabulary_size(tokenize(spark, folder))


def approx_heavy_words(spark: SparkSession, folder: str) -> DataFrame:
    return W.heavy_words(tokenize(spark, folder), share=0.001)


def word_file_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return W.word_file_frequency(W.tokenize(text_lines(spark, folder), keep=("file", "line_id")))


def line_stats_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return W.line_stats_per_file(text_lines(spark, folder))


def bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    return W.bigram_counts(text_lines(spark, folder))


def normalized_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return W.normalized_word_counts(text_lines(spark, folder))


def file_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that best tell each text file from the others."""
    return W.file_keywords(W.normalized_words(text_lines(spark, folder), keep=("file",)), 10)


def description_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token frequencies over the trimmed descriptions of parsed transactions."""
    tx = landing.parse_transactions(read_table(spark, folder, "trans_lines"))
    return W.word_counts(W.tokenize(tx, text="description", keep=()))


@dataclass
class WordCountReport:
    """Outputs of one run of the word-count job."""

    counts: DataFrame
    line_count: int
    path: str | None


def run_word_count_report(lines: DataFrame, out: str | None = None) -> WordCountReport:
    """The whole word-count job: count lines, count words, save '(word,count)'.

    The lines are persisted because both counts read them.  The saved
    lines are spread over many files in no particular order; the folder
    must not exist yet.
    """
    cached = lines.select("line").persist(StorageLevel.MEMORY_AND_DISK)
    line_count = W.count_lines(cached).first()["line_count"]
    counts = W.word_counts(W.tokenize(cached, keep=()))
    if out:
        write_pairs(counts, out, "word", "count")
    return WordCountReport(counts, int(line_count), out)


def word_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """The word-count job over ``text_lines``; returns the word counts."""
    return run_word_count_report(text_lines(spark, folder), out=new_run_dir(spark, "word_count_report")).counts


def pairs_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts saved as '(word,count)' lines and read back as ``line``."""
    out = new_run_dir(spark, "write_pairs")
    write_pairs(word_counts(spark, folder), out, "word", "count")
    return read_saved_lines(spark, out)


# Reference SQL (DuckDB) over the table views, used by the tests: tokens of
# a line are its split on ' ' after trailing spaces are removed; an empty
# line is one empty token and a line of spaces none.
WORD_COUNTS_SQL = """
WITH t AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines
)
SELECT word, count(*) AS count FROM t GROUP BY word
"""

COUNT_LINES_SQL = "SELECT count(*) AS line_count FROM text_lines"
