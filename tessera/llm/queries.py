"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    language_model,
    license_scan,
    mixing,
    near_dedup,
    packing,
    repeated_spans,
    sharding,
    token_counts,
    toxicity,
    vector_dedup,
    vector_search,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, folder: str, n_shards: int = 24) -> DataFrame:
    """Every document's place in a uniform shuffle into shards of equal row counts."""
    rows = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.shuffle_into_shards(rows, n_shards).withColumn("grown_shard", F.lit(None).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2,048."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return repeated_spans.remove_repeated_sentences(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_dedup.near_duplicate_classes(table(spark, folder, "documents"))


def crc32_fold(column: str, folds: int) -> Column:
    """A fold from 0 on by the id alone; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fitted on the labelled documents outside the held-out fold."""
    labels = table(spark, folder, "labels").filter(crc32_fold("doc_id", 5) != 0)
    return toxicity.fit_toxicity(table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one in five is held out from learning."""
    scored = toxicity.score_toxicity(
        table(spark, folder, "documents").select("doc_id", "text"), toxicity_model(spark, folder)
    )
    return scored.select(
        "doc_id",
        (crc32_fold("doc_id", 5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector among those of its label."""
    return vector_dedup.duplicate_vectors(table(spark, folder, "embeddings"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; one in ten is held out from learning."""
    return language_model.score_texts(table(spark, folder, "documents"), crc32_fold("doc_id", 10) == 0)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))
