"""From raw documents to packed training sequences.

The stages run in order.  Each one reads all documents that the one before it
kept, and writes Parquet, so a stopped run can go on from the last stage.

1. Toxic documents go.
2. Of each group of near duplicates one document stays.
3. Passages that an earlier document has are taken out; emptied documents go.
4. Sources are mixed by weight, so documents may go or come twice.
5. Documents are tokenized and packed into training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import mixing, near_dedup, packing, queries, repeated_spans, toxicity
from tessera.llm.storage import materialize

TOXIC = 0.5  # probability from which a document is rejected


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir), TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("_others")  # whatever they are called
    cleaned = repeated_spans.remove_repeated_sentences(docs.select("doc_id", "text", others))
    changed = F.col("n_removed") > 0
    values = {c: F.col("_others")[c] for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in values:
        values["n_chars"] = F.when(changed, F.length("text")).otherwise(values["n_chars"]).cast(docs.schema["n_chars"].dataType)
    emptied = changed & (F.trim("text") == "")
    return cleaned.filter(~F.coalesce(emptied, F.lit(False))).select(*[values[c].alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_rows(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
