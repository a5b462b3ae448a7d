"""Checks over the landed line tables themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.quality import file_audit
from tessera.sources.tables import read_table

LINE_TABLES = ("point_lines", "trans_lines", "text_lines")


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and landed file: rows, distinct ids, missing and repeated lines."""
    audits = [file_audit(read_table(spark, folder, t), t) for t in LINE_TABLES]
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out
