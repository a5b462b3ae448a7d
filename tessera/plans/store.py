"""Restartable result tables on plain Parquet folders.

A table is a folder of immutable data folders, each written once under a
fresh name, plus commit markers ``_commits/<n>``.  A data folder becomes
part of the table only when the marker naming it is complete (Spark's
``_SUCCESS`` file), so a job stopped at any point leaves the table as it
was: rerunning it writes new folders and never deletes anything.  Each
marker also records keys (landing days, a batch id) so that work already
committed is skipped on rerun.

Tables that are updated by key lie in hash buckets of it.  A commit rewrites only
the buckets that it changes; a bucket's newest folder holds its rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.tables import list_dir, path_exists

BUCKETS = 32


class CommitLog:
    """Ordered commits of data folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache = self._load()

    def _marker(self, n: int) -> str:
        return f"{self.root}/_commits/{n:010d}"

    def commits(self) -> list[dict]:
        """Complete commits in order, each ``{"n", "folders", "keys"}``."""
        return list(self._cache)

    def _load(self) -> list[dict]:
        markers = [
            self._marker(int(name))
            for name in list_dir(self.spark, f"{self.root}/_commits")
            if name.isdigit() and path_exists(self.spark, f"{self._marker(int(name))}/_SUCCESS")
        ]
        if not markers:
            return []
        out = [json.loads(row[0]) for row in self.spark.read.text(markers).collect()]
        return sorted(out, key=lambda c: c["n"])

    def new_folder(self, kind: str) -> str:
        """A fresh, never used data folder name for ``kind``."""
        return f"{self.root}/{kind}/part=p{uuid.uuid4().hex}"

    def commit(self, folders: dict[str, str], keys: Iterable[str] = (), state: str | None = None) -> int:
        """Make written data folders visible as one commit; ``state`` is what a job goes on from."""
        # Number past every marker folder, complete or left by a stopped run.
        names = [int(x) for x in list_dir(self.spark, f"{self.root}/_commits") if x.isdigit()]
        n = max(names + [c["n"] for c in self._cache], default=-1) + 1
        buckets = {kind: self.buckets_in(path) for kind, path in folders.items()}
        record = {"n": n, "folders": folders, "keys": list(keys), "buckets": buckets, "state": state}
        self.spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.mode(
            "errorifexists"
        ).text(self._marker(n))
        self._cache.append(record)
        return n

    def buckets_in(self, path: str) -> list[int]:
        """The buckets that a written folder has rows of."""
        return [int(x.removeprefix("bucket=")) for x in list_dir(self.spark, path) if x.startswith("bucket=")]

    def state(self) -> str | None:
        """The last commit's state."""
        return self.commits()[-1].get("state") if self.commits() else None

    def keys(self) -> set[str]:
        return {key for c in self.commits() for key in c["keys"]}

    def read(self, kind: str, schema: str, latest_only: bool = False, since: str | None = None) -> DataFrame:
        """The committed folders of ``kind`` as one DataFrame (empty if none).

        ``since`` leaves out what was committed before the last folder of that other kind.
        """
        commits = self.commits()
        start = max((i for i, c in enumerate(commits) if since in c["folders"]), default=0)
        folders = [c["folders"][kind] for c in commits[start:] if kind in c["folders"]]
        if latest_only:
            folders = folders[-1:]
        if not folders:
            return self.spark.createDataFrame([], schema)
        # Folders may be partitioned themselves, so Spark needs their common root.
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{kind}").parquet(*folders)
        return rows.select(StructType.fromDDL(schema).names)


    def read_buckets(self, kind: str, schema: str, only: list[int] | None = None) -> DataFrame:
        """The rows of a table in buckets, or of some of its buckets."""
        newest = {b: c["folders"][kind] for c in self.commits() for b in c.get("buckets", {}).get(kind, [])}
        paths = [f"{path}/bucket={b}" for b, path in newest.items() if only is None or b in only]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def upsert(
        self, kind: str, schema: str, updates: DataFrame, key: str, merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = BUCKETS
    ) -> dict[str, str]:
        """Write the buckets that ``updates`` change, and return the folder to commit.

        ``merge(stored, updates)`` gives the new rows of these buckets.  ``buckets`` stays the
        same for the life of a table, and one task writes each, so large tables need more of them.
        """
        columns = StructType.fromDDL(schema).names
        dealt = self.new_folder(f"{kind}_updates")
        write_folder(updates.select(*columns, bucket_of(key, buckets)).repartition("bucket"), dealt, "bucket")
        touched = self.buckets_in(dealt)
        if not touched:
            return {}
        new = self.spark.read.schema(schema).parquet(*[f"{dealt}/bucket={b}" for b in touched])
        merged = merge(self.read_buckets(kind, schema, touched), new).select(*columns, bucket_of(key, buckets))
        return {kind: write_folder(merged.repartition("bucket"), self.new_folder(kind), "bucket")}


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def replace_rows(key: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge in which updated rows take the place of stored ones with their key."""
    return lambda stored, updates: stored.join(updates.select(key), key, "left_anti").unionByName(updates)


@contextmanager
def files_side_by_side(spark: SparkSession, most: int) -> Iterator[None]:
    """Let a writing task have up to ``most`` files open at once; otherwise Spark first sorts its rows by folder."""
    open_files = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(open_files)
    spark.conf.set(open_files, str(most))
    try:
        yield
    finally:
        spark.conf.set(open_files, before)


def write_folder(df: DataFrame, path: str, *partition_by: str) -> str:
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path
