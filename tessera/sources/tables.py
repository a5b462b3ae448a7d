"""Named Parquet tables in a folder, and the shared work folder of a session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_PART = 250_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in parts whose number grows with ``rows``, about those of ``df``.

    Grouping by the keys, or by more than them, then needs no other shuffle, and a task
    holds a bounded number of groups.  Without it, a task groups all that it scans first, and
    well compressed files make that many millions of rows.
    """
    return df.repartition(1 + rows // ROWS_PER_PART, *keys)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session.

    This is ``spark.checkpoint.dir`` as the cluster names it.  Only when the
    session names none (a local session) a fresh local folder is set.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A path, not yet existing, under the shared folder for one job run."""
    return f"{shared_dir(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, whole_files: bool = False) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    Later steps then reread the files instead of recomputing the table, also
    after an executor is lost, and non-deterministic partitionings are fixed.
    The files stay until the owner of the shared folder clears it, since the
    caller's DataFrame may still read them.

    With ``whole_files`` each partition becomes one row group, which Spark
    never divides between tasks: rows that were together stay together.
    """
    path = new_run_dir(df.sparkSession, name)
    options = {"parquet.block.size": str(1 << 30)} if whole_files else {}
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def plain_path(spark: SparkSession, path: str) -> str:
    """The absolute path on its file system, without scheme, host or escapes."""
    p, fs = _fs(spark, path)
    return str(fs.makeQualified(p).toUri().getPath()).rstrip("/")


def set_file_time(spark: SparkSession, path: str, seconds: int) -> None:
    """Set when a file was last changed, which is the order in which file streams read."""
    p, fs = _fs(spark, path)
    fs.setTimes(p, seconds * 1000, -1)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
