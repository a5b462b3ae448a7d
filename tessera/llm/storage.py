"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from tessera.sources.tables import new_run_dir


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


_HELD: dict[str, Any] = {}


def held_model(make: Callable, *args) -> Any:
    """``make(*args)``, kept by this Python worker until it needs another model.

    Workers serve one stage after another, so that every model kept for itself would
    stay in memory for good.
    """
    if _HELD.get("made_from") != (make, args):
        _HELD.clear()
        _HELD.update(model=make(*args), made_from=(make, args))
    return _HELD["model"]
