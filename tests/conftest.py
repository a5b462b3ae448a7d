import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, "sf0.01")


def line_table(spark, lines, start_id=1, file="landing/test/a.txt", batch_ts=None, arrived_at=None):
    """A landed-line table made up for a test: one row per given line."""
    import datetime as dt

    at = arrived_at or dt.datetime(2026, 11, 1, 12, 0)
    rows = [(start_id + i, file, i + 1, line, batch_ts or at, at) for i, line in enumerate(lines)]
    return spark.createDataFrame(
        rows,
        "line_id long, file string, line_no int, line string, batch_ts timestamp, arrived_at timestamp",
    )
