"""Folders for intermediate tables that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the cluster's checkpoint folder (`spark.checkpoint.dir`).

    A session without one, as in tests on one machine, gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(root)
    return f"{root}/{name}-{uuid.uuid4().hex}"


def remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run made with `shared_folder`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def written(spark: SparkSession, folder: str) -> bool:
    """Whether a table was written there to its end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


@contextmanager
def workspace(spark: SparkSession, name: str) -> Iterator[str]:
    """A new shared folder for the tables that one job needs only while it runs; it goes with them."""
    folder = shared_folder(spark, name)
    try:
        yield folder
    finally:
        remove(spark, folder)


def stored(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write rows to a shared folder, or below a `workspace`, and read them back, so they are computed once."""
    path = f"{folder}/{name}-{uuid.uuid4().hex}" if folder else shared_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
