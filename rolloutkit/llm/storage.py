"""Files that tasks write and read themselves, in the folder every executor shares."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from rolloutkit.session import checkpoint_dir


def workspace(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the session's checkpoint folder; nothing is created yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def open_fs(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a Hadoop-style URI (`file:/x` is accepted too)."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared folder once and read it back, so later steps never recompute it."""
    path = workspace(frame.sparkSession, purpose)
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
