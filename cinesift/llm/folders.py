"""New folders for files that a job's tasks share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that nothing uses yet, under the session's checkpoint folder."""
    shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{shared}/{name}-{uuid4().hex}"
