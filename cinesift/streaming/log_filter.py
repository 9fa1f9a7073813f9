"""Continuously filter the shipped application log down to rating payloads.

A stateless streaming projection: each micro-batch keeps the lines with the
rating marker and appends ``(pos, logged_at, payload)`` to a Parquet folder.
The file sink's commit log and the checkpoint make the output exactly-once
across restarts, however the log is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinesift.sources.app_log import extract_rating_payloads, read_app_log_stream


def start_log_filter(
    spark: SparkSession,
    log_path: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "2 seconds",
    source_format: str = "parquet",
    source_options: dict | None = None,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Start the filter from ``log_path`` to Parquet files under ``out_path``.

    With ``available_now`` the query drains what is there and stops;
    otherwise it runs every ``interval``.
    """
    payloads = extract_rating_payloads(read_app_log_stream(spark, log_path, source_format, source_options, file_glob))
    writer = payloads.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.outputMode("append").start()


def run_log_filter(
    spark: SparkSession, log_path: str, out_path: str, checkpoint: str, file_glob: str | None = None
) -> DataFrame:
    """Drain the log once through the streaming filter; return the sink's rows."""
    query = start_log_filter(spark, log_path, out_path, checkpoint, available_now=True, file_glob=file_glob)
    query.awaitTermination()
    return spark.read.parquet(out_path)
