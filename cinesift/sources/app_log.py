"""The application log: rating payload extraction and event parsing.

Both steps are per-row projections and filters, so the same functions work on
a batch DataFrame and on a streaming one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.functions.columns import split_fields, strict_double, strict_long, trim_spaces

RATING_MARKER = "MOVIE_RATING_PREFIX:"

APP_LOG_SCHEMA = T.StructType(
    [
        T.StructField("pos", T.LongType(), True),
        T.StructField("logged_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

EVENT_COLUMNS = ["pos", "uid", "mid", "score", "timestamp"]


def read_app_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the shipped log table with its explicit schema."""
    return spark.read.schema(APP_LOG_SCHEMA).parquet(path)


def read_app_log_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Follow the shipped log as a stream of ``(pos, logged_at, line)`` rows.

    ``path`` is the folder new log files land in; ``file_glob`` restricts
    which file names in it belong to the log. ``fmt`` is any streaming source
    format; with ``kafka`` the record value is taken as the line and ``pos``
    is the topic partition in the high bits and the offset in the low 40, so
    it is unique and rises in arrival order within each partition.
    """
    reader = spark.readStream.options(**(options or {}))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if fmt == "kafka":
        raw = reader.format("kafka").load()
        return raw.select(
            (F.shiftleft(F.col("partition").cast("bigint"), 40) + F.col("offset")).alias("pos"),
            F.col("timestamp").alias("logged_at"),
            F.col("value").cast("string").alias("line"),
        )
    return reader.schema(APP_LOG_SCHEMA).format(fmt).load(path)


def extract_rating_payloads(log: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """Keep lines containing the marker; payload = text between the first marker
    and any second one, trimmed of spaces. Columns: pos, logged_at, payload."""
    parts = F.split(F.col("line"), re.escape(marker), -1)
    return log.filter(F.col("line").contains(marker)).select(
        "pos", "logged_at", trim_spaces(F.get(parts, 1)).alias("payload")
    )


def parse_payload_columns(payloads: DataFrame) -> DataFrame:
    fields = F.transform(split_fields("payload", "|"), lambda f: trim_spaces(f))
    parsed = payloads.select(
        "pos",
        "payload",
        fields.alias("f"),
    ).select(
        "pos",
        "payload",
        "f",
        strict_long(F.get("f", 0)).alias("uid"),
        strict_long(F.get("f", 1)).alias("mid"),
        strict_double(F.get("f", 2)).alias("score"),
        strict_long(F.get("f", 3)).alias("timestamp"),
    )
    return parsed.withColumn(
        "reason",
        F.when(F.size("f") != 4, F.lit("expected 4 fields separated by |"))
        .when(F.col("uid").isNull(), F.lit("uid is not a 64-bit decimal integer"))
        .when(F.col("mid").isNull(), F.lit("mid is not a 64-bit decimal integer"))
        .when(F.col("score").isNull(), F.lit("score is not a finite decimal number"))
        .when(F.col("timestamp").isNull(), F.lit("timestamp is not a 64-bit decimal integer")),
    )


def parse_rating_events(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed events ``(pos, uid, mid, score, timestamp)`` and the dropped
    payloads ``(pos, payload, reason)``."""
    parsed = parse_payload_columns(payloads)
    events = parsed.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    dropped = parsed.filter(F.col("reason").isNotNull()).select("pos", "payload", "reason")
    return events, dropped


def rating_events_from_log(log: DataFrame) -> DataFrame:
    """Valid rating events straight from log rows."""
    events, _ = parse_rating_events(extract_rating_payloads(log))
    return events
