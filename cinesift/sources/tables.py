"""Typed access to the site's stored tables in one data folder.

Each table is ``<data_dir>/<name>.parquet`` and is read with an explicit
schema, so a drifted file fails at scan time instead of mid-job, and Parquet
column pruning and filter pushdown apply.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.sources.app_log import APP_LOG_SCHEMA
from cinesift.sources.loader_files import LINE_SCHEMA, parse_movie_lines

REC_ENTRY = T.StructType([T.StructField("rid", T.LongType(), True), T.StructField("r", T.DoubleType(), True)])
REC_LIST = T.ArrayType(REC_ENTRY, True)

SCHEMAS: dict[str, T.StructType] = {
    "movie_lines": LINE_SCHEMA,
    "rating_lines": LINE_SCHEMA,
    "tag_lines": LINE_SCHEMA,
    "allowlist_lines": LINE_SCHEMA,
    "ratings": T.StructType(
        [
            T.StructField("uid", T.LongType(), True),
            T.StructField("mid", T.LongType(), True),
            T.StructField("score", T.DoubleType(), True),
            T.StructField("timestamp", T.LongType(), True),
        ]
    ),
    "tags": T.StructType(
        [
            T.StructField("uid", T.LongType(), True),
            T.StructField("mid", T.LongType(), True),
            T.StructField("tag", T.StringType(), True),
            T.StructField("timestamp", T.LongType(), True),
        ]
    ),
    "user_accounts": T.StructType(
        [
            T.StructField("uid", T.LongType(), True),
            T.StructField("username", T.StringType(), True),
            T.StructField("first", T.BooleanType(), True),
            T.StructField("timestamp", T.LongType(), True),
            T.StructField("pref_genres", T.ArrayType(T.StringType(), True), True),
        ]
    ),
    "app_log": APP_LOG_SCHEMA,
    "api_requests": T.StructType(
        [
            T.StructField("req_id", T.LongType(), True),
            T.StructField("sent_at", T.TimestampType(), True),
            T.StructField("endpoint", T.StringType(), True),
            T.StructField("username", T.StringType(), True),
            T.StructField("mid", T.LongType(), True),
            T.StructField("score", T.DoubleType(), True),
            T.StructField("tagname", T.StringType(), True),
            T.StructField("genres", T.StringType(), True),
            T.StructField("query", T.StringType(), True),
            T.StructField("num", T.IntegerType(), True),
        ]
    ),
    "als_factors": T.StructType(
        [
            T.StructField("side", T.StringType(), True),
            T.StructField("id", T.LongType(), True),
            T.StructField("features", T.ArrayType(T.FloatType(), True), True),
        ]
    ),
    "movie_recs": T.StructType([T.StructField("mid", T.LongType(), True), T.StructField("recs", REC_LIST, True)]),
    "stream_recs": T.StructType([T.StructField("uid", T.LongType(), True), T.StructField("recs", REC_LIST, True)]),
}


class SourceTables:
    """Lazy, typed DataFrames over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def catalogue(self) -> DataFrame:
        """The parsed movie catalogue: one typed row per mid."""
        movies, _ = parse_movie_lines(self.table("movie_lines"))
        return movies

    def requests(self, *endpoints: str) -> DataFrame:
        """API requests of the given endpoints."""
        return self.table("api_requests").filter(F.col("endpoint").isin(*endpoints))
