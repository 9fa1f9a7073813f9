"""Keeps movies' rating counts and averages current from rating events as they arrive.

A rated pair's newest score and earliest time are the stream's state, so events may
come in any order. Each micro-batch writes how its pairs differ from the rating
store, in a folder named by batch and attempt. Readers add the latest difference of
each pair to the store's own counts, which are taken once; the store is never
counted again, and a replayed batch only repeats what is there.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinesift.functions.columns import stored_time_seconds, utc_yearmonth
from cinesift.operators.ranking import broadcast_if_small
from cinesift.streaming.recommender import MAX_PUSHED_USERS, read_rating_events

PAIR = ["uid", "mid"]
MONTHS = "mid long, yearmonth int, count long, total double"


class DifferenceWriter:
    """The ``foreachBatch`` body: write what the batch's pairs change in the counts."""

    def __init__(self, out_root: str, ratings: DataFrame):
        self.out_root, self.ratings = out_root.rstrip("/"), ratings

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            users = batch.select("uid").distinct().limit(MAX_PUSHED_USERS + 1).collect()
            if not users:
                return
            ratings = self.ratings
            if len(users) <= MAX_PUSHED_USERS:  # few enough for the scan to skip other users' files
                ratings = ratings.where(F.col("uid").isin([row["uid"] for row in users]))
            stored = ratings.join(broadcast_if_small(batch.select(PAIR)), PAIR, "left_semi").groupBy(PAIR).agg(F.count("*").alias("rows"), F.sum("score").alias("sum"))
            is_new = F.col("rows").isNull()
            changes = batch.join(stored, PAIR, "left").select(
                *PAIR,
                F.when(is_new, utc_yearmonth(stored_time_seconds("timestamp"))).alias("yearmonth"),
                is_new.cast("long").alias("count"),
                (F.col("score") * F.coalesce("rows", F.lit(1)) - F.coalesce("sum", F.lit(0.0))).alias("total"),
            )
            changes.write.parquet(f"{self.out_root}/changes/batch={batch_id}/attempt={uuid.uuid4().hex}")
        finally:
            batch.unpersist()


def start_live_popularity(
    spark: SparkSession,
    log_path: str,
    ratings: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "2 seconds",
    **source,
) -> StreamingQuery:
    """Start counting the rating events of the log files in ``log_path``.

    A restart needs the same ``ratings`` as before. ``source`` takes the settings of
    :func:`recommender.read_rating_events`. :func:`live_months` reads the result at
    any time.
    """
    month = utc_yearmonth(stored_time_seconds("timestamp")).alias("yearmonth")
    counted = ratings.groupBy("mid", month).agg(F.count("*").alias("count"), F.sum("score").alias("total"))
    counted.write.parquet(f"{out_root.rstrip('/')}/stored/attempt={uuid.uuid4().hex}")
    events = read_rating_events(spark, log_path, **source)
    pairs = events.groupBy(PAIR).agg(F.max_by("score", F.struct("timestamp", "pos")).alias("score"), F.min("timestamp").alias("timestamp"))
    writer = pairs.writeStream.foreachBatch(DifferenceWriter(out_root, ratings)).option("checkpointLocation", checkpoint).outputMode("update")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def live_months(spark: SparkSession, out_root: str) -> DataFrame:
    """``mid, yearmonth, count, total`` after all finished micro-batches.

    ``total`` sums scores. Changed scores of stored ratings stand in a row of their
    movie without a month, whose count is 0.
    """
    root = out_root.rstrip("/")
    stored = spark.read.schema(f"{MONTHS}, attempt string").parquet(f"{root}/stored")
    stored = stored.where(F.col("attempt") == stored.agg(F.min("attempt")).first()[0]).drop("attempt")
    try:
        changes = spark.read.schema(f"uid long, {MONTHS}, batch long, attempt string").parquet(f"{root}/changes")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return stored  # no rating event yet
    latest = changes.groupBy(PAIR).agg(F.max_by(F.struct("yearmonth", "count", "total"), F.struct("batch", "attempt")).alias("last"))
    return stored.unionByName(latest.select("mid", "last.*")).groupBy("mid", "yearmonth").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
