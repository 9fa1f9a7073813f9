"""Publishes a user's new real-time list after every rating event, and keeps them all.

Each micro-batch appends its events to a history table and writes the lists of
those events. Log rows may be read in any order: an event that stands before others
of its user in the log changes their lists, so these are written again, and readers
take the lists of the latest batch. Every write goes to a folder of its own, named
by batch and attempt, so a replayed batch only repeats what is there.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinesift.operators.list_history import lists_after_events
from cinesift.operators.ranking import broadcast_if_small
from cinesift.streaming.recommender import MAX_PUSHED_USERS, read_rating_events, snapshot_similar_movies

EVENTS = "pos long, uid long, mid long, score double, timestamp long"
LISTS = "pos long, uid long, recs array<struct<rid:long,r:double>>"


class ListPublisher:
    """The ``foreachBatch`` body: record the events, write the lists they lead to."""

    def __init__(self, spark: SparkSession, out_root: str, ratings: DataFrame, movie_recs: DataFrame, edges: DataFrame):
        self.spark = spark
        self.out_root = out_root.rstrip("/")
        self.ratings, self.movie_recs, self.edges = ratings, movie_recs, edges

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        attempt = f"batch={batch_id}/attempt={uuid.uuid4().hex}"
        events = f"{self.out_root}/events"
        batch.write.parquet(f"{events}/{attempt}")
        new = self.spark.read.schema(EVENTS).parquet(f"{events}/{attempt}")
        since = new.groupBy("uid").agg(F.min("pos").alias("since"))
        history, ratings = self.spark.read.schema(EVENTS).parquet(events).select(new.columns), self.ratings
        users = since.select("uid").limit(MAX_PUSHED_USERS + 1).collect()
        if not users:
            return
        if len(users) <= MAX_PUSHED_USERS:  # few enough for the scans to skip other users' files
            mine = F.col("uid").isin([row["uid"] for row in users])
            history, ratings = history.where(mine), ratings.where(mine)
        history = history.join(broadcast_if_small(since), "uid").dropDuplicates(["pos"])
        lists_after_events(history, ratings, self.movie_recs, self.edges).write.parquet(f"{self.out_root}/lists/{attempt}")


def start_publishing(
    spark: SparkSession,
    log_path: str,
    ratings: DataFrame,
    movie_recs: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "2 seconds",
    **source,
) -> StreamingQuery:
    """Start publishing lists for the log files in ``log_path``.

    ``source`` takes the settings of :func:`recommender.read_rating_events`, such as
    another source format. :func:`published_lists` reads the lists at any time.
    """
    events = read_rating_events(spark, log_path, **source)
    lists, edges = snapshot_similar_movies(movie_recs, f"{out_root.rstrip('/')}/similar_movies/{uuid.uuid4().hex}")
    writer = events.writeStream.foreachBatch(ListPublisher(spark, out_root, ratings, lists, edges)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def published_lists(spark: SparkSession, out_root: str) -> DataFrame:
    """``pos, uid, recs``: one list per rating event of all finished micro-batches."""
    try:
        written = spark.read.schema(f"{LISTS}, batch long, attempt string").parquet(f"{out_root.rstrip('/')}/lists")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LISTS)  # no rating event yet
    latest = written.groupBy("pos").agg(F.max_by(F.struct("uid", "recs"), F.struct("batch", "attempt")).alias("last"))
    return latest.select("pos", "last.uid", "last.recs")
