"""Streaming refresh of users' real-time recommendation lists.

Steps per micro-batch:

1. The log stream is cut to rating payloads and parsed; malformed payloads
   are counted with ``observe`` (reported in the query progress) and dropped.
2. ``applyInPandasWithState`` keyed by user keeps each user's newest events
   (payload time, then log position) as bounded state, and emits, for every
   user touched in the batch, the current newest list plus the batch's new
   events.
3. ``foreachBatch`` records the new events in an append-only "seen" table,
   scores the touched users exactly as the batch job does (trigger = newest
   event, candidates from the similar-movie snapshot taken at start, seen =
   stored ratings plus every logged event) and appends their fresh lists.

Every write goes to a folder named by batch id and a fresh attempt id, and
readers take one attempt per batch, so a batch replayed after a failure or
restart is harmless. The final table is the starting lists with each touched
user's row replaced by the list from the last batch that touched them.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.state import GroupStateTimeout

from cinesift.operators import realtime
from cinesift.operators.ranking import unique_keys
from cinesift.sources.app_log import extract_rating_payloads, parse_payload_columns, read_app_log_stream

STATE_SCHEMA = T.StructType(
    [
        T.StructField("pos", T.ArrayType(T.LongType())),
        T.StructField("mid", T.ArrayType(T.LongType())),
        T.StructField("score", T.ArrayType(T.DoubleType())),
        T.StructField("timestamp", T.ArrayType(T.LongType())),
    ]
)
OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("mid", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("recency", T.IntegerType()),
    ]
)
# Output rows of kind "new" carry recency 0; "recent" rows number the kept list from 1.
EVENT_FIELDS = ["pos", "mid", "score", "timestamp"]
# Every this many batches the seen-event folders are compacted into one snapshot.
COMPACT_EVERY = 50
# Up to this many touched users per micro-batch, their ids are pushed into the
# scans of the rating store and the seen-event table as an IN filter, so
# Parquet statistics of the uid-clustered files skip everything else; beyond
# it the tables are narrowed with a semi join instead.
MAX_PUSHED_USERS = 10_000


def keep_newest_events(keep: int):
    """State function: merge a user's new events into their newest ``keep``.

    New events arrive in Arrow-sized chunks; each chunk is merged into the
    bounded list at once, so a very active user never holds more than one
    chunk plus ``keep`` rows in memory.
    """

    def update(key, chunks, state):
        uid = int(key[0])
        if state.exists:
            pos, mid, score, ts = state.get
            current = pd.DataFrame({"pos": pos, "mid": mid, "score": score, "timestamp": ts})
        else:
            current = pd.DataFrame({c: pd.Series(dtype="int64" if c != "score" else "float64") for c in EVENT_FIELDS})
        for chunk in chunks:
            if len(chunk) == 0:
                continue
            new = chunk[EVENT_FIELDS]
            yield pd.DataFrame(
                {
                    "uid": uid,
                    "kind": "new",
                    "pos": new["pos"].astype("int64"),
                    "mid": new["mid"].astype("int64"),
                    "score": new["score"].astype("float64"),
                    "timestamp": new["timestamp"].astype("int64"),
                    "recency": np.zeros(len(new), dtype=np.int32),
                }
            )
            merged = pd.concat([current, new], ignore_index=True)
            current = merged.sort_values(["timestamp", "pos"], ascending=False, kind="mergesort").head(keep)
        current = current.reset_index(drop=True)
        state.update(
            (
                current["pos"].astype("int64").tolist(),
                current["mid"].astype("int64").tolist(),
                current["score"].astype("float64").tolist(),
                current["timestamp"].astype("int64").tolist(),
            )
        )
        yield pd.DataFrame(
            {
                "uid": uid,
                "kind": "recent",
                "pos": current["pos"].astype("int64"),
                "mid": current["mid"].astype("int64"),
                "score": current["score"].astype("float64"),
                "timestamp": current["timestamp"].astype("int64"),
                "recency": np.arange(1, len(current) + 1, dtype=np.int32),
            }
        )

    return update


class StreamRecsWriter:
    """The ``foreachBatch`` body: record new events, score touched users, append lists."""

    def __init__(
        self,
        spark: SparkSession,
        out_root: str,
        ratings: DataFrame,
        movie_recs: DataFrame,
        edges: DataFrame,
        use: int = 20,
        k: int = 20,
        threshold: float = 0.6,
        compact_every: int = COMPACT_EVERY,
    ):
        self.spark = spark
        self.compact_every = compact_every
        self.out_root = out_root.rstrip("/")
        self.ratings = ratings
        self.movie_recs = movie_recs
        self.edges = edges
        self.use, self.k, self.threshold = use, k, threshold

    @property
    def seen_path(self) -> str:
        return f"{self.out_root}/seen_events"

    @property
    def lists_path(self) -> str:
        return f"{self.out_root}/list_updates"

    @property
    def compact_path(self) -> str:
        return f"{self.out_root}/seen_compacted"

    def _logged(self, first: int, last: int) -> DataFrame:
        """Events of some batches; every batch wrote its folder, so only those are listed."""
        folders = [f"{self.seen_path}/batch={i}" for i in range(first, last + 1)]
        return self.spark.read.option("basePath", self.seen_path).parquet(*folders).select("uid", "mid")

    def _snapshot(self, upto: int) -> DataFrame:
        """The deduplicated seen events of batches up to ``upto``, written once
        (a replay may write another attempt with the same rows) from the
        snapshot before it and the batches since."""
        path = f"{self.compact_path}/upto={upto}"

        def stored() -> DataFrame:
            return self.spark.read.schema("uid long, mid long, attempt string").option("basePath", path).parquet(path)

        try:
            missing = stored().isEmpty()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing = True
        if missing:
            before = upto - self.compact_every
            rows = self._snapshot(before).unionByName(self._logged(before + 1, upto)) if before else self._logged(0, upto)
            rows.distinct().write.parquet(f"{path}/attempt={uuid.uuid4().hex}")
        snap = stored()
        first_attempt = snap.agg(F.min("attempt")).first()[0]
        return snap.filter(F.col("attempt") == first_attempt).select("uid", "mid")

    def _seen_events(self, batch_id: int) -> DataFrame:
        """Every logged (uid, mid) up to this batch: the compacted snapshot of
        the last whole ``compact_every`` batches plus the folders after it."""
        upto = (batch_id // self.compact_every) * self.compact_every
        if upto == 0:
            return self._logged(0, batch_id)
        snapshot = self._snapshot(upto)
        return snapshot if upto == batch_id else snapshot.unionByName(self._logged(upto + 1, batch_id))

    def _attempt(self, base: str, batch_id: int) -> str:
        return f"{base}/batch={batch_id}/attempt={uuid.uuid4().hex}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new = batch.filter(F.col("kind") == "new").select("uid", "mid")
            new.write.parquet(self._attempt(self.seen_path, batch_id))
            recent = batch.filter(F.col("kind") == "recent")
            if recent.isEmpty():
                return
            seen_events = self._seen_events(batch_id)
            ratings = self.ratings
            touched = recent.select("uid").distinct()
            if touched.count() <= MAX_PUSHED_USERS:
                ids = [row["uid"] for row in touched.collect()]
                ratings = ratings.filter(F.col("uid").isin(ids))
                seen_events = seen_events.filter(F.col("uid").isin(ids))
            triggers = recent.filter(F.col("recency") == 1).select("uid", "mid")
            cands = realtime.stream_candidates(triggers, [ratings, seen_events], self.movie_recs, self.k)
            used = recent.filter(F.col("recency") <= self.use)
            scored = realtime.score_candidates(cands, used, self.edges, self.threshold)
            fresh = realtime.fresh_lists(recent.select("uid"), scored)
            fresh.write.parquet(self._attempt(self.lists_path, batch_id))
        finally:
            batch.unpersist()


def snapshot_similar_movies(movie_recs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the similar-movie lists and their ``(mid, rid, sim)`` edges once at
    start and read them from there, so every batch scores against the same
    tables and none regroups them."""
    read = movie_recs.sparkSession.read
    unique_keys(movie_recs, "mid").write.parquet(f"{path}/lists")
    lists = read.parquet(f"{path}/lists")
    realtime.similarity_edges(lists).write.parquet(f"{path}/edges")
    return lists, read.parquet(f"{path}/edges")


def read_rating_events(
    spark: SparkSession,
    log_path: str,
    max_files_per_trigger: int | None = None,
    source_format: str = "parquet",
    file_glob: str | None = None,
    source_options: dict[str, str] | None = None,
) -> DataFrame:
    """Follow the log as typed rating events; malformed payloads are counted and dropped."""
    options = dict(source_options or {})
    if max_files_per_trigger is not None:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    log = read_app_log_stream(spark, log_path, source_format, options, file_glob)
    parsed = parse_payload_columns(extract_rating_payloads(log))
    parsed = parsed.observe(
        "rating_payloads",
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(F.col("reason").isNotNull()).alias("dropped"),
    )
    return parsed.filter(F.col("reason").isNull()).select("uid", *EVENT_FIELDS)


def start_stream_recs(
    spark: SparkSession,
    log_path: str,
    ratings: DataFrame,
    movie_recs: DataFrame,
    out_root: str,
    checkpoint: str,
    keep: int = 40,
    use: int = 20,
    k: int = 20,
    threshold: float = 0.6,
    available_now: bool = False,
    interval: str = "2 seconds",
    max_files_per_trigger: int | None = None,
    source_format: str = "parquet",
    file_glob: str | None = None,
    compact_every: int = COMPACT_EVERY,
    source_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start the real-time refresh over the log files in the ``log_path`` folder.

    ``out_root`` receives the similar-movie snapshot, the seen-event table and
    the per-batch list updates; ``checkpoint`` holds offsets and user state.
    ``source_options`` go to the source: with ``source_format="kafka"`` they name
    the servers and the topic (``kafka.bootstrap.servers``, ``subscribe``), and
    ``log_path`` is not used. :func:`current_stream_recs` reads the users' lists
    at any time while the stream runs.
    """
    events = read_rating_events(spark, log_path, max_files_per_trigger, source_format, file_glob, source_options)
    states = events.groupBy("uid").applyInPandasWithState(
        keep_newest_events(keep), OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    lists, edges = snapshot_similar_movies(movie_recs, f"{out_root.rstrip('/')}/similar_movies_snapshot/{uuid.uuid4().hex}")
    writer = StreamRecsWriter(spark, out_root, ratings, lists, edges, use, k, threshold, compact_every)
    query = states.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).outputMode("update")
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime=interval)
    return query.start()


class PayloadCounter(StreamingQueryListener):
    """Sums the observed (payloads, dropped) counts of every micro-batch.

    Progress reports reach listeners for the whole life of a query, unlike
    the query's bounded buffer of recent progress, so a long-running stream
    keeps an exact total.
    """

    def __init__(self):
        self.sums: dict[str, tuple[int, int]] = {}
        self.counted: dict[str, int] = {}
        self.last_batch: dict[str, int] = {}

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        progress = event.progress
        run = str(progress.runId)
        batch = int(progress.batchId)
        metrics = progress.observedMetrics.get("rating_payloads") if progress.observedMetrics else None
        if metrics is not None and batch > self.counted.get(run, -1):
            payloads, dropped = self.totals(run)
            self.sums[run] = (payloads + int(metrics["payloads"] or 0), dropped + int(metrics["dropped"] or 0))
            self.counted[run] = batch
        self.last_batch[run] = max(self.last_batch.get(run, -1), batch)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass

    def totals(self, run_id: str) -> tuple[int, int]:
        return self.sums.get(run_id, (0, 0))


def current_stream_recs(spark: SparkSession, starting: DataFrame, out_root: str) -> DataFrame:
    """Starting lists with each touched user's row replaced by their last update.

    Every finished micro-batch counts, so this also serves readers while the
    stream runs.
    """
    try:
        updates = spark.read.parquet(f"{out_root.rstrip('/')}/list_updates")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return starting.select("uid", "recs")  # no event has changed a list yet
    latest = updates.groupBy("uid").agg(F.max_by("recs", F.struct("batch", "attempt")).alias("recs"))
    return realtime.replace_user_recs(starting, latest)
