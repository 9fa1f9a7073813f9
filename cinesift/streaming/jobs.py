"""Streaming jobs of ``(spark, data_dir)`` that drain the log table once.

In production the same ``start_*`` functions run continuously with a
processing-time trigger against a growing log folder or topic and a stable
checkpoint; these jobs use an available-now trigger so one call consumes
everything present and returns the resulting table.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinesift.plans import shared_sql
from cinesift.plans.popularity import POPULARITY_STATISTICS_SQL, store_popularity
from cinesift.sources.store import TableStore
from cinesift.sources.tables import SourceTables
from cinesift.streaming.live_popularity import live_months, start_live_popularity
from cinesift.streaming.log_filter import run_log_filter
from cinesift.streaming.publisher import published_lists, start_publishing
from cinesift.streaming.recommender import PayloadCounter, current_stream_recs, start_stream_recs


def log_path(data_dir: str) -> str:
    """The log table as a glob, which a stream follows whether it is a file or a folder."""
    return f"{data_dir}/{{app_log}}.parquet"


def rating_log_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log through the payload filter into a fresh output folder."""
    root = TableStore.from_session(spark).scratch("rating_log_filter")
    return run_log_filter(spark, log_path(data_dir), f"{root}/payloads", f"{root}/checkpoint")


def final_counts(spark: SparkSession, query: StreamingQuery, counter: PayloadCounter, patience: float = 60.0) -> tuple[int, int]:
    """Wait for the query's end and return its (payloads, dropped) counts.

    Progress reaches listeners later, in order, so the report of the last batch is
    awaited too. Spark may drop reports under load; after ``patience`` seconds the
    counts known by then are returned.
    """
    query.awaitTermination()
    last, run_id = query.lastProgress, str(query.runId)
    deadline = time.monotonic() + patience
    while last is not None and counter.last_batch.get(run_id, -1) < int(last.batchId) and time.monotonic() < deadline:
        time.sleep(0.2)
    spark.streams.removeListener(counter)
    return counter.totals(run_id)


def run_stream_recs(
    spark: SparkSession,
    log_path: str,
    ratings: DataFrame,
    movie_recs: DataFrame,
    starting: DataFrame,
    work_root: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    compact_every: int | None = None,
    stop_after: int | None = None,
) -> tuple[DataFrame, tuple[int, int]]:
    """Drain the log files in the ``log_path`` folder through the streaming refresh.

    ``work_root`` holds the checkpoint and outputs; calling again with the
    same folder resumes from the checkpoint. With ``stop_after`` the stream is
    stopped once that micro-batch number has been reached, whatever is left of
    the log and of a batch that has begun. Returns the list table at the end and
    the (payloads, dropped) counts of this run.
    """
    counter = PayloadCounter()
    spark.streams.addListener(counter)
    query = start_stream_recs(
        spark,
        log_path,
        ratings,
        movie_recs,
        f"{work_root}/out",
        f"{work_root}/checkpoint",
        available_now=True,
        max_files_per_trigger=max_files_per_trigger,
        file_glob=file_glob,
        **({} if compact_every is None else {"compact_every": compact_every}),
    )
    if stop_after is not None:
        while query.isActive and (query.lastProgress is None or int(query.lastProgress.batchId) < stop_after):
            time.sleep(0.1)
        query.stop()
    counts = final_counts(spark, query, counter)
    return current_stream_recs(spark, starting, f"{work_root}/out"), counts


def streaming_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stream_recs from the whole log; store the table and the drop counts."""
    src = SourceTables(spark, data_dir)
    store = TableStore.from_session(spark)
    final, (payloads, dropped) = run_stream_recs(
        spark,
        log_path(data_dir),
        src.ratings,
        src.movie_recs,
        src.stream_recs,
        store.scratch("streaming_recs"),
    )
    store.write(spark.createDataFrame([(payloads, dropped)], "payloads bigint, dropped bigint"), "stream_payload_counts")
    return store.write(final, "stream_recs", cluster_by=["uid"])


def publish_lists(
    spark: SparkSession, log_path: str, ratings: DataFrame, movie_recs: DataFrame, work_root: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, tuple[int, int]]:
    """Drain the log through the list publisher; calling again resumes from ``work_root``.

    Returns one list per rating event and this run's (payloads, dropped) counts.
    """
    counter = PayloadCounter()
    spark.streams.addListener(counter)
    query = start_publishing(
        spark, log_path, ratings, movie_recs, f"{work_root}/out", f"{work_root}/checkpoint", available_now=True, max_files_per_trigger=max_files_per_trigger
    )
    counts = final_counts(spark, query, counter)
    return published_lists(spark, f"{work_root}/out"), counts


def published_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real-time list that each rating event of the log led to; stores all of them."""
    src = SourceTables(spark, data_dir)
    store = TableStore.from_session(spark)
    lists, (payloads, dropped) = publish_lists(spark, log_path(data_dir), src.ratings, src.movie_recs, store.scratch("published_recs"))
    store.write(spark.createDataFrame([(payloads, dropped)], "payloads bigint, dropped bigint"), "published_payload_counts")
    return store.write(lists, "published_recs", cluster_by=["pos"])


def count_live(
    spark: SparkSession, log_path: str, ratings: DataFrame, work_root: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, tuple[int, int]]:
    """Drain the log into the movies' monthly counts; calling again resumes from ``work_root``.

    Returns :func:`live_months` and this run's (payloads, dropped) counts.
    """
    counter = PayloadCounter()
    spark.streams.addListener(counter)
    query = start_live_popularity(
        spark, log_path, ratings, f"{work_root}/out", f"{work_root}/checkpoint", available_now=True, max_files_per_trigger=max_files_per_trigger
    )
    counts = final_counts(spark, query, counter)
    return live_months(spark, f"{work_root}/out"), counts


def live_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The popularity tables with all rating events of the log counted in; stores them."""
    src = SourceTables(spark, data_dir)
    store = TableStore.from_session(spark)
    months, (payloads, dropped) = count_live(spark, log_path(data_dir), src.ratings, store.scratch("live_popularity"))
    store.write(spark.createDataFrame([(payloads, dropped)], "payloads bigint, dropped bigint"), "popularity_payload_counts")
    movies = months.groupBy("mid").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
    averages = movies.select("mid", (F.col("total") / F.col("count")).alias("avg_score"))
    monthly = months.where("yearmonth is not null").select("mid", "yearmonth", "count")
    return store_popularity(src.catalogue, movies.select("mid", "count"), monthly, averages, store)


#: Popularity of the store in which each logged pair has its newest score (DuckDB).
#: The inner statement reads the changed store under the rating table's name.
LIVE_POPULARITY_SQL = f"""
WITH {shared_sql.EVENTS_CTE},
logged AS (
    SELECT uid, mid, arg_max(score, ("timestamp", pos)) AS score, min("timestamp") AS "timestamp" FROM events GROUP BY uid, mid
),
changed AS (
    SELECT r.uid, r.mid, coalesce(l.score, r.score) AS score, r."timestamp" FROM ratings r LEFT JOIN logged l USING (uid, mid)
    UNION ALL
    SELECT uid, mid, score, "timestamp" FROM logged l
    WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.uid = l.uid AND r.mid = l.mid)
)
SELECT * FROM (WITH ratings AS (SELECT * FROM changed) SELECT * FROM ({POPULARITY_STATISTICS_SQL}))
"""

#: The list after each event, from all events of its user up to that position (DuckDB).
PUBLISHED_LISTS_SQL = f"""
WITH {shared_sql.EVENTS_CTE},
as_of AS (
    SELECT p.pos AS at, p.uid, e.mid, e.score,
           row_number() OVER (PARTITION BY p.pos ORDER BY e."timestamp" DESC, e.pos DESC) AS recency
    FROM events p JOIN events e ON e.uid = p.uid AND e.pos <= p.pos
),
seen_from AS (
    SELECT uid, mid, min(pos) AS first
    FROM (SELECT uid, mid, -1 AS pos FROM ratings UNION ALL SELECT uid, mid, pos FROM events) GROUP BY uid, mid
),
unseen AS (
    SELECT * FROM (
        SELECT a.at, a.uid, x.rid, row_number() OVER (PARTITION BY a.at ORDER BY x.sim DESC, x.rid) AS rank
        FROM as_of a JOIN edges x ON x.mid = a.mid AND a.recency = 1
        LEFT JOIN seen_from s ON s.uid = a.uid AND s.mid = x.rid
        WHERE s.first IS NULL OR s.first > a.at
    ) WHERE rank <= 20
),
rated AS (
    SELECT c.at, c.rid,
           round(avg(x.sim * a.score) + log2(greatest(1, count(*) FILTER (WHERE a.score > 3)))
               - log2(greatest(1, count(*) FILTER (WHERE a.score <= 3))), 9) AS r
    FROM unseen c JOIN as_of a ON a.at = c.at AND a.recency <= 20
    JOIN edges x ON x.mid = c.rid AND x.rid = a.mid
    WHERE x.sim > 0.6
    GROUP BY c.at, c.rid
)
SELECT e.pos, e.uid,
       coalesce(list({{'rid': r.rid, 'r': r.r}} ORDER BY r.r DESC, r.rid) FILTER (WHERE r.rid IS NOT NULL),
                []::STRUCT(rid BIGINT, r DOUBLE)[]) AS recs
FROM events e LEFT JOIN rated r ON r.at = e.pos GROUP BY e.pos, e.uid
"""
