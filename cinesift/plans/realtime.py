"""Batch jobs over the application log: payloads, events and real-time lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.operators import realtime
from cinesift.plans import shared_sql
from cinesift.sources.app_log import extract_rating_payloads as extract_payloads
from cinesift.sources.app_log import parse_rating_events as parse_events
from cinesift.sources.app_log import rating_events_from_log
from cinesift.sources.store import TableStore
from cinesift.sources.tables import SourceTables


def extract_rating_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_payloads(SourceTables(spark, data_dir).app_log)


def parse_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating events; stores the dropped payloads with their reasons."""
    events, dropped = parse_events(extract_payloads(SourceTables(spark, data_dir).app_log))
    TableStore.from_session(spark).write(dropped, "dropped_rating_payloads")
    return events


def dropped_rating_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating payloads that fail to parse: (pos, payload, reason)."""
    _, dropped = parse_events(extract_payloads(SourceTables(spark, data_dir).app_log))
    return dropped


def recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.recent_ratings(rating_events_from_log(SourceTables(spark, data_dir).app_log))


def stream_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    events = rating_events_from_log(src.app_log)
    return realtime.stream_candidates(realtime.latest_events(events), [src.ratings, events], src.movie_recs)


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    _, _, scored, _ = realtime.refresh_user_recs(rating_events_from_log(src.app_log), src.ratings, src.movie_recs)
    return scored


def replace_user_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace touched users' stored real-time lists; store and return the new table."""
    src = SourceTables(spark, data_dir)
    _, _, _, fresh = realtime.refresh_user_recs(rating_events_from_log(src.app_log), src.ratings, src.movie_recs)
    return TableStore.from_session(spark).write(realtime.replace_user_recs(src.stream_recs, fresh), "stream_recs", cluster_by=["uid"])


# --- What these jobs compute, stated in SQL (DuckDB dialect) for tests. ---

RATING_PAYLOADS_SQL = f"WITH {shared_sql.EVENTS_CTE} SELECT pos, logged_at, payload FROM payloads"

RATING_EVENTS_SQL = f"WITH {shared_sql.EVENTS_CTE} SELECT pos, uid, mid, score, \"timestamp\" FROM events"

RECENT_EVENTS_SQL = f"""
WITH {shared_sql.EVENTS_CTE}
SELECT uid, pos, mid, score, "timestamp", recency, recency <= 20 AS used FROM recent
"""

UNSEEN_NEIGHBOURS_SQL = f"WITH {shared_sql.EVENTS_CTE} SELECT uid, rank, rid, sim FROM candidates"

REALTIME_SCORES_SQL = f"WITH {shared_sql.EVENTS_CTE} SELECT uid, mid, score FROM scored"

REPLACED_STREAM_LISTS_SQL = f"""
WITH {shared_sql.EVENTS_CTE},
touched AS (SELECT DISTINCT uid FROM events),
fresh AS (
    SELECT t.uid,
           coalesce(list({{'rid': s.mid, 'r': s.score}} ORDER BY s.score DESC, s.mid) FILTER (WHERE s.mid IS NOT NULL),
                    []::STRUCT(rid BIGINT, r DOUBLE)[]) AS recs
    FROM touched t LEFT JOIN scored s ON s.uid = t.uid GROUP BY t.uid
)
SELECT uid, recs FROM stream_recs WHERE uid NOT IN (SELECT uid FROM touched)
UNION ALL SELECT uid, recs FROM fresh
"""
