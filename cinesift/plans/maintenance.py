"""Table maintenance jobs: apply the web API's writes to the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import maintenance as ops
from cinesift.operators.catalog import movies_with_tags
from cinesift.operators.realtime import recent_ratings, refresh_user_recs, replace_user_recs
from cinesift.operators.replay import replay_writes
from cinesift.operators.search import build_search_index, search
from cinesift.plans import shared_sql
from cinesift.plans.loading import MOVIES_WITH_TAGS_SQL
from cinesift.plans.realtime import REPLACED_STREAM_LISTS_SQL
from cinesift.plans.search import HITS_CTE, INDEX_CTE
from cinesift.sources.app_log import rating_events_from_log
from cinesift.sources.store import TableStore
from cinesift.sources.tables import SourceTables

#: The fields searched once users' tags count.
TAGGED_FIELDS = ("name", "descri", "tags")


def _store_ratings(src: SourceTables, store: TableStore, applied: DataFrame, log: DataFrame) -> DataFrame:
    """Store the merged ratings, one log line per applied request, and the users'
    newest events in ``log``, which holds those lines; return the ratings.

    A request has one line however often the job runs."""
    merged = ops.upsert_ratings(src.ratings, ops.rating_changes(src.requests("rate_movie"), src.user_accounts))
    lines = ops.rating_log_lines(applied)
    if store.exists("rating_log_appended"):
        stored = store.read("rating_log_appended")
        lines = stored.unionByName(lines.join(stored.select("req_id"), "req_id", "left_anti"))
    written = store.write_all(
        {
            "ratings": (merged, ["uid", "mid"]),
            "rating_log_appended": (lines, None),
            "recent_rating_lists": (recent_ratings(rating_events_from_log(log)), ["uid", "pos"]),
        }
    )
    return written["ratings"]


def _lengthened_log(src: SourceTables, applied: DataFrame) -> DataFrame:
    return ops.append_to_log(src.app_log, src.requests("rate_movie"), applied)


def apply_rating_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rate requests into the rating store; log each applied rating and
    update the users' recent-event lists. Returns the new rating table."""
    src = SourceTables(spark, data_dir)
    applied = ops.applied_rating_requests(src.requests("rate_movie"), src.user_accounts)
    return _store_ratings(src, TableStore.from_session(spark), applied, _lengthened_log(src, applied))


def _store_new_tags(src: SourceTables, store: TableStore) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store the tags with the users' new ones, the search documents with them, and
    the index of those documents; return all three.

    All follow from the source tables and the requests, so running this again adds
    no tag twice."""
    new = ops.new_tag_rows(src.requests("newtag"), src.user_accounts).checkpoint()
    docs = movies_with_tags(src.catalogue, src.tags)
    touched = ops.extend_documents(docs, new).checkpoint()
    docs = docs.join(touched, "mid", "left_anti").unionByName(touched.select(docs.columns))
    written = store.write_all(
        {
            "tags": (src.tags.unionByName(new.select("uid", "mid", "tag", "timestamp")), ["mid", "uid"]),
            "search_documents": (docs, ["mid"]),
        }
    )
    postings = store.write(build_search_index(written["search_documents"]), "search_postings", cluster_by=["field", "term", "mid"])
    return written["tags"], written["search_documents"], postings


def apply_tag_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new tags to the tag store and to the indexed search documents.
    Returns the new tag table."""
    return _store_new_tags(SourceTables(spark, data_dir), TableStore.from_session(spark))[0]


def refresh_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the users' new tags to the movies' search documents and to the index."""
    return _store_new_tags(SourceTables(spark, data_dir), TableStore.from_session(spark))[1]


def tag_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the users' new tags and answer the search requests from the index that
    holds them, with tags searched beside name and description."""
    src = SourceTables(spark, data_dir)
    _, _, postings = _store_new_tags(src, TableStore.from_session(spark))
    return search(src.requests("search"), postings, TAGGED_FIELDS)


def compact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the ratings with one row per user and movie."""
    compact = ops.compact_ratings(SourceTables(spark, data_dir).ratings)
    return TableStore.from_session(spark).write(compact, "ratings", cluster_by=["uid", "mid"])


def rate_to_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry rate requests through to the real-time lists.

    Stores what :func:`apply_rating_requests` does, the lengthened log, and the
    lists that follow from both; returns the lists.
    """
    src = SourceTables(spark, data_dir)
    store = TableStore.from_session(spark)
    applied = ops.applied_rating_requests(src.requests("rate_movie"), src.user_accounts).checkpoint()
    log = store.write(_lengthened_log(src, applied), "app_log", cluster_by=["pos"])
    ratings = _store_ratings(src, store, applied, log)
    events = rating_events_from_log(log)
    _, _, _, fresh = refresh_user_recs(events, ratings, src.movie_recs)
    return store.write(replace_user_recs(src.stream_recs, fresh), "stream_recs", cluster_by=["uid"])


def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add first-seen usernames; store the user table and the new uid collisions."""
    src = SourceTables(spark, data_dir)
    store = TableStore.from_session(spark)
    users, clashes = ops.register_users(src.requests("register"), src.user_accounts)
    result = store.write(users, "user_accounts", cluster_by=["uid", "username"])
    store.write(clashes, "new_uid_collisions")
    return result


def add_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    users = ops.add_preferences(src.requests("pref"), src.user_accounts)
    return TableStore.from_session(spark).write(users, "user_accounts", cluster_by=["uid", "username"])


def apply_remove_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply removals without cascading; store the reduced tables, return counts."""
    src = SourceTables(spark, data_dir)
    store = TableStore.from_session(spark)
    tables = {"ratings": src.ratings, "tags": src.tags, "movies": src.catalogue, "user_accounts": src.user_accounts}
    counts, keys = ops.removal_counts(src.api_requests, src.user_accounts, src.ratings, src.tags, src.catalogue)
    counts = store.write(counts, "removal_counts")
    reduced = ops.apply_removals(tables, keys)
    store.write_all(
        {
            "ratings": (reduced["ratings"], ["uid", "mid"]),
            "tags": (reduced["tags"], ["mid", "uid"]),
            "movies": (reduced["movies"], ["mid"]),
            "user_accounts": (reduced["user_accounts"], ["uid", "username"]),
        }
    )
    return counts


def replay_write_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all write requests in order, each to what the earlier ones left.

    Stores the final rating, tag, user and movie tables; returns the ratings."""
    src = SourceTables(spark, data_dir)
    final = replay_writes(src.api_requests, src.user_accounts, src.ratings, src.tags, src.catalogue)
    clusters = {"ratings": ["uid", "mid"], "tags": ["mid", "uid"], "user_accounts": ["uid", "username"], "movies": ["mid"]}
    return TableStore.from_session(spark).write_all({name: (table, clusters[name]) for name, table in final.items()})["ratings"]


# --- What these jobs compute, stated in SQL (DuckDB dialect) for tests. ---

_RATE_REQUESTS_CTE = f"""
{shared_sql.NAMES_CTE},
rate_reqs AS (
    SELECT r.req_id, r.sent_at, n.uid, r.mid, round(r.score / 2, 2) AS score,
           CAST(floor(epoch_us(r.sent_at) / 1000000) AS BIGINT) AS ts
    FROM api_requests r JOIN names n USING (username)
    WHERE r.endpoint = 'rate_movie' AND n.uid IS NOT NULL AND r.mid IS NOT NULL AND r.score IS NOT NULL
),
changes AS (
    SELECT l.uid, l.mid, l.score, f.ts FROM
        (SELECT uid, mid, score, row_number() OVER (PARTITION BY uid, mid ORDER BY sent_at DESC, req_id DESC) AS k
         FROM rate_reqs) l
        JOIN (SELECT uid, mid, ts, row_number() OVER (PARTITION BY uid, mid ORDER BY sent_at, req_id) AS k
              FROM rate_reqs) f USING (uid, mid)
    WHERE l.k = 1 AND f.k = 1
)"""

MERGED_RATINGS_SQL = f"""
WITH {_RATE_REQUESTS_CTE}
SELECT r.uid, r.mid, coalesce(c.score, r.score) AS score, r."timestamp"
FROM ratings r LEFT JOIN changes c USING (uid, mid)
UNION ALL
SELECT c.uid, c.mid, c.score, c.ts FROM changes c
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.uid = c.uid AND r.mid = c.mid)
"""

COMPACT_RATINGS_SQL = f"""
WITH {shared_sql.LATEST_RATINGS_CTE},
firsts AS (SELECT uid, mid, min(ts) AS ts FROM ratings_s GROUP BY uid, mid)
SELECT l.uid, l.mid, l.score, f.ts AS "timestamp" FROM latest l JOIN firsts f USING (uid, mid)
"""

# The inner statement reads the lengthened log and the merged ratings under the tables' names.
RATED_STREAM_LISTS_SQL = f"""
WITH {_RATE_REQUESTS_CTE},
merged AS ({MERGED_RATINGS_SQL}),
lengthened AS (
    SELECT pos, logged_at, line FROM app_log
    UNION ALL
    SELECT (SELECT max(pos) FROM app_log) + row_number() OVER (ORDER BY sent_at, req_id), sent_at,
           concat('MOVIE_RATING_PREFIX:', uid, '|', mid, '|', score, '|', ts) FROM rate_reqs
)
SELECT uid, recs FROM (
    WITH ratings AS (SELECT * FROM merged), app_log AS (SELECT * FROM lengthened)
    SELECT uid, recs FROM ({REPLACED_STREAM_LISTS_SQL})
)
"""

EXTENDED_DOCUMENTS_SQL = f"""
WITH {shared_sql.NAMES_CTE},
docs AS ({MOVIES_WITH_TAGS_SQL}),
added AS (
    SELECT r.mid, string_agg(r.tagname, '|' ORDER BY r.sent_at, r.req_id) AS added
    FROM api_requests r JOIN names n USING (username)
    WHERE r.endpoint = 'newtag' AND n.uid IS NOT NULL AND r.mid IS NOT NULL AND r.tagname IS NOT NULL GROUP BY r.mid
)
SELECT d.* REPLACE (CASE WHEN a.mid IS NULL THEN d.tags ELSE concat_ws('|', d.tags, a.added) END AS tags)
FROM docs d LEFT JOIN added a ON a.mid = d.mid
"""

TAGGED_SEARCH_SQL = f"""
WITH docs AS ({EXTENDED_DOCUMENTS_SQL}),{INDEX_CTE},
searched(field) AS (VALUES ('name'), ('descri'), ('tags')),{HITS_CTE}
SELECT req_id, rank, mid, score FROM hits
"""

APPENDED_TAGS_SQL = f"""
WITH {shared_sql.NAMES_CTE}
SELECT uid, mid, tag, "timestamp" FROM tags
UNION ALL
SELECT n.uid, r.mid, r.tagname, CAST(floor(epoch_us(r.sent_at) / 1000000) AS BIGINT)
FROM api_requests r JOIN names n USING (username)
WHERE r.endpoint = 'newtag' AND n.uid IS NOT NULL AND r.mid IS NOT NULL AND r.tagname IS NOT NULL
"""

EXTENDED_PREFERENCES_SQL = """
WITH reqs AS (
    SELECT username, sent_at, req_id, list_filter(string_split(genres, ','), lambda g: g <> '') AS items
    FROM api_requests WHERE endpoint = 'pref' AND username IS NOT NULL AND genres IS NOT NULL
),
per_name AS (SELECT username, flatten(list(items ORDER BY sent_at, req_id)) AS added FROM reqs GROUP BY username)
SELECT u.uid, u.username,
       CASE WHEN p.username IS NOT NULL THEN false ELSE u.first END AS first,
       u."timestamp",
       CASE WHEN p.username IS NOT NULL THEN list_concat(coalesce(u.pref_genres, []::VARCHAR[]), p.added)
            ELSE u.pref_genres END AS pref_genres
FROM user_accounts u LEFT JOIN per_name p USING (username)
"""

REMOVAL_COUNTS_SQL = f"""
WITH {shared_sql.NAMES_CTE}, {shared_sql.CATALOGUE_CTE},
reqs AS (
    SELECT r.req_id, r.sent_at, r.endpoint, r.username, r.mid, r.tagname, n.uid
    FROM api_requests r LEFT JOIN names n USING (username)
    WHERE r.endpoint IN ('remove_rating', 'remove_tag', 'remove_movie', 'remove_user')
),
rr AS (
    SELECT q.req_id, q.endpoint,
           CASE WHEN row_number() OVER (PARTITION BY q.uid, q.mid ORDER BY q.sent_at, q.req_id) = 1
                THEN (SELECT count(*) FROM ratings t WHERE t.uid = q.uid AND t.mid = q.mid) ELSE 0 END AS removed
    FROM reqs q WHERE q.endpoint = 'remove_rating' AND q.uid IS NOT NULL AND q.mid IS NOT NULL
),
tr AS (
    SELECT q.req_id, q.endpoint,
           CASE WHEN row_number() OVER (PARTITION BY q.uid, q.mid, q.tagname ORDER BY q.sent_at, q.req_id) = 1
                THEN (SELECT count(*) FROM tags t WHERE t.uid = q.uid AND t.mid = q.mid AND t.tag = q.tagname) ELSE 0 END
    FROM reqs q WHERE q.endpoint = 'remove_tag' AND q.uid IS NOT NULL AND q.mid IS NOT NULL AND q.tagname IS NOT NULL
),
mr AS (
    SELECT q.req_id, q.endpoint,
           CASE WHEN row_number() OVER (PARTITION BY q.mid ORDER BY q.sent_at, q.req_id) = 1
                THEN (SELECT count(*) FROM catalogue c WHERE c.mid = q.mid) ELSE 0 END
    FROM reqs q WHERE q.endpoint = 'remove_movie' AND q.mid IS NOT NULL
),
ur AS (
    SELECT q.req_id, q.endpoint,
           CASE WHEN row_number() OVER (PARTITION BY q.username ORDER BY q.sent_at, q.req_id) = 1
                THEN (SELECT count(*) FROM user_accounts u WHERE u.username = q.username) ELSE 0 END
    FROM reqs q WHERE q.endpoint = 'remove_user' AND q.uid IS NOT NULL
),
handled AS (SELECT * FROM rr UNION ALL SELECT * FROM tr UNION ALL SELECT * FROM mr UNION ALL SELECT * FROM ur)
SELECT req_id, endpoint, CAST(removed AS BIGINT) AS removed FROM handled
UNION ALL
SELECT req_id, endpoint, CAST(0 AS BIGINT) FROM reqs WHERE req_id NOT IN (SELECT req_id FROM handled)
"""

# The Java string hash of a username: h = 31 * h + unit over its UTF-16 units
# (characters above U+FFFF count as a surrogate pair), modulo 2^32, signed.
_UTF16_UNITS_SQL = """
flatten(list_transform(range(1, length(username) + 1), lambda i:
    CASE WHEN unicode(substring(username, i, 1)) > 65535
         THEN [55296 + ((unicode(substring(username, i, 1)) - 65536) >> 10),
               56320 + ((unicode(substring(username, i, 1)) - 65536) & 1023)]
         ELSE [unicode(substring(username, i, 1))] END))"""

REGISTERED_USERS_SQL = f"""
WITH reqs AS (
    SELECT username, sent_at, req_id FROM api_requests
    WHERE endpoint = 'register' AND username IS NOT NULL
      AND username NOT IN (SELECT username FROM user_accounts)
),
firsts AS (
    SELECT username, sent_at FROM (
        SELECT *, row_number() OVER (PARTITION BY username ORDER BY sent_at, req_id) AS k FROM reqs
    ) WHERE k = 1
),
hashed AS (
    SELECT username, sent_at,
           list_reduce(list_prepend(CAST(0 AS BIGINT), {_UTF16_UNITS_SQL}),
                       lambda h, u: (h * 31 + u) % 4294967296) AS h
    FROM firsts
)
SELECT uid, username, first, "timestamp", pref_genres FROM user_accounts
UNION ALL
SELECT CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END, username, true,
       CAST(floor(epoch_us(sent_at) / 1000) AS BIGINT), []::VARCHAR[]
FROM hashed
"""
