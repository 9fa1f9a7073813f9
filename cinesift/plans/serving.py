"""Jobs that answer the web API's requests in bulk, one Spark job per endpoint.

Every request of a kind in ``api_requests`` is answered together: the request
log is joined to the stored tables instead of looking keys up one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import catalog as catalog_ops
from cinesift.operators import requests as req_ops
from cinesift.operators import stats
from cinesift.operators.past_pages import answer_pages
from cinesift.operators.ranking import rank_stored_list, unique_keys
from cinesift.plans import shared_sql
from cinesift.sources.loader_files import MOVIE_TEXT_COLUMNS
from cinesift.sources.tables import SourceTables


def find_users(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    return req_ops.find_users(src.api_requests, src.user_accounts)


def find_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    return req_ops.find_ratings(src.requests("rate_movie"), src.user_accounts, src.ratings)


def find_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    return req_ops.find_tags(src.requests("tag", "mytag"), src.user_accounts, src.tags)


def rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    return req_ops.rated_movies(src.requests("myrate"), src.user_accounts, src.ratings, src.catalogue)


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return req_ops.normalize_ratings(SourceTables(spark, data_dir).requests("rate_movie"))


def stat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    return req_ops.stat_requests(src.requests("stat"), src.user_accounts, src.ratings)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    return req_ops.similar_movies(src.requests("same"), src.movie_recs)


def similar_movies_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 'same' request's similar movies as ranked movie records."""
    src = SourceTables(spark, data_dir)
    ranked = similar_movies(spark, data_dir).withColumnRenamed("rid", "mid")
    return catalog_ops.hydrate(ranked, src.catalogue, src.ratings).select("req_id", "rank", "mid", "r", "name", "genres", "avg_score")


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    return req_ops.exclude_seen(src.stream_recs, src.ratings)


def uid_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return req_ops.uid_collisions(SourceTables(spark, data_dir).user_accounts)


def movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 'info' request's catalogue record with its mean score (0.0 if unrated)."""
    src = SourceTables(spark, data_dir)
    reqs = src.requests("info").filter(F.col("mid").isNotNull()).select("req_id", "mid")
    records = catalog_ops.movie_records(src.catalogue, src.ratings, reqs, out="score")
    return reqs.join(records, "mid").select("req_id", "mid", *MOVIE_TEXT_COLUMNS, "score")


def hydrate_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's stored real-time list as ranked movie records."""
    src = SourceTables(spark, data_dir)
    ranked = rank_stored_list(unique_keys(src.stream_recs, "uid"), "uid")
    ranked = ranked.select("uid", F.col("rank").cast("int"), F.col("rid").alias("mid"), "r")
    out = catalog_ops.hydrate(ranked, src.catalogue, src.ratings)
    return out.select("uid", "rank", "mid", "r", "name", "genres", "avg_score")


def replay_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """My-ratings, statistics and tag requests, answered as the site stood when each was sent."""
    src = SourceTables(spark, data_dir)
    return answer_pages(src.api_requests, src.user_accounts, src.ratings, src.tags, src.catalogue)


def endpoint_lists(spark: SparkSession, data_dir: str, max_n: int = 100) -> DataFrame:
    """Answer 'hot', 'rate' and 'new' requests with hydrated, cut-to-length lists.

    Each list is computed once for all requests (at most ``max_n`` ranks) and
    joined to the requests by endpoint.
    """
    src = SourceTables(spark, data_dir)
    reqs = src.requests("hot", "rate", "new").select(
        "req_id", "endpoint", F.coalesce(F.col("num"), F.lit(100)).alias("n")
    )
    movies, ratings = src.catalogue, src.ratings
    lists = (
        stats.hot_movies(ratings, max_n).select(F.lit("hot").alias("endpoint"), "rank", "mid")
        .unionByName(stats.most_rated(ratings, max_n).select(F.lit("rate").alias("endpoint"), "rank", "mid"))
        .unionByName(stats.newest_movies(movies, ratings, max_n).select(F.lit("new").alias("endpoint"), "rank", "mid"))
    )
    picked = reqs.join(lists, "endpoint").filter(F.col("rank") <= F.col("n"))
    out = catalog_ops.hydrate(picked, movies, ratings, columns=("name",))
    return out.select("req_id", "rank", "mid", "name", "avg_score")


# --- What these jobs compute, stated in SQL (DuckDB dialect) for tests. ---

RESOLVED_USERS_SQL = f"""
WITH {shared_sql.NAMES_CTE}
SELECT r.req_id, r.username, n.uid, n.uid IS NOT NULL AS "exists"
FROM api_requests r LEFT JOIN names n USING (username) WHERE r.username IS NOT NULL
"""

STORED_RATING_LOOKUPS_SQL = f"""
WITH {shared_sql.NAMES_CTE}, {shared_sql.LATEST_RATINGS_CTE},
reqs AS (
    SELECT r.req_id, n.uid, r.mid FROM api_requests r JOIN names n USING (username)
    WHERE r.endpoint = 'rate_movie' AND n.uid IS NOT NULL AND r.mid IS NOT NULL
)
SELECT q.req_id, q.uid, q.mid, l.score IS NOT NULL AS "exists", l.score, l.ts AS "timestamp"
FROM reqs q LEFT JOIN latest l ON l.uid = q.uid AND l.mid = q.mid
"""

TAG_LOOKUPS_SQL = f"""
WITH {shared_sql.NAMES_CTE}
SELECT r.req_id, t.uid, t.mid, t.tag, t."timestamp"
FROM api_requests r JOIN tags t ON t.mid = r.mid
WHERE r.endpoint = 'tag'
UNION ALL
SELECT r.req_id, t.uid, t.mid, t.tag, t."timestamp"
FROM api_requests r JOIN names n USING (username) JOIN tags t ON t.uid = n.uid AND t.mid = r.mid
WHERE r.endpoint = 'mytag' AND n.uid IS NOT NULL
"""

RATED_MOVIES_SQL = f"""
WITH {shared_sql.NAMES_CTE}, {shared_sql.CATALOGUE_CTE}, {shared_sql.LATEST_RATINGS_CTE}
SELECT r.req_id, c.mid, c.name, c.genres, l.score AS my_score
FROM api_requests r JOIN names n USING (username) JOIN latest l ON l.uid = n.uid JOIN catalogue c ON c.mid = l.mid
WHERE r.endpoint = 'myrate' AND n.uid IS NOT NULL
"""

NORMALIZED_RATING_REQUESTS_SQL = """
SELECT req_id, username, mid, round(score / 2, 2) AS score, CAST(floor(epoch_us(sent_at) / 1000000) AS BIGINT) AS "timestamp"
FROM api_requests WHERE endpoint = 'rate_movie' AND score IS NOT NULL AND mid IS NOT NULL
"""

STAT_ANSWERS_SQL = f"""
WITH {shared_sql.NAMES_CTE},
hist AS (
    SELECT uid, [{", ".join(f"count(*) FILTER (WHERE round(score * 2) = {k})" for k in range(1, 11))}] AS counts
    FROM ratings GROUP BY uid
)
SELECT r.req_id, n.uid, coalesce(h.counts, [0, 0, 0, 0, 0, 0, 0, 0, 0, 0]::BIGINT[]) AS counts
FROM api_requests r JOIN names n USING (username) LEFT JOIN hist h ON h.uid = n.uid
WHERE r.endpoint = 'stat' AND n.uid IS NOT NULL
"""

SIMILAR_MOVIE_ANSWERS_SQL = """
WITH once AS (SELECT mid FROM movie_recs GROUP BY mid HAVING count(*) = 1),
entries AS (
    SELECT mid, e.rid, e.r FROM (SELECT mid, unnest(recs) AS e FROM movie_recs WHERE mid IN (SELECT mid FROM once))
),
ranked AS (
    SELECT r.req_id, coalesce(r.num, 6) AS n, e.rid, e.r,
           row_number() OVER (PARTITION BY r.req_id ORDER BY e.r DESC, e.rid) AS rank
    FROM api_requests r JOIN entries e ON e.mid = r.mid WHERE r.endpoint = 'same'
)
SELECT req_id, CAST(rank AS INTEGER) AS rank, rid, r FROM ranked WHERE rank <= n
"""

UNSEEN_STREAM_ENTRIES_SQL = """
WITH entries AS (SELECT uid, e.rid, e.r FROM (SELECT uid, unnest(recs) AS e FROM stream_recs))
SELECT uid, rid, r FROM entries x
WHERE NOT EXISTS (SELECT 1 FROM ratings t WHERE t.uid = x.uid AND t.mid = x.rid)
"""

UID_COLLISIONS_SQL = """
SELECT uid, list_sort(list(DISTINCT username)) AS usernames, CAST(count(DISTINCT username) AS INTEGER) AS n
FROM user_accounts GROUP BY uid HAVING count(DISTINCT username) >= 2
"""

MOVIE_DETAIL_ANSWERS_SQL = f"""
WITH {shared_sql.CATALOGUE_CTE}, {shared_sql.AVERAGES_CTE}
SELECT r.req_id, c.mid, c.name, c.descri, c.timelong, c.issue, c.shoot, c.language, c.genres, c.actors, c.directors,
       coalesce(a.avg_score, 0.0) AS score
FROM api_requests r JOIN catalogue c ON c.mid = r.mid LEFT JOIN averages a ON a.mid = c.mid
WHERE r.endpoint = 'info'
"""

HYDRATED_STREAM_LISTS_SQL = f"""
WITH {shared_sql.CATALOGUE_CTE}, {shared_sql.AVERAGES_CTE},
once AS (SELECT uid FROM stream_recs GROUP BY uid HAVING count(*) = 1),
entries AS (SELECT uid, e.rid, e.r FROM (SELECT uid, unnest(recs) AS e FROM stream_recs WHERE uid IN (SELECT uid FROM once))),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY r DESC, rid) AS rank FROM entries)
SELECT x.uid, CAST(x.rank AS INTEGER) AS rank, x.rid AS mid, x.r, c.name, c.genres, coalesce(a.avg_score, 0.0) AS avg_score
FROM ranked x JOIN catalogue c ON c.mid = x.rid LEFT JOIN averages a ON a.mid = x.rid
"""

SIMILAR_MOVIE_PAGES_SQL = f"""
WITH {shared_sql.CATALOGUE_CTE}, {shared_sql.AVERAGES_CTE}, answers AS ({SIMILAR_MOVIE_ANSWERS_SQL})
SELECT x.req_id, x.rank, x.rid AS mid, x.r, c.name, c.genres, coalesce(a.avg_score, 0.0) AS avg_score
FROM answers x JOIN catalogue c ON c.mid = x.rid LEFT JOIN averages a ON a.mid = x.rid
"""

ENDPOINT_LIST_ANSWERS_SQL = f"""
WITH {shared_sql.CATALOGUE_CTE}, {shared_sql.AVERAGES_CTE}, {shared_sql.MONTHLY_CTE},
hot AS (SELECT 'hot' AS endpoint, row_number() OVER (ORDER BY yearmonth DESC, count DESC, mid) AS rank, mid FROM monthly),
counts AS (SELECT mid, count(*) AS count FROM ratings GROUP BY mid),
rated AS (SELECT 'rate' AS endpoint, row_number() OVER (ORDER BY count DESC, mid) AS rank, mid FROM counts),
dated AS (SELECT mid, {shared_sql.RELEASE_DATE_SQL} AS release_date FROM catalogue),
newest AS (SELECT 'new' AS endpoint, row_number() OVER (ORDER BY release_date DESC NULLS LAST, mid) AS rank, mid FROM dated),
lists AS (SELECT * FROM hot UNION ALL SELECT * FROM rated UNION ALL SELECT * FROM newest)
SELECT r.req_id, CAST(l.rank AS INTEGER) AS rank, l.mid, c.name, coalesce(a.avg_score, 0.0) AS avg_score
FROM api_requests r JOIN lists l ON l.endpoint = r.endpoint AND l.rank <= least(coalesce(r.num, 100), 100)
JOIN catalogue c ON c.mid = l.mid LEFT JOIN averages a ON a.mid = l.mid
WHERE r.endpoint IN ('hot', 'rate', 'new')
"""
