"""Set-oriented answers to the web API's per-user lookups.

Each endpoint call becomes a join between the request log and the stored
tables, so every request of a kind is answered in one Spark job. Large tables
are first semi-joined to the keys the requests touch, so aggregates only run
over the rows that matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.functions.columns import epoch_seconds, stored_time_seconds
from cinesift.operators.ranking import broadcast_if_small, largest_request_limit, top_k_per_group, unique_keys, unpack_recs
from cinesift.operators.stats import rating_histogram


def resolve_usernames(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Map each request's username to a uid by exact match.

    A name held by rows with different uids is ambiguous and resolves to null.
    Adds columns ``uid`` and ``exists``; requests without a username are kept
    with a null uid.
    """
    names = accounts.groupBy("username").agg(
        F.when(F.count_distinct("uid") == 1, F.min("uid")).alias("_uid")
    )
    joined = requests.join(names, "username", "left")
    return joined.withColumn("uid", F.col("_uid")).drop("_uid").withColumn("exists", F.col("uid").isNotNull())


def find_users(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every request with a username, resolved. Columns: req_id, username, uid, exists."""
    named = requests.filter(F.col("username").isNotNull()).select("req_id", "username")
    return resolve_usernames(named, accounts).select("req_id", "username", "uid", "exists")


def resolved_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests whose username resolves to one uid."""
    return resolve_usernames(requests, accounts).filter(F.col("uid").isNotNull()).drop("exists")


def latest_user_ratings(ratings: DataFrame) -> DataFrame:
    """Per (uid, mid): the latest row by time in seconds, ties by higher score.

    Columns: uid, mid, score, timestamp (seconds).
    """
    secs = stored_time_seconds("timestamp")
    latest = ratings.groupBy("uid", "mid").agg(F.max(F.struct(secs.alias("t"), F.col("score").alias("s"))).alias("m"))
    return latest.select("uid", "mid", F.col("m.s").alias("score"), F.col("m.t").alias("timestamp"))


def find_ratings(requests: DataFrame, accounts: DataFrame, ratings: DataFrame) -> DataFrame:
    """Stored rating of each rate-a-movie request's (user, movie).

    Columns: req_id, uid, mid, exists, score, timestamp.
    """
    reqs = resolved_requests(requests.filter(F.col("mid").isNotNull()), accounts).select("req_id", "uid", "mid")
    pairs = broadcast_if_small(reqs.select("uid", "mid").distinct())
    stored = latest_user_ratings(ratings.join(pairs, ["uid", "mid"], "left_semi"))
    out = reqs.join(stored, ["uid", "mid"], "left")
    return out.select("req_id", "uid", "mid", F.col("score").isNotNull().alias("exists"), "score", "timestamp")


def find_tags(requests: DataFrame, accounts: DataFrame, tags: DataFrame) -> DataFrame:
    """Tag rows of each 'tag' request's movie, or of each 'mytag' request's (user, movie).

    Columns: req_id, uid, mid, tag, timestamp.
    """
    by_movie = requests.filter((F.col("endpoint") == "tag") & F.col("mid").isNotNull()).select("req_id", "mid")
    by_user = resolved_requests(
        requests.filter((F.col("endpoint") == "mytag") & F.col("mid").isNotNull()), accounts
    ).select("req_id", "uid", "mid")
    movie_rows = by_movie.join(tags.select("uid", "mid", "tag", "timestamp"), "mid", "inner")
    user_rows = by_user.join(tags.select("uid", "mid", "tag", "timestamp"), ["uid", "mid"], "inner")
    cols = ["req_id", "uid", "mid", "tag", "timestamp"]
    return movie_rows.select(*cols).unionByName(user_rows.select(*cols))


def rated_movies(requests: DataFrame, accounts: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalogue movies each 'myrate' request's user rated, with their own latest score.

    Columns: req_id, mid, name, genres, my_score.
    """
    reqs = resolved_requests(requests, accounts).select("req_id", "uid")
    users = reqs.select("uid").distinct()
    mine = latest_user_ratings(ratings.join(users, "uid", "left_semi").join(movies.select("mid"), "mid", "left_semi"))
    out = reqs.join(mine, "uid").join(movies.select("mid", "name", "genres"), "mid")
    return out.select("req_id", "mid", "name", "genres", F.col("score").alias("my_score"))


def stars_to_score(stars: str) -> Column:
    """One to ten stars as a score: halved, to two decimals."""
    return F.round(F.col(stars) / 2, 2)


def normalize_ratings(requests: DataFrame) -> DataFrame:
    """Rate-a-movie requests as rating rows: stars / 2 (2 decimals, half up), seconds.

    Columns: req_id, username, mid, score, timestamp.
    """
    valid = requests.filter(F.col("score").isNotNull() & F.col("mid").isNotNull())
    return valid.select(
        "req_id",
        "username",
        "mid",
        stars_to_score("score").alias("score"),
        epoch_seconds("sent_at").alias("timestamp"),
    )


def stat_requests(requests: DataFrame, accounts: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ten half-star counts for each resolved 'stat' request's user (zeros if none).

    Columns: req_id, uid, counts.
    """
    reqs = resolved_requests(requests, accounts).select("req_id", "uid")
    hist = rating_histogram(ratings.join(reqs.select("uid").distinct(), "uid", "left_semi"))
    zeros = F.array(*[F.lit(0).cast("bigint") for _ in range(10)])
    out = reqs.join(hist, "uid", "left")
    return out.select("req_id", "uid", F.coalesce(F.col("counts"), zeros).alias("counts"))


def similar_movies(requests: DataFrame, movie_recs: DataFrame, default_n: int = 6, max_n: int | None = None) -> DataFrame:
    """Top ``n`` entries of each 'same' request's stored similar-movie list.

    Columns: req_id, rank, rid, r.
    """
    reqs = requests.select("req_id", "mid", F.coalesce(F.col("num"), F.lit(default_n)).alias("n"))
    lists = unpack_recs(unique_keys(movie_recs, "mid").join(reqs.select("mid").distinct(), "mid", "left_semi"), "mid")
    entries = reqs.join(lists, "mid")
    ranked = top_k_per_group(
        entries,
        ["req_id"],
        [F.col("r").desc(), F.col("rid").asc()],
        k=max_n or largest_request_limit(requests, default_n),
        per_row_limit="n",
    )
    return ranked.select("req_id", F.col("rank").cast("int"), "rid", "r")


def exclude_seen(stream_recs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Real-time list entries whose movie the user has not rated. Columns: uid, rid, r.

    The rated pairs that matter are found by a semi join of ratings against the
    (small) candidate pairs, then removed with an anti join, so the large
    ratings table is only scanned, never shuffled against the candidates.
    """
    entries = unpack_recs(stream_recs, "uid")
    pairs = broadcast_if_small(entries.select("uid", F.col("rid").alias("mid")).distinct())
    seen = ratings.select("uid", "mid").join(pairs, ["uid", "mid"], "left_semi").distinct()
    out = entries.join(seen.withColumnRenamed("mid", "rid"), ["uid", "rid"], "left_anti")
    return out.select("uid", "rid", "r")


def uid_collisions(accounts: DataFrame) -> DataFrame:
    """Uids shared by two or more distinct usernames. Columns: uid, usernames, n."""
    names = accounts.groupBy("uid").agg(F.array_sort(F.collect_set("username")).alias("usernames"))
    out = names.select("uid", "usernames", F.size("usernames").cast("int").alias("n"))
    return out.filter(F.col("n") >= 2)
