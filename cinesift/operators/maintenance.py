"""Single-row writes of the web service, re-expressed as batch merges.

Plain Parquet has no in-place update, so every merge produces the whole new
table: the small change set is joined against the large stored table (where
Catalyst can broadcast the change set, the stored table is only scanned) and
unioned with the inserted rows. Requests apply in order of ``sent_at`` then
``req_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.functions.columns import epoch_millis, epoch_seconds, java_string_hash, stored_time_seconds
from cinesift.operators.catalog import movies_with_tags
from cinesift.operators.ranking import broadcast_if_small
from cinesift.operators.requests import normalize_ratings, resolved_requests, uid_collisions
from cinesift.sources.app_log import RATING_MARKER

def rating_changes(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per (uid, mid): the last request's score and the first request's time.

    Columns: uid, mid, score, timestamp.
    """
    reqs = resolved_requests(requests.filter(F.col("mid").isNotNull() & F.col("score").isNotNull()), accounts)
    normal = normalize_ratings(reqs.drop("uid")).join(reqs.select("req_id", "uid", "sent_at"), "req_id")
    order = F.struct("sent_at", "req_id")
    return normal.groupBy("uid", "mid").agg(
        F.max_by("score", order).alias("score"),
        F.min_by("timestamp", order).alias("timestamp"),
    )


def applied_rating_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every applied rate request as a rating event: (req_id, uid, mid, score, timestamp)."""
    reqs = resolved_requests(requests.filter(F.col("mid").isNotNull() & F.col("score").isNotNull()), accounts)
    normal = normalize_ratings(reqs.drop("uid")).join(reqs.select("req_id", "uid"), "req_id")
    return normal.select("req_id", "uid", "mid", "score", "timestamp")


def upsert_ratings(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Update the score of every stored row of a changed pair (its time stays);
    insert one row for each new pair. Columns: uid, mid, score, timestamp."""
    change = broadcast_if_small(
        changes.select("uid", "mid", F.col("score").alias("new_score"), F.col("timestamp").alias("new_ts"))
    )
    merged = ratings.join(change.select("uid", "mid", "new_score"), ["uid", "mid"], "left").select(
        "uid", "mid", F.coalesce("new_score", "score").alias("score"), "timestamp"
    )
    stored_pairs = ratings.select("uid", "mid").join(change.select("uid", "mid"), ["uid", "mid"], "left_semi").distinct()
    inserted = change.join(stored_pairs, ["uid", "mid"], "left_anti").select(
        "uid", "mid", F.col("new_score").alias("score"), F.col("new_ts").alias("timestamp")
    )
    return merged.unionByName(inserted)


def compact_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (uid, mid): the latest score (ties within a second: the highest)
    at the pair's earliest time in seconds. Columns: uid, mid, score, timestamp."""
    secs = stored_time_seconds("timestamp")
    pairs = ratings.groupBy("uid", "mid").agg(
        F.max(F.struct(secs.alias("t"), F.col("score").alias("s"))).alias("last"), F.min(secs).alias("timestamp")
    )
    return pairs.select("uid", "mid", F.col("last.s").alias("score"), "timestamp")


def append_to_log(log: DataFrame, requests: DataFrame, applied: DataFrame) -> DataFrame:
    """The log with one line per applied rating after all others, in request order.

    Positions rise with ``sent_at``, then ``req_id``; they may leave gaps, which
    spares numbering all requests in one task. Columns: pos, logged_at, line.
    """
    end = log.agg(F.max("pos")).first()[0]
    lines = rating_log_lines(applied).join(requests.select("req_id", "sent_at"), "req_id")
    ordered = lines.repartitionByRange("sent_at", "req_id").sortWithinPartitions("sent_at", "req_id")
    pos = F.lit(-1 if end is None else end).cast("bigint") + 1 + F.monotonically_increasing_id()
    return log.select("pos", "logged_at", "line").unionByName(ordered.select(pos.alias("pos"), F.col("sent_at").alias("logged_at"), "line"))


def rating_log_lines(applied: DataFrame) -> DataFrame:
    """One log line per applied rating: marker then ``uid|mid|score|seconds``."""
    payload = F.concat_ws("|", F.col("uid").cast("string"), F.col("mid").cast("string"), F.col("score").cast("string"), F.col("timestamp").cast("string"))
    return applied.select("req_id", F.concat(F.lit(RATING_MARKER), payload).alias("line"))


def new_tag_rows(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Tag rows appended by 'newtag' requests: (req_id, sent_at, uid, mid, tag, timestamp)."""
    reqs = resolved_requests(requests.filter(F.col("mid").isNotNull() & F.col("tagname").isNotNull()), accounts)
    return reqs.select("req_id", "sent_at", "uid", "mid", F.col("tagname").alias("tag"), epoch_seconds("sent_at").alias("timestamp"))


def extend_documents(docs: DataFrame, new_tags: DataFrame) -> DataFrame:
    """Append each touched movie's new tags, in request order with repeats, to
    its document's pipe-joined ``tags``. Returns only the touched documents."""
    added = new_tags.groupBy("mid").agg(F.array_sort(F.collect_list(F.struct("sent_at", "req_id", "tag"))).alias("t"))
    added = added.select("mid", F.array_join(F.transform("t", lambda e: e["tag"]), "|").alias("added"))
    touched = docs.join(added, "mid")
    return touched.withColumn("tags", F.concat_ws("|", "tags", "added")).drop("added")


def register_users(requests: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New rows for first-seen usernames, and the new uids that collide.

    Returns (all user rows, collisions of new uids with other usernames).
    """
    reqs = requests.filter(F.col("username").isNotNull())
    fresh = reqs.join(accounts.select("username").distinct(), "username", "left_anti")
    first = fresh.groupBy("username").agg(F.min_by("sent_at", F.struct("sent_at", "req_id")).alias("sent_at"))
    rows = first.select(
        java_string_hash("username").alias("uid"),
        "username",
        F.lit(True).alias("first"),
        epoch_millis("sent_at").alias("timestamp"),
        F.array().cast("array<string>").alias("pref_genres"),
    )
    users = accounts.select(*rows.columns).unionByName(rows)
    clashes = uid_collisions(users).join(rows.select("uid").distinct(), "uid", "left_semi")
    return users, clashes


def add_preferences(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Append each username's requested genres (in request order) and clear ``first``."""
    reqs = requests.filter(F.col("username").isNotNull() & F.col("genres").isNotNull())
    items = F.filter(F.split(F.col("genres"), ",", -1), lambda g: g != F.lit(""))
    per_name = reqs.groupBy("username").agg(
        F.array_sort(F.collect_list(F.struct("sent_at", "req_id", items.alias("items")))).alias("reqs")
    )
    per_name = per_name.select("username", F.flatten(F.transform("reqs", lambda r: r["items"])).alias("added"))
    joined = accounts.join(per_name, "username", "left")
    touched = F.col("added").isNotNull()
    return joined.select(
        "uid",
        "username",
        F.when(touched, F.lit(False)).otherwise(F.col("first")).alias("first"),
        "timestamp",
        F.when(touched, F.concat(F.coalesce("pref_genres", F.array().cast("array<string>")), "added"))
        .otherwise(F.col("pref_genres"))
        .alias("pref_genres"),
    )


def removal_counts(
    requests: DataFrame,
    accounts: DataFrame,
    ratings: DataFrame,
    tags: DataFrame,
    movies: DataFrame,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rows each removal request deletes, and the keys to delete per table.

    A repeat of an earlier request deletes nothing, so only the first request
    per target key gets the target's row count. Returns ``(counts, keys)``
    with counts ``(req_id, endpoint, removed)``.
    """
    reqs = requests.filter(F.col("endpoint").isin("remove_rating", "remove_tag", "remove_movie", "remove_user"))
    resolved = resolved_requests(reqs, accounts)

    def first_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy("sent_at", "req_id")
        return df.withColumn("_k", F.row_number().over(w)).withColumn("first_hit", F.col("_k") == 1).drop("_k")

    rr = first_per_key(resolved.filter((F.col("endpoint") == "remove_rating") & F.col("mid").isNotNull()), ["uid", "mid"])
    rating_keys = rr.select("uid", "mid").distinct()
    rating_hits = ratings.join(rating_keys, ["uid", "mid"], "left_semi").groupBy("uid", "mid").agg(F.count(F.lit(1)).alias("n"))
    rr = rr.join(rating_hits, ["uid", "mid"], "left")

    tr = first_per_key(
        resolved.filter((F.col("endpoint") == "remove_tag") & F.col("mid").isNotNull() & F.col("tagname").isNotNull()),
        ["uid", "mid", "tagname"],
    )
    tag_keys = tr.select("uid", "mid", F.col("tagname").alias("tag")).distinct()
    tag_hits = tags.join(tag_keys, ["uid", "mid", "tag"], "left_semi").groupBy("uid", "mid", "tag").agg(F.count(F.lit(1)).alias("n"))
    tr = tr.join(tag_hits.withColumnRenamed("tag", "tagname"), ["uid", "mid", "tagname"], "left")

    # Movie removals are admin calls by id and carry no username.
    mr = first_per_key(reqs.filter((F.col("endpoint") == "remove_movie") & F.col("mid").isNotNull()), ["mid"])
    movie_keys = mr.select("mid").distinct()
    movie_hits = movies.join(movie_keys, "mid", "left_semi").groupBy("mid").agg(F.count(F.lit(1)).alias("n"))
    mr = mr.join(movie_hits, "mid", "left")

    ur = first_per_key(resolved.filter(F.col("endpoint") == "remove_user"), ["username"])
    user_keys = ur.select("username").distinct()
    user_hits = accounts.join(user_keys, "username", "left_semi").groupBy("username").agg(F.count(F.lit(1)).alias("n"))
    ur = ur.join(user_hits, "username", "left")

    def counted(df: DataFrame) -> DataFrame:
        removed = F.when(F.col("first_hit"), F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        return df.select("req_id", "endpoint", removed.alias("removed"))

    handled = counted(rr).unionByName(counted(tr)).unionByName(counted(mr)).unionByName(counted(ur))
    unhandled = reqs.select("req_id", "endpoint").join(handled.select("req_id"), "req_id", "left_anti").select(
        "req_id", "endpoint", F.lit(0).cast("bigint").alias("removed")
    )
    keys = {"ratings": rating_keys, "tags": tag_keys, "movies": movie_keys, "user_accounts": user_keys}
    return handled.unionByName(unhandled), keys


def apply_removals(
    tables: dict[str, DataFrame], keys: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Each table without its removed keys (anti joins; nothing cascades)."""
    return {
        "ratings": tables["ratings"].join(broadcast_if_small(keys["ratings"]), ["uid", "mid"], "left_anti"),
        "tags": tables["tags"].join(broadcast_if_small(keys["tags"]), ["uid", "mid", "tag"], "left_anti"),
        "movies": tables["movies"].join(broadcast_if_small(keys["movies"]), "mid", "left_anti"),
        "user_accounts": tables["user_accounts"].join(broadcast_if_small(keys["user_accounts"]), "username", "left_anti"),
    }


def search_documents(movies: DataFrame, tags: DataFrame) -> DataFrame:
    return movies_with_tags(movies, tags)
