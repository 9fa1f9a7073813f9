"""Real-time recommendation scoring over rating events, in batch form.

The streaming job (``cinesift.streaming.recommender``) applies the same
operators to each micro-batch's touched users, so batch and stream agree.

Score of candidate ``c`` for a user, over the user's used recent entries
``(m, s)`` whose similarity ``sim(c, m)`` (looked up in c's own neighbour
list) is above the threshold::

    mean(sim * s) + log2(max(1, #likes)) - log2(max(1, #dislikes))

where a like is ``s > 3`` and a dislike ``s <= 3``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.operators.ranking import broadcast_if_small, pack_by_score, top_k_per_group, unique_keys, unpack_recs

LIKE_ABOVE = 3.0
# Scores are rounded to this many decimals, so candidates whose scores are
# equal up to summation order tie exactly in the stored list order.
SCORE_DECIMALS = 9


def recent_ratings(events: DataFrame, keep: int = 40, use: int = 20) -> DataFrame:
    """Each user's ``keep`` newest events (payload time, then log position),
    ``used`` marking the ``use`` newest. Columns: uid, pos, mid, score, timestamp, recency, used.
    """
    ranked = top_k_per_group(
        events, ["uid"], [F.col("timestamp").desc(), F.col("pos").desc()], keep, rank_col="recency"
    )
    return ranked.select(
        "uid", "pos", "mid", "score", "timestamp", F.col("recency").cast("int"), (F.col("recency") <= use).alias("used")
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Each user's newest event (timestamp, then pos) as ``(uid, mid)``.

    ``max_by`` is a partial aggregate, so a very active user is reduced
    map-side before the shuffle.
    """
    return events.groupBy("uid").agg(F.max_by("mid", F.struct("timestamp", "pos")).alias("mid"))


def similarity_edges(movie_recs: DataFrame) -> DataFrame:
    """Neighbour lists as edges ``(mid, rid, sim)``; movies with several rows are skipped."""
    flat = unpack_recs(unique_keys(movie_recs, "mid"), "mid")
    return flat.groupBy("mid", "rid").agg(F.max("r").alias("sim"))


def stream_candidates(
    triggers: DataFrame,
    seen_sources: list[DataFrame],
    movie_recs: DataFrame,
    k: int = 20,
) -> DataFrame:
    """Neighbours of each user's trigger movie they have not seen, best ``k``.

    ``triggers`` holds ``(uid, mid)``; ``seen_sources`` are ``(uid, mid)``
    tables (stored ratings, logged events). Seen rows are first narrowed to
    the candidate pairs with a semi join, so large tables are only scanned.
    Columns: uid, rank, rid, sim.
    """
    lists = unpack_recs(unique_keys(movie_recs, "mid").join(triggers.select("mid").distinct(), "mid", "left_semi"), "mid")
    cands = triggers.join(lists, "mid").select("uid", "rid", F.col("r").alias("sim"))
    pairs = broadcast_if_small(cands.select("uid", F.col("rid").alias("mid")).distinct())
    seen = None
    for source in seen_sources:
        part = source.select("uid", "mid").join(pairs, ["uid", "mid"], "left_semi")
        seen = part if seen is None else seen.unionByName(part)
    if seen is not None:
        cands = cands.join(seen.distinct().withColumnRenamed("mid", "rid"), ["uid", "rid"], "left_anti")
    ranked = top_k_per_group(cands, ["uid"], [F.col("sim").desc(), F.col("rid").asc()], k)
    return ranked.select("uid", F.col("rank").cast("int"), "rid", "sim")


def score_candidates(
    candidates: DataFrame,
    recent: DataFrame,
    edges: DataFrame,
    threshold: float = 0.6,
) -> DataFrame:
    """Score ``(uid, rid)`` candidates from used recent entries ``(uid, mid, score)``.

    Each candidate meets at most the user's used entries, so the join is
    bounded by candidates x entries per user. Columns: uid, mid, score.
    """
    used = recent.select("uid", F.col("mid").alias("m"), F.col("score").alias("s"))
    pairs = candidates.select("uid", F.col("rid").alias("c")).join(used, "uid")
    sims = edges.select(F.col("mid").alias("c"), F.col("rid").alias("m"), "sim")
    matched = pairs.join(sims, ["c", "m"]).filter(F.col("sim") > F.lit(threshold))
    likes = F.count_if(F.col("s") > F.lit(LIKE_ABOVE))
    dislikes = F.count_if(F.col("s") <= F.lit(LIKE_ABOVE))
    agg = matched.groupBy("uid", "c").agg(F.avg(F.col("sim") * F.col("s")).alias("base"), likes.alias("likes"), dislikes.alias("dislikes"))
    score = (
        F.col("base")
        + F.log2(F.greatest(F.lit(1), F.col("likes")).cast("double"))
        - F.log2(F.greatest(F.lit(1), F.col("dislikes")).cast("double"))
    )
    return agg.select("uid", F.col("c").alias("mid"), F.round(score, SCORE_DECIMALS).alias("score"))


def fresh_lists(touched: DataFrame, scored: DataFrame) -> DataFrame:
    """One list per touched user, best first; empty when nothing scored. Columns: uid, recs."""
    packed = pack_by_score(scored, "uid", "mid", "score")
    empty = F.array().cast("array<struct<rid:bigint,r:double>>")
    return touched.select("uid").distinct().join(packed, "uid", "left").select("uid", F.coalesce("recs", empty).alias("recs"))


def replace_user_recs(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored lists with every touched user's rows replaced by their fresh row."""
    kept = current.join(fresh.select("uid"), "uid", "left_anti")
    return kept.select("uid", "recs").unionByName(fresh.select("uid", "recs"))


def refresh_user_recs(
    events: DataFrame,
    ratings: DataFrame,
    movie_recs: DataFrame,
    keep: int = 40,
    use: int = 20,
    k: int = 20,
    threshold: float = 0.6,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Batch real-time refresh: returns (recent, candidates, scored, fresh lists).

    ``events`` are parsed from the log once and kept in the checkpoint folder."""
    events = events.checkpoint()
    recent = recent_ratings(events, keep, use)
    candidates = stream_candidates(latest_events(events), [ratings, events], movie_recs, k)
    scored = score_candidates(candidates, recent.filter("used"), similarity_edges(movie_recs), threshold)
    fresh = fresh_lists(events.select("uid"), scored)
    return recent, candidates, scored, fresh
