"""Popularity statistics and per-genre leaderboards.

Every statistic is a partial + final aggregate keyed by movie or user, so a
hot movie (one key holding a large share of all ratings) is combined map-side
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions.columns import stored_time_seconds, utc_yearmonth
from cinesift.operators.ranking import top_k_per_group, top_n

# The default genre list the leaderboards are built for, as offered on the site.
DEFAULT_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Family",
    "Fantasy",
    "Foreign",
    "History",
    "Horror",
    "Music",
    "Mystery",
    "Romance",
    "Science",
    "Tv",
    "Thriller",
    "War",
    "Western",
)

# Full English month names accepted in release dates such as "August 26, 1997".
RELEASE_DATE_PATTERN = (
    r"^(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]{4}$"
)


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Ratings per movie, every row counted. Columns: mid, count."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Ratings per movie and UTC calendar month. Columns: mid, yearmonth, count."""
    month = utc_yearmonth(stored_time_seconds("timestamp"))
    return ratings.groupBy("mid", month.alias("yearmonth")).agg(F.count(F.lit(1)).alias("count"))


def average_ratings(ratings: DataFrame) -> DataFrame:
    """Plain mean score per movie. Columns: mid, avg_score."""
    return ratings.groupBy("mid").agg(F.avg("score").alias("avg_score"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Ten half-star bucket counts per user (bucket k = score 2k rounded half up).

    One pass, one aggregate: ten conditional counts in a single ``groupBy``.
    """
    bucket = F.round(F.col("score") * 2, 0)
    counts = [F.count_if(bucket == F.lit(float(k))).alias(f"b{k}") for k in range(1, 11)]
    agg = ratings.groupBy("uid").agg(*counts)
    return agg.select("uid", F.array(*[F.col(f"b{k}").cast("bigint") for k in range(1, 11)]).alias("counts"))


def active_users(ratings: DataFrame) -> DataFrame:
    """Distinct users who rated. Column: uid."""
    return ratings.select("uid").distinct()


def genre_membership(movies: DataFrame, genres: Sequence[str] = DEFAULT_GENRES) -> DataFrame:
    """(genre, mid) for each listed genre found, case-insensitively, as a
    substring of the movie's genre text.

    The genre list is a literal array evaluated per movie row, so this is a
    narrow projection: no join and no shuffle.
    """
    listed = F.array(*[F.lit(g) for g in genres])
    text = F.lower(F.coalesce(F.col("genres"), F.lit("")))
    matched = F.filter(listed, lambda g: F.contains(text, F.lower(g)))
    return movies.select(F.explode(matched).alias("genre"), "mid")


def movies_with_score(movies: DataFrame, averages: DataFrame) -> DataFrame:
    """Rated catalogue movies with their mean score. Columns: mid, name, genres, avg_score."""
    return movies.select("mid", "name", "genres").join(averages.select("mid", "avg_score"), "mid", "inner")


def genre_top_movies(
    movies: DataFrame,
    ratings: DataFrame,
    genres: Sequence[str] = DEFAULT_GENRES,
    k: int = 10,
) -> DataFrame:
    """Best ``k`` rated catalogue movies per genre. Columns: genre, rank, mid, avg_score."""
    scored = movies_with_score(movies, average_ratings(ratings))
    members = genre_membership(scored, genres).join(scored.select("mid", "avg_score"), "mid")
    ranked = top_k_per_group(members, ["genre"], [F.col("avg_score").desc(), F.col("mid").asc()], k)
    return ranked.select("genre", F.col("rank").cast("int"), "mid", "avg_score")


def most_rated(ratings: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` movies by all-time rating count. Columns: rank, mid, count."""
    ranked = top_n(rating_counts(ratings), [F.col("count").desc(), F.col("mid").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "mid", "count")


def hot_movies(ratings: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` (month, movie) counts, newest month first. Columns: rank, yearmonth, mid, count."""
    order = [F.col("yearmonth").desc(), F.col("count").desc(), F.col("mid").asc()]
    ranked = top_n(monthly_rating_counts(ratings), order, n)
    return ranked.select(F.col("rank").cast("int"), "yearmonth", "mid", "count")


def release_date(issue: str = "issue"):
    """The release date of text like ``August 26, 1997``; anything else is null."""
    text = F.col(issue)
    return F.when(text.rlike(RELEASE_DATE_PATTERN), F.try_to_date(text, "MMMM d, yyyy"))


def score_or_zero(movies: DataFrame, averages: DataFrame, out: str = "score") -> DataFrame:
    """Left-join the mean score, 0.0 for unrated movies."""
    return movies.join(averages.select("mid", F.col("avg_score").alias("_avg")), "mid", "left").withColumn(
        out, F.coalesce(F.col("_avg"), F.lit(0.0))
    ).drop("_avg")


def newest_movies(movies: DataFrame, ratings: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` latest-released catalogue movies with their mean score.

    Columns: rank, mid, name, issue, release_date, score.
    """
    dated = movies.select("mid", "name", "issue", release_date("issue").alias("release_date"))
    order = [F.col("release_date").desc_nulls_last(), F.col("mid").asc()]
    ranked = top_n(dated, order, n)
    with_score = score_or_zero(ranked, average_ratings(ratings.join(ranked.select("mid"), "mid", "left_semi")))
    return with_score.select(F.col("rank").cast("int"), "mid", "name", "issue", "release_date", "score")
