"""Factor-model and content-model jobs: training, scoring, similarity, tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import content, factors, holdout
from cinesift.operators.ranking import largest_request_limit, pack_by_score, pack_recs, top_k_per_group
from cinesift.operators.similarity import approx_cosine_pairs
from cinesift.plans import shared_sql
from cinesift.sources.store import TableStore
from cinesift.sources.tables import SourceTables


def train_als(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fit rank-50 ALS on all ratings; store and return its vectors (side, id, features)."""
    model = factors.train_als(SourceTables(spark, data_dir).ratings, seed=seed)
    return TableStore.from_session(spark).write(factors.model_factors(model), "fitted_factors", cluster_by=["side", "id"])


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    return factors.predict_pairs(src.ratings, src.als_factors)


def user_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    return factors.user_recs(src.ratings, src.als_factors, src.catalogue)


def pack_user_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each user's top 20 as one nested list row, best first."""
    src = SourceTables(spark, data_dir)
    recs = factors.user_recs(src.ratings, src.als_factors, src.catalogue)
    return TableStore.from_session(spark).write(pack_recs(recs, "uid", "mid", "score"), "user_recs", cluster_by=["uid"])


def new_user_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 for users whom the stored model does not know; other stored lists stay."""
    src, store = SourceTables(spark, data_dir), TableStore.from_session(spark)
    recs = factors.new_user_recs(src.ratings, src.als_factors, src.catalogue).checkpoint()
    lists = pack_recs(recs, "uid", "mid", "score")
    if store.exists("user_recs"):
        lists = store.read("user_recs").join(recs.select("uid").distinct(), "uid", "left_anti").unionByName(lists)
    store.write(lists, "user_recs", cluster_by=["uid"])
    return recs


def store_similar_movies(store: TableStore, pairs: DataFrame, name: str) -> DataFrame:
    """Store pairs as one nested list per movie, best first; return the stored pairs."""
    stored = store.write(pairs, f"{name}_pairs", cluster_by=["mid", "rid"])
    store.write(pack_by_score(stored, "mid", "rid", "sim"), name, cluster_by=["mid"])
    return stored


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """All movie pairs with factor cosine above 0.6; stores the nested lists."""
    pairs = factors.item_similarity(SourceTables(spark, data_dir).als_factors, 0.6)
    return store_similar_movies(TableStore.from_session(spark), pairs, "movie_recs")


def approx_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie pairs with factor cosine above 0.6, found by LSH instead of all pairs."""
    vectors = factors.side_vectors(SourceTables(spark, data_dir).als_factors, "movie", drop_zero=True)
    return approx_cosine_pairs(vectors, 0.6)


def split_ratings(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return factors.split_ratings(SourceTables(spark, data_dir).ratings, seed=seed)


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    return factors.rating_errors(src.ratings, src.als_factors)


def ranking_evaluation(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Position of each user's latest movie under a model trained without it.

    Stores the positions, and the share of them in the first 20."""
    src, store = SourceTables(spark, data_dir), TableStore.from_session(spark)
    positions = store.write(holdout.evaluate_ranking(src.ratings, src.catalogue, seed), "ranking_positions", cluster_by=["uid"])
    store.write(holdout.ranking_summary(positions), "ranking_summary")
    return positions


def als_tuning(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fit the 15-point grid, store the table and return it (best row flagged)."""
    grid = factors.tune_als(SourceTables(spark, data_dir).ratings, seed=seed)
    return TableStore.from_session(spark).write(grid, "als_tuning")


def offline_recommendations(spark: SparkSession, ratings: DataFrame, movies: DataFrame, store: TableStore, seed: int = 42) -> DataFrame:
    """Fit ALS, store user top-20 lists and similar-movie lists, return both long-form.

    Columns: kind ('user' or 'movie'), id, rank, rid, score.
    """
    model = factors.train_als(ratings, seed=seed)
    fitted = store.write(factors.model_factors(model), "fitted_factors", cluster_by=["side", "id"])
    recs = store.write(factors.user_recs(ratings, fitted, movies), "user_recs_ranked", cluster_by=["uid", "rank"])
    store.write(pack_recs(recs, "uid", "mid", "score"), "user_recs", cluster_by=["uid"])
    sims = store_similar_movies(store, factors.item_similarity(fitted, 0.6), "movie_recs")
    ranked_sims = top_k_per_group(sims, ["mid"], [F.col("sim").desc(), F.col("rid").asc()], k=2**31 - 1)
    user_rows = recs.select(F.lit("user").alias("kind"), F.col("uid").alias("id"), "rank", F.col("mid").alias("rid"), "score")
    movie_rows = ranked_sims.select(
        F.lit("movie").alias("kind"), F.col("mid").alias("id"), F.col("rank").cast("int"), "rid", F.col("sim").alias("score")
    )
    return user_rows.unionByName(movie_rows)


def offline_als_recs(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    src = SourceTables(spark, data_dir)
    return offline_recommendations(spark, src.ratings, src.catalogue, TableStore.from_session(spark), seed)


def genre_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.genre_tfidf(SourceTables(spark, data_dir).catalogue)


def genre_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.genre_term_weights(SourceTables(spark, data_dir).catalogue)


def content_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    weights = content.genre_term_weights(SourceTables(spark, data_dir).catalogue)
    return content.sparse_cosine(weights, "term", 0.6)


def content_recommendations(movies: DataFrame, store: TableStore) -> DataFrame:
    """Hashed-genre content similarity, stored as nested lists; returns the pairs."""
    pairs = content.sparse_cosine(content.genre_tfidf(movies), "bucket", 0.6)
    return store_similar_movies(store, pairs, "content_movie_recs")


def content_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    return content_recommendations(SourceTables(spark, data_dir).catalogue, TableStore.from_session(spark))


def content_recs_requests(spark: SparkSession, data_dir: str, default_n: int = 6) -> DataFrame:
    """Each 'same' request's movies with the most similar hashed genres.

    A movie's list is ranked once, however many requests ask for it. Cosines are
    rounded to 9 decimals, so movies of equal genres tie. Columns: req_id, rank, rid, r.
    """
    src = SourceTables(spark, data_dir)
    same = src.requests("same")
    reqs = same.filter(F.col("mid").isNotNull()).select("req_id", "mid", F.coalesce("num", F.lit(default_n)).alias("n"))
    pairs = content.sparse_cosine(content.genre_tfidf(src.catalogue), "bucket", 0.6, seeds=reqs.select("mid").distinct())
    pairs = pairs.select("mid", "rid", F.round("sim", 9).alias("r"))
    ranked = top_k_per_group(pairs, ["mid"], [F.col("r").desc(), F.col("rid").asc()], largest_request_limit(same, default_n))
    return reqs.join(ranked, "mid").filter(F.col("rank") <= F.col("n")).select("req_id", F.col("rank").cast("int"), "rid", "r")


# --- What these jobs compute, stated in SQL (DuckDB dialect) for tests. ---

# Usable stored vectors: one row per (side, id), no NaN element.
_VECTORS_CTE = """
vecs AS (
    SELECT side, id, CAST(features AS DOUBLE[]) AS f FROM als_factors
    WHERE (side, id) IN (SELECT (side, id) FROM als_factors GROUP BY side, id HAVING count(*) = 1)
      AND NOT coalesce(list_bool_or(list_transform(features, lambda x: isnan(x) OR x IS NULL)), false)
)"""

PREDICTED_RATINGS_SQL = f"""
WITH {_VECTORS_CTE},
pairs AS (SELECT DISTINCT uid, mid FROM ratings)
SELECT p.uid, p.mid, list_dot_product(u.f, m.f) AS prediction
FROM pairs p JOIN vecs u ON u.side = 'user' AND u.id = p.uid JOIN vecs m ON m.side = 'movie' AND m.id = p.mid
"""

PREDICTION_RMSE_SQL = f"""
WITH {_VECTORS_CTE},
pairs AS (SELECT DISTINCT uid, mid FROM ratings),
pred AS (
    SELECT p.uid, p.mid, list_dot_product(u.f, m.f) AS prediction
    FROM pairs p JOIN vecs u ON u.side = 'user' AND u.id = p.uid JOIN vecs m ON m.side = 'movie' AND m.id = p.mid
),
j AS (SELECT r.score - p.prediction AS e FROM ratings r JOIN pred p USING (uid, mid))
SELECT CASE WHEN count(*) > 0 THEN sqrt(avg(e * e)) END AS rmse, count(*) AS n FROM j
"""

_USER_RECS_CTE = f"""
{_VECTORS_CTE},
{shared_sql.CATALOGUE_CTE},
users AS (SELECT id AS uid, f FROM vecs WHERE side = 'user' AND id IN (SELECT uid FROM ratings)),
items AS (SELECT id AS mid, f FROM vecs WHERE side = 'movie' AND id IN (SELECT mid FROM catalogue)),
scored AS (SELECT u.uid, i.mid, list_dot_product(u.f, i.f) AS score FROM users u, items i),
user_top AS (
    SELECT uid, CAST(rank AS INTEGER) AS rank, mid, score FROM (
        SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS rank FROM scored WHERE score > 0
    ) WHERE rank <= 20
)"""

USER_TOP_MOVIES_SQL = f"WITH {_USER_RECS_CTE} SELECT uid, rank, mid, score FROM user_top"

PACKED_USER_RECS_SQL = f"""
WITH {_USER_RECS_CTE}
SELECT uid, list({{'rid': mid, 'r': score}} ORDER BY rank) AS recs FROM user_top GROUP BY uid
"""

FACTOR_COSINE_PAIRS_SQL = f"""
WITH {_VECTORS_CTE},
m AS (SELECT id, f FROM vecs WHERE side = 'movie' AND NOT list_bool_and(list_transform(f, lambda x: x = 0)))
SELECT a.id AS mid, b.id AS rid, list_cosine_similarity(a.f, b.f) AS sim
FROM m a JOIN m b ON a.id <> b.id
WHERE list_cosine_similarity(a.f, b.f) > 0.6
"""

_TERM_WEIGHTS_CTE = f"""
{shared_sql.CATALOGUE_CTE},
words AS (
    SELECT mid, unnest(list_filter(regexp_split_to_array(lower(replace(coalesce(genres, ''), '|', ' ')), '\\s+'),
                                   lambda w: w <> '')) AS term
    FROM catalogue
),
tfs AS (SELECT mid, term, count(*) AS tf FROM words GROUP BY mid, term),
dfs AS (SELECT term, count(*) AS df FROM tfs GROUP BY term),
term_weights AS (
    SELECT t.mid, t.term, t.tf, t.tf * ln(((SELECT count(*) FROM catalogue) + 1.0) / (d.df + 1.0)) AS weight
    FROM tfs t JOIN dfs d USING (term)
)"""

GENRE_TERM_WEIGHTS_SQL = f"WITH {_TERM_WEIGHTS_CTE} SELECT mid, term, tf, weight FROM term_weights"

GENRE_CONTENT_PAIRS_SQL = f"""
WITH {_TERM_WEIGHTS_CTE},
norms AS (SELECT mid, sqrt(sum(weight * weight)) AS norm FROM term_weights GROUP BY mid HAVING sum(weight * weight) > 0),
dots AS (
    SELECT a.mid, b.mid AS rid, sum(a.weight * b.weight) AS dot
    FROM term_weights a JOIN term_weights b ON a.term = b.term AND a.mid <> b.mid GROUP BY a.mid, b.mid
)
SELECT d.mid, d.rid, d.dot / (na.norm * nb.norm) AS sim
FROM dots d JOIN norms na ON na.mid = d.mid JOIN norms nb ON nb.mid = d.rid
WHERE d.dot / (na.norm * nb.norm) > 0.6
"""
