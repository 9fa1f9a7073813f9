"""Catalogue projections, tag aggregation and movie record hydration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions.columns import split_fields, trim_spaces
from cinesift.operators.stats import average_ratings, score_or_zero
from cinesift.sources.loader_files import MOVIE_COLUMNS, allowlist_ids


def catalog_ids(movies: DataFrame) -> DataFrame:
    """The catalogue's movie ids. Column: mid."""
    return movies.select("mid").distinct()


def aggregate_tags(tags: DataFrame) -> DataFrame:
    """Distinct tags per movie, exact comparison, code-point order, ``|``-joined.

    ``collect_set`` deduplicates map-side, so repeated rows and popular tags
    shrink before the shuffle. Columns: mid, tags.
    """
    return tags.groupBy("mid").agg(F.array_join(F.array_sort(F.collect_set("tag")), "|").alias("tags"))


def movies_with_tags(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Search documents: every catalogue movie plus its pipe-joined tags (null if none).

    Tags are first restricted to catalogue movies with a semi join, then
    aggregated, so the aggregate only carries catalogue keys.
    """
    in_catalog = tags.join(movies.select("mid"), "mid", "left_semi")
    return movies.select(*MOVIE_COLUMNS).join(aggregate_tags(in_catalog), "mid", "left")


def movie_records(movies: DataFrame, ratings: DataFrame, keys: DataFrame, out: str = "avg_score") -> DataFrame:
    """Catalogue rows for the mids in ``keys`` with their mean score (0.0 if unrated).

    Only ratings of the requested movies are aggregated.
    """
    wanted = movies.join(keys.select("mid").distinct(), "mid", "left_semi")
    averages = average_ratings(ratings.join(wanted.select("mid"), "mid", "left_semi"))
    return score_or_zero(wanted, averages, out)


def hydrate(recs: DataFrame, movies: DataFrame, ratings: DataFrame, columns=("name", "genres")) -> DataFrame:
    """Attach catalogue columns and mean score to ranked rows keyed by ``mid``.

    Rows whose mid is not in the catalogue are dropped; the rank and any score
    columns of ``recs`` are carried through unchanged. ``recs`` is read twice, so
    it is computed once and kept in the checkpoint folder.
    """
    recs = recs.checkpoint()
    records = movie_records(movies, ratings, recs).select("mid", *columns, "avg_score")
    return recs.join(records, "mid", "inner")


def restrict_to_catalog(lines: DataFrame, allowlist_lines: DataFrame) -> DataFrame:
    """Keep tag-file lines whose second field, trimmed, is on the allow-list."""
    fields = split_fields("line", ",")
    keyed = lines.select("line", F.when(F.size(fields) >= 2, trim_spaces(F.get(fields, 1))).alias("item"))
    return keyed.join(allowlist_ids(allowlist_lines), "item", "left_semi").select("line")
