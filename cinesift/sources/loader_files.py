"""Parsers for the bulk loader's delimited text files.

Each parser takes a DataFrame with one ``line`` string per text line and
returns ``(rows, quarantine)``: the typed rows and the invalid lines with a
reason. Parsing is one narrow projection per line, so it runs map-side with
no shuffle; only the catalogue's one-row-per-mid rule needs an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.functions.columns import split_fields, strict_double, strict_long, trim_spaces

LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType(), True)])

MOVIE_TEXT_COLUMNS = [
    "name",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "language",
    "genres",
    "actors",
    "directors",
]
MOVIE_COLUMNS = ["mid", *MOVIE_TEXT_COLUMNS]


def read_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Read a loader file as ``line`` rows with an explicit schema.

    ``fmt='text'`` reads raw text files; ``fmt='parquet'`` reads a table that
    already holds one ``line`` column per text line.
    """
    if fmt == "text":
        return spark.read.schema(T.StructType([T.StructField("value", T.StringType(), True)])).text(path).select(
            F.col("value").alias("line")
        )
    return spark.read.schema(LINE_SCHEMA).format(fmt).load(path).select("line")


def _quarantine(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reason").isNotNull()).select("line", "reason")


def require_clean(quarantine: DataFrame, what: str) -> None:
    """Fail-fast mode: raise when any line was set aside, naming the first one.

    The parsers always return the quarantine; callers that must not load a
    partially valid file call this before writing.
    """
    first = quarantine.first()
    if first is not None:
        raise ValueError(f"malformed {what} line {first['line']!r}: {first['reason']}")


def parse_movie_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``mid^name^descri^timelong^issue^shoot^language^genres^actors^directors``.

    A line is valid with exactly ten ``^`` fields and a decimal 64-bit mid.
    Every field is trimmed of spaces. One row per mid: when one mid has
    different valid lines, the one whose trimmed fields joined by ``^`` sort
    first by code point wins (UTF-8 byte order is code point order).
    """
    fields = F.transform(split_fields("line", "^"), lambda f: trim_spaces(f))
    parsed = lines.select("line", fields.alias("f")).select(
        "line",
        "f",
        strict_long(F.get("f", 0)).alias("mid"),
    )
    parsed = parsed.withColumn(
        "reason",
        F.when(F.size("f") != 10, F.lit("expected 10 fields separated by ^"))
        .when(F.col("mid").isNull(), F.lit("movie id is not a 64-bit decimal integer")),
    )
    valid = parsed.filter(F.col("reason").isNull())
    best = valid.groupBy("mid").agg(
        F.min(F.struct(F.array_join("f", "^").alias("joined"), F.col("f"))).alias("best")
    )
    movies = best.select(
        "mid",
        *[F.get(F.col("best.f"), i + 1).alias(name) for i, name in enumerate(MOVIE_TEXT_COLUMNS)],
    )
    return movies, _quarantine(parsed)


def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``uid,mid,score,timestamp`` lines; every valid line is one row."""
    fields = F.transform(split_fields("line", ","), lambda f: trim_spaces(f))
    parsed = lines.select("line", fields.alias("f")).select(
        "line",
        "f",
        strict_long(F.get("f", 0)).alias("uid"),
        strict_long(F.get("f", 1)).alias("mid"),
        strict_double(F.get("f", 2)).alias("score"),
        strict_long(F.get("f", 3)).alias("timestamp"),
    )
    parsed = parsed.withColumn(
        "reason",
        F.when(F.size("f") != 4, F.lit("expected 4 fields separated by ,"))
        .when(F.col("uid").isNull(), F.lit("uid is not a 64-bit decimal integer"))
        .when(F.col("mid").isNull(), F.lit("mid is not a 64-bit decimal integer"))
        .when(F.col("score").isNull(), F.lit("score is not a finite decimal number"))
        .when(F.col("timestamp").isNull(), F.lit("timestamp is not a 64-bit decimal integer")),
    )
    ratings = parsed.filter(F.col("reason").isNull()).select("uid", "mid", "score", "timestamp")
    return ratings, _quarantine(parsed)


def parse_tag_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``uid,mid,tag,timestamp`` lines; the tag keeps case and inner text."""
    fields = F.transform(split_fields("line", ","), lambda f: trim_spaces(f))
    parsed = lines.select("line", fields.alias("f")).select(
        "line",
        "f",
        strict_long(F.get("f", 0)).alias("uid"),
        strict_long(F.get("f", 1)).alias("mid"),
        F.get("f", 2).alias("tag"),
        strict_long(F.get("f", 3)).alias("timestamp"),
    )
    parsed = parsed.withColumn(
        "reason",
        F.when(F.size("f") != 4, F.lit("expected 4 fields separated by ,"))
        .when(F.col("uid").isNull(), F.lit("uid is not a 64-bit decimal integer"))
        .when(F.col("mid").isNull(), F.lit("mid is not a 64-bit decimal integer"))
        .when(F.col("timestamp").isNull(), F.lit("timestamp is not a 64-bit decimal integer")),
    )
    tags = parsed.filter(F.col("reason").isNull()).select("uid", "mid", "tag", "timestamp")
    return tags, _quarantine(parsed)


def allowlist_ids(lines: DataFrame) -> DataFrame:
    """Distinct allow-list items as text: comma-separated, trimmed, empties skipped."""
    items = lines.select(F.explode(split_fields("line", ",")).alias("item")).select(
        trim_spaces("item").alias("item")
    )
    return items.filter(F.col("item") != "").distinct()
