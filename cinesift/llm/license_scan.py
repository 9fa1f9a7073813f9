"""Licences found by the digest of a canonical text.

Two texts have the same canonical form if they differ only in case, punctuation,
white space, lines that name a copyright holder, or spelling variants. A digest
of that form finds a licence by one hash join, whatever the number of licences.
Only Spark's own functions run over the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.llm.license_texts import EQUAL_SPELLINGS, LICENSE_TEXTS

#: Lines that name a holder. After a bare "(c)", which also numbers clauses, all words must look like a name's.
_NAME = r"(?:[\p{Lu}\p{N}<\[{&][^ \t\n]*|of|the|and|for|de|van|von)"
_HOLDER_LINES = (
    r"(?m)^[ \t]*(?:(?i:(?:copyright|\(c\)|©)[ \t][^\n]*(?:\d{4}|all rights reserved)[^\n]*|all rights reserved[^\n]{0,3}"
    r"|(?:copyright[ \t]*(?:\(c\)|©)|©|copyright[ \t]+[<\[{])[^\n]*)"
    rf"|(?i:\(c\))(?:[ \t]+{_NAME})+[ \t]*)$"
)


def canonical_lines(text: Column) -> Column:
    """The canonical lines of a text, without empty ones (null: none)."""
    form = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), _HOLDER_LINES, ""))
    form = F.regexp_replace(form, r"[^\p{L}\p{N}\n]+", " ")
    form = reduce(lambda out, pair: F.replace(out, F.lit(pair[0]), F.lit(pair[1])), EQUAL_SPELLINGS, form)
    return F.filter(F.transform(F.split(form, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_licenses(docs: DataFrame, licenses: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, license, notices`` for every row.

    ``license`` names the licence that the whole text is (null if none);
    ``notices`` lists, sorted, the licences that are a line of the text. Texts
    of ``licenses`` (``license, text``; by default the built-in list) must be
    fewer than documents, as Spark may send them to all tasks. If two licences
    share a canonical text, the first by name counts. Null and empty texts match
    nothing. Equal rows get equal results; no row is dropped.
    """
    built_in = licenses is None
    if built_in:
        licenses = docs.sparkSession.createDataFrame(list(LICENSE_TEXTS), "license string, text string")
    known = (
        licenses.select("license", F.array_join(canonical_lines(F.col("text")), " ").alias("form"))
        .where("form <> ''")
        .groupBy(_digest(F.col("form")).alias("digest"))
        .agg(F.min("license").alias("license"))
    )
    known = F.broadcast(known) if built_in else known
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), canonical_lines(F.col(text_col)).alias("lines"))
    # The whole text comes first, then every line, each as a digest.
    units = rows.select(
        "id", "row", F.posexplode(F.concat(F.array(F.array_join("lines", " ")), "lines")).alias("place", "unit")
    )
    units = units.select("id", "row", "place", _digest(F.col("unit")).alias("digest"))
    named = units.join(known, "digest", "left").where("place = 0 or license is not null")
    found = named.groupBy("row").agg(
        F.first("id").alias(id_col),
        F.max(F.when(F.col("place") == 0, F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(F.col("place") > 0, F.col("license")))).alias("notices"),
    )
    return found.select(id_col, "license", "notices")
