"""What each filter of a cascade removes, for every order of the filters.

A document's failures form a mask, and all that an order of filters does to a
document follows from its mask: the first filter of the order that is in the
mask removes it. Documents are therefore counted per mask, and only the counts
meet the orders.

Orders are numbered lexicographically. The orders that begin with given letters
are neighbours in this numbering, so a mask is removed at a given step on a few
intervals of ranks. Each interval adds its count at its first rank and takes it
off after its last; running sums over the ranks give every order's numbers.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The filters, by letter; each is described in ``text_failures``.
FILTERS = "ABCDE"

_SPACES = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at the text alone.

    A: under 200 words; B: under half of the words are distinct; C: over 3% of the
    characters are ASCII capitals; D: it holds one of ``# $ % & * |``. Null texts
    count as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _SPACES), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and failure ``mask``, and how many are good or toxic.

    ``docs`` has ``doc_id, text, lang``, ``labels`` has ``doc_id, quality, toxic``.
    The last filter, E, fails a document whose text a smaller id also has. Copies
    share all that follows from the text, so only the first of each text has to be
    found: all documents are counted as copies, and the firsts are then taken off.

    * A null language is the part with the empty name; null texts are empty.
    * Of several rows with the smallest id and the same text, one is the first. A
      row with a null id comes after all others and has no label.
    * Of several labels of one id, the largest quality and toxicity count.
    """
    same = 1 << FILTERS.index("E")
    fails = text_failures(F.col("text"))
    mask = sum((F.when(failed, 1 << FILTERS.index(letter)).otherwise(0) for letter, failed in fails.items()), F.lit(0))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        mask.alias("mask"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    facts = ["part", "mask", "good", "toxic"]
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).checkpoint()
    first = rows.groupBy("digest").agg(F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", *facts)).alias("first")).select("first.*")
    signed = rows.select(*facts, F.lit(1).alias("n"), F.lit(same).alias("copy"))
    signed = signed.union(first.select(*facts, F.lit(-1), F.lit(same))).union(first.select(*facts, F.lit(1), F.lit(0)))
    return signed.groupBy("part", F.col("mask").bitwiseOR(F.col("copy")).alias("mask")).agg(
        F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def removal_intervals(filters: str = FILTERS) -> list[tuple[int, int, int, int]]:
    """Ranks at which a mask's removals at a step begin (+1) or end (-1).

    Rows are ``mask, step, rank, sign``; bit ``i`` of a mask stands for the i-th
    filter. An order that begins with filters outside the mask, followed by one
    in it, removes the mask at that filter's step, whatever comes after.
    """
    n, rows = len(filters), []
    for step in range(1, n + 1):
        block = factorial(n - step)
        for number, start in enumerate(permutations(range(n), step)):
            before = sum(1 << i for i in start[:-1])
            for mask in range(1 << n):
                if mask >> start[-1] & 1 and not mask & before:
                    rows += [(mask, step, number * block, 1), (mask, step, (number + 1) * block, -1)]
    return rows


def _orders(spark: SparkSession, filters: str) -> DataFrame:
    """Every order and step: ``rank, filter_order, step, bit`` of the filter applied."""
    rows = [
        (rank, "".join(filters[i] for i in order), step, order[step - 1])
        for rank, order in enumerate(permutations(range(len(filters))))
        for step in range(1, len(filters) + 1)
    ]
    return spark.createDataFrame(rows, "rank int, filter_order string, step int, bit int")


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Effects of every filter in every order, from documents counted per mask.

    ``counts`` has ``part, mask, docs, good, toxic``, where ``good`` and ``toxic``
    say how many of the ``docs`` carry that label; several rows of one mask add
    up. Returns for each part, order and step how many documents are ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing its filter but gone
    before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost``, and the filter's removals summed over all orders, ``shapley``.
    An empty table gives no rows. At most seven or so filters make sense: there
    is a row for each of their orders.
    """
    spark = counts.sparkSession
    sums = ["docs", "good", "toxic"]
    counts = counts.groupBy("part", "mask").agg(*[F.sum(c).cast("long").alias(c) for c in sums])
    ends = spark.createDataFrame(removal_intervals(filters), "mask int, step int, rank int, sign int")
    changes = counts.join(F.broadcast(ends), "mask").groupBy("part", "step", "rank").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in sums])

    bit = lambda i: F.shiftleft(F.lit(1), i)
    fails = [F.sum(F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.col("docs")).otherwise(0)).alias(f"fails{i}") for i in range(len(filters))]
    alone = [F.sum(F.when(F.col("mask") == 1 << i, F.col("docs")).otherwise(0)).alias(f"alone{i}") for i in range(len(filters))]
    parts = counts.groupBy("part").agg(F.sum("docs").alias("all"), *fails, *alone)
    pick = lambda name: F.element_at(F.array(*[F.col(f"{name}{i}") for i in range(len(filters))]), F.col("bit") + 1)

    ranks = F.sequence(F.lit(0), F.lit(factorial(len(filters)) - 1))
    grid = parts.withColumn("rank", F.explode(ranks)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    grid = grid.join(F.broadcast(_orders(spark, filters)), ["rank", "step"]).select(
        "part", "rank", "filter_order", "step", "bit", "all", pick("fails").alias("fails"), pick("alone").alias("unique_fails")
    )
    along_ranks = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    along_steps = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    removed = grid.join(changes, ["part", "step", "rank"], "left").select(
        *grid.columns, *[F.sum(F.coalesce(c, F.lit(0))).over(along_ranks).alias(c) for c in sums]
    )
    earlier = (F.col("all") - F.sum("docs").over(along_steps)).alias("kept")
    return removed.select("*", earlier).select(
        "part",
        "filter_order",
        "step",
        "kept",
        F.col("docs").alias("removed"),
        (F.col("fails") - F.col("docs")).alias("redundant"),
        "unique_fails",
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("docs").over(Window.partitionBy("part", "bit")).alias("shapley"),
    )
