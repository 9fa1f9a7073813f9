"""Top-k and nested-list helpers.

Ranked lists are kept in long form ``(key, rank, id, score)`` inside jobs and
nested as ``array<struct<rid, r>>`` only when stored. Every ranking breaks
ties by ascending id so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[ColumnLike],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    per_row_limit: ColumnLike | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order, numbered from 1.

    Filtering ``row_number`` by a literal lets Spark plan a ``WindowGroupLimit``
    that trims every group map-side before the shuffle, so one hot group never
    ships more than ``k`` rows per input partition. ``per_row_limit`` adds a
    per-row bound (such as a request's own ``n``) on top of the literal ``k``.
    """
    w = Window.partitionBy(*_cols(partition_by)).orderBy(*order_by)
    out = df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= F.lit(k))
    if per_row_limit is not None:
        limit = F.col(per_row_limit) if isinstance(per_row_limit, str) else per_row_limit
        out = out.filter(F.col(rank_col) <= limit)
    return out


def top_n(df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` with a 1-based rank.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each partition
    keeps its own best ``n`` and only those are merged, so the full table is
    never sorted. The rank is numbered on the at most ``n`` surviving rows.
    """
    best = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return best.withColumn(rank_col, F.row_number().over(w))


def pack_recs(
    df: DataFrame,
    key: str,
    rid: str,
    r: str,
    order_by: str = "rank",
    out: str = "recs",
) -> DataFrame:
    """Nest ranked rows into one ``array<struct<rid, r>>`` per key, in rank order."""
    packed = df.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("o"), F.col(rid).alias("rid"), F.col(r).alias("r")))).alias(
            "entries"
        )
    )
    return packed.select(
        key,
        F.transform(
            "entries", lambda e: F.struct(e["rid"].cast("bigint").alias("rid"), e["r"].cast("double").alias("r"))
        ).alias(out),
    )


def pack_by_score(df: DataFrame, key: str, rid: str, r: str, out: str = "recs") -> DataFrame:
    """Nest rows into lists ordered by score descending, then id ascending."""
    packed = df.groupBy(key).agg(
        F.array_sort(
            F.collect_list(F.struct((-F.col(r)).alias("neg"), F.col(rid).alias("rid"), F.col(r).alias("r")))
        ).alias("entries")
    )
    return packed.select(
        key,
        F.transform("entries", lambda e: F.struct(e["rid"].alias("rid"), e["r"].alias("r"))).alias(out),
    )


def unpack_recs(df: DataFrame, key: str, recs: str = "recs") -> DataFrame:
    """Unnest a stored list into ``(key, rid, r)`` rows; empty lists give none."""
    return df.select(key, F.inline(F.col(recs)))


def rank_stored_list(df: DataFrame, key: str, recs: str = "recs", k: int | None = None) -> DataFrame:
    """Unnest and rank a stored list by ``r`` descending, ``rid`` ascending."""
    flat = unpack_recs(df, key, recs)
    order = [F.col("r").desc(), F.col("rid").asc()]
    if k is None:
        return flat.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return top_k_per_group(flat, [key], order, k)


def largest_request_limit(requests: DataFrame, default_n: int, column: str = "num") -> int:
    """The largest list length any request asks for (``default_n`` when unset).

    One scalar aggregate; it becomes the literal bound of the per-request
    top-k window, so each group is still trimmed before the shuffle while
    no request is cut below its own length.
    """
    row = requests.agg(F.max(F.coalesce(F.col(column), F.lit(default_n))).alias("n")).first()
    return max(default_n, int(row["n"])) if row is not None and row["n"] is not None else default_n


# Largest derived key set (rows) broadcast against a large stored table.
MAX_BROADCAST_KEYS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Mark ``df`` for broadcast when a row count shows it is within ``max_rows``.

    Used for key sets derived from requests or change sets that meet the whole
    rating or tag store: broadcast, the store is only scanned; beyond the bound
    the join falls back to a shuffle (with adaptive skew handling).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def unique_keys(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows whose key occurs exactly once; keys with several rows are dropped."""
    keys = [key] if isinstance(key, str) else list(key)
    once = df.groupBy(*keys).count().filter(F.col("count") == 1).drop("count")
    return df.join(once, keys, "left_semi")
