"""Exact top-k inner products by the threshold algorithm.

Vectors are held in blocks. Each block keeps, for every dimension, its vectors
sorted by that component. Queries walk all lists from both ends at once, many
queries together, and score the vectors they meet in one matrix product. A vector
not met yet cannot score above the sum of the query's products with the lists'
current components; once that bound is below the k-th best score, the query is done
with the block (Fagin, Lotem and Naor, 2001).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A block has as many vectors as give every core a few blocks, within these bounds.
BLOCK_VECTORS = (2048, 16384)
QUERY_VECTORS = 2048
#: Queries that walk a block together, which bounds the memory their scores take.
TOGETHER = 256
#: List entries read in the first step; each later step doubles the depth.
FIRST_DEPTH = 16

_PACKED = "dims long, block long, ids binary, vectors binary, lists binary"


def _pack(with_lists: bool):
    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]
        lists = np.argsort(vectors, axis=0, kind="stable").astype(np.int32).T.tobytes() if with_lists else b""
        row = [[table["dims"][0].as_py()], [table["block"][0].as_py()], [ids[order].tobytes()], [vectors.tobytes()], [lists]]
        return pa.table([pa.array(x, t) for x, t in zip(row, (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))], ["dims", "block", "ids", "vectors", "lists"])

    return run


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's k highest scores, best first; equal ones go to the smaller id."""
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    top = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[top], ids[top], scores[top]


def best_in_block(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of a block for each query: the query's row, ids and scores.

    ``vectors`` are ordered by id and ``lists`` holds each dimension's vectors
    from the smallest component to the largest. Vectors with a query's ``own`` id
    are left out. Equal scores go to smaller ids.
    """
    size, dims = vectors.shape
    axes = np.arange(dims)
    rows, found, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0, dtype=vectors.dtype)
    least = np.full(len(queries), -np.inf, dtype=vectors.dtype)
    walking, met, depth = np.arange(len(queries)), np.zeros(size, dtype=bool), FIRST_DEPTH
    while len(walking):
        near = ~met
        if 2 * depth < size and 2 * met.sum() < size:
            ends = np.zeros(size, dtype=bool)
            ends[lists[:, :depth]] = ends[lists[:, -depth:]] = True
            near &= ends
        met |= near
        new = np.flatnonzero(near)
        products = queries[walking] @ vectors[new].T
        first, last = (np.searchsorted(ids[new], own[walking], side) for side in ("left", "right"))
        for row in np.flatnonzero(first < last):
            products[row, first[row] : last[row]] = -np.inf
        floor = least[walking]
        if len(new) > k and (floor == -np.inf).any():
            floor = np.maximum(floor, np.partition(products, len(new) - k, axis=1)[:, len(new) - k])
        row, column = np.nonzero((products >= floor[:, None]) & (products > -np.inf))
        rows, found, scores = _best(
            np.concatenate([rows, walking[row]]), np.concatenate([found, ids[new[column]]]), np.concatenate([scores, products[row, column]]), k
        )
        if met.all():
            break
        full = np.flatnonzero(np.bincount(rows, minlength=len(queries)) == k)
        least[full] = scores[np.searchsorted(rows, full, "right") - 1]
        low, high = vectors[lists[:, depth - 1], axes], vectors[lists[:, -depth], axes]
        bound = np.maximum(queries[walking], 0) @ high + np.minimum(queries[walking], 0) @ low
        walking, depth = walking[least[walking] <= bound], 2 * depth
    return rows, found, scores


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name, kind: np.frombuffer(batch.column(name)[row].as_buffer(), dtype=kind)
                dims = batch.column("dims")[row].as_py()
                ids, query_ids = get("ids", np.int64), get("query_ids", np.int64)
                vectors, queries = get("vectors", np.int64).reshape(len(ids), dims), get("queries", np.int64).reshape(len(query_ids), dims)
                lists = get("lists", np.int32).reshape(dims, len(ids))
                # Doubles hold these sums exactly up to 2**53; beyond, Python's integers do.
                largest = float(np.abs(vectors.astype(float)).max(initial=0)) * float(np.abs(queries.astype(float)).max(initial=0)) * max(dims, 1)
                kind = np.float64 if largest < 2.0**53 else object
                vectors, queries = vectors.astype(kind), queries.astype(kind)
                for at in range(0, len(queries), TOGETHER):
                    own = query_ids[at : at + TOGETHER]
                    rows, found, scores = best_in_block(queries[at : at + TOGETHER], own, ids, vectors, lists, k)
                    scores = np.clip(scores, -(2**63), 2**63 - 1) if kind is object else scores
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[rows]), pa.array(found), pa.array([int(s) for s in scores], pa.int64())], ["query_id", "id", "score"]
                    )

    return run


def usable(vector: Column) -> Column:
    """Whether a vector has no null, infinite or undefined component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k best vectors: ``query_id, rank, id, score``.

    Both tables have ``id`` (long) and ``vector`` (array<long>). The score is
    the integer inner product; equal scores go to the smaller id. A query never
    finds rows of its own id, and only vectors of its own length. Rows with a
    null id or vector take no part. A query with fewer than k candidates gets
    them all. Repeated rows count as often as they occur.
    """
    clean = lambda df: df.where("id is not null and vector is not null").select("id", "vector", F.size("vector").cast("long").alias("dims"))
    items, asked = clean(vectors), clean(queries)
    size = items.count()
    block_vectors = min(max(size // (4 * vectors.sparkSession.sparkContext.defaultParallelism), BLOCK_VECTORS[0]), BLOCK_VECTORS[1])
    blocks, chunks = size // block_vectors + 1, asked.count() // QUERY_VECTORS + 1
    place = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).alias("block")
    index = items.select("*", place(blocks)).groupBy("dims", "block").applyInArrow(_pack(True), _PACKED)
    packed = asked.select("*", place(chunks)).groupBy("dims", "block").applyInArrow(_pack(False), _PACKED)
    packed = packed.select("dims", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    found = index.join(packed, ["dims", "block"]).mapInArrow(_search(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
