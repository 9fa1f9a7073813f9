"""Near-duplicate documents by weighted MinHash over word shingles.

Each text is a bag of five-word shingles; two texts are near-duplicates if the
weighted Jaccard similarity of their bags (sum of smaller counts over sum of
larger counts) is at least 0.8.

Signatures follow BagMinHash (Ertl, 2018). A shingle's count axis is cut into
dyadic intervals, each with a Poisson process whose points fall on random
signature slots; a text takes the points below its own count, and each slot
keeps its earliest one. Processes are split only where points are needed, so a
text costs its number of distinct shingles plus a constant. Two texts agree in
a slot with a probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.llm.components import connected_components
from cinesift.llm.words import Words, gram_hashes, mix64, text_chunks

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 16
BAND_ROWS = 4
SLOTS = BANDS * BAND_ROWS
#: Text signed at once, in bytes; many short texts together take fewer array steps.
SIGN_BYTES = 1 << 21
#: Bytes of text on each side of a block in which stray texts meet others.
BLOCK_BYTES = 1 << 17

_TICKS = float(1 << 40)
_NEVER = np.uint64(2**64 - 1)


def shingle_bags(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, hash and count of each text's distinct shingles, ordered by owner.

    A text of fewer words than a shingle has one shingle of all its words.
    """
    hashes = words.hashes()
    first, count = words.first[:-1], words.counts
    grams = gram_hashes(hashes, size)
    owner = words.owners()[: len(grams)]
    whole = np.arange(len(grams)) + size <= words.first[1:][owner] if len(grams) else np.empty(0, dtype=bool)
    owner, grams = owner[whole], grams[whole]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        tails = [gram_hashes(hashes[first[i] : first[i] + count[i]], count[i])[0] for i in short]
        owner = np.concatenate([owner, short])
        grams = np.concatenate([grams, np.array(tails, dtype=np.uint64)])
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], grams[at], np.diff(np.append(at, len(grams)))


def _wait(seed: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Exponential waiting times in whole ticks, drawn from hashed seeds."""
    u = ((mix64(seed) >> np.uint64(11)).astype(np.float64) + 1.0) / 2.0**53
    return np.ceil(-np.log(u) * (_TICKS / rate)).astype(np.uint64) + np.uint64(1)


def _node(grams: np.ndarray, low: np.ndarray, size: np.ndarray, since: np.ndarray | int = 0) -> np.ndarray:
    """Seed of the interval (low, low + size] of a shingle's counts, for the wait after ``since``."""
    place = low.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25) + size.astype(np.uint64)
    return mix64(grams ^ mix64(place)) + np.uint64(0xD6E8FEB86659FD93) * np.asarray(since, dtype=np.uint64)


def signatures(owner: np.ndarray, grams: np.ndarray, weight: np.ndarray, texts: int, slots: int = SLOTS) -> np.ndarray:
    """BagMinHash signature (texts x slots) of weighted shingle bags.

    A text without shingles keeps the largest value in all its slots.
    """
    out = np.full((texts, slots), _NEVER, dtype=np.uint64)
    total = np.bincount(owner, weights=weight, minlength=texts)
    reach = slots * (np.log(slots) + 3.0)
    todo = total > 0
    while todo.any():
        until = np.full(texts, 0, dtype=np.uint64)
        until[todo] = np.minimum(reach / total[todo] * _TICKS, 2.0**62).astype(np.uint64)
        mine = np.flatnonzero(todo[owner])
        _points(owner[mine], grams[mine], weight[mine], until, out)
        todo &= (out == _NEVER).any(axis=1)
        reach *= 2
    return out


def _points(owner, grams, weight, until, out) -> None:
    """Lower ``out`` to the earliest point of every slot, for points up to ``until``."""
    slots = np.uint64(out.shape[1])
    flat = out.reshape(-1)
    waiting = []
    low, size = np.zeros(len(grams), dtype=np.int64), np.ones(len(grams), dtype=np.int64)
    left = np.arange(len(grams))
    while len(left):  # one root interval for each power of two below the count
        g, lo, ln = grams[left], low[left], size[left]
        at = _wait(_node(g, lo, ln), ln.astype(np.float64))
        near = at <= until[owner[left]]
        waiting.append((left[near], lo[near], ln[near], at[near]))
        low[left], size[left] = lo + ln, np.maximum(lo + ln, 1)
        left = left[low[left] < weight[left]]
    who, lo, ln, at = (np.concatenate(x) for x in zip(*waiting))
    while len(who):
        # The point lies in one unit interval. Each half left on the way there,
        # and that unit, waits for its own next point from this time on.
        later = []
        while len(who):
            unit = ln == 1
            done, when = who[unit], at[unit]
            slot = mix64(grams[done] + when * np.uint64(0xA0761D6478BD642F)) % slots
            np.minimum.at(flat, owner[done] * int(slots) + slot.astype(np.int64), when)
            later.append((done, lo[unit], ln[unit], when))
            who, lo, ln, at = who[~unit], lo[~unit], ln[~unit] // 2, at[~unit]
            right = (mix64(_node(grams[who], lo, 2 * ln, at) ^ np.uint64(0x5851F42D4C957F2D)) & np.uint64(1)).astype(bool)
            later.append((who, np.where(right, lo, lo + ln), ln, at))
            lo = np.where(right, lo + ln, lo)
            keep = lo < weight[who]  # a point above the count is not the text's
            who, lo, ln, at = who[keep], lo[keep], ln[keep], at[keep]
        who, lo, ln, at = (np.concatenate(x) for x in zip(*later))
        keep = lo < weight[who]
        who, lo, ln, at = who[keep], lo[keep], ln[keep], at[keep]
        at = at + _wait(_node(grams[who], lo, ln, at), ln.astype(np.float64))
        near = at <= until[owner[who]]
        who, lo, ln, at = who[near], lo[near], ln[near], at[near]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop, data, bounds in text_chunks(batch.column(1), SIGN_BYTES):
            texts = stop - start
            owner, grams, weight = shingle_bags(Words(data, bounds))
            bag = []
            for salt in (0x2545F4914F6CDD1D, 0x9E6C63D0876A9A47):
                parts = mix64(grams + np.uint64(salt)) * (2 * weight.astype(np.uint64) + np.uint64(1))
                sums = np.concatenate([[np.uint64(0)], np.cumsum(parts, dtype=np.uint64)])
                ends = np.searchsorted(owner, np.arange(texts + 1))
                bag.append((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64))
            slots = signatures(owner, grams, weight, texts)
            keys = np.zeros((texts, BANDS), dtype=np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
            for row in range(BAND_ROWS):
                keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + slots[:, row::BAND_ROWS])
            full = np.repeat(np.diff(np.searchsorted(owner, np.arange(texts + 1))) > 0, BANDS)
            lists = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(full.reshape(texts, BANDS).sum(axis=1))]).astype(np.int32),
                pa.array(keys.reshape(-1)[full].view(np.int64)),
            )
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, texts), pa.array(bag[0]), pa.array(bag[1]), lists], ["id", "bag1", "bag2", "keys"])


def _overlaps(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):
                both = pa.concat_arrays([batch.column("text_a").slice(i, 1), batch.column("text_b").slice(i, 1)])
                (_, _, data, bounds), *more = text_chunks(both, 1 << 62)
                owner, grams, weight = shingle_bags(Words(data, bounds))
                cut = int(np.searchsorted(owner, 1))
                _, x, y = np.intersect1d(grams[:cut], grams[cut:], assume_unique=True, return_indices=True)
                shared = int(np.minimum(weight[:cut][x], weight[cut:][y]).sum())
                keep.append(shared >= threshold * (int(weight.sum()) - shared))
            rows = batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))
            yield rows

    return run


def verified_links(pairs: DataFrame, texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The pairs ``a, b`` whose texts' shingle bags overlap enough.

    ``texts`` has ``id, text``. The overlap is counted on the bags themselves.
    """
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_overlaps(threshold), "a long, b long")


def _compare_blocks(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        """Links from the block's strays to texts of other classes."""
        table = table.combine_chunks()
        (_, _, data, bounds), *_ = text_chunks(table["text"], 1 << 62)
        owner, grams, weight = shingle_bags(Words(data, bounds))
        # The k-th copy of a shingle is an element of its own, so bags become sets.
        turn = np.arange(int(weight.sum())) - np.repeat(np.cumsum(weight) - weight, weight)
        codes = np.unique(mix64(np.repeat(grams, weight) + turn.astype(np.uint64)), return_inverse=True)[1]
        first = np.searchsorted(np.repeat(owner, weight), np.arange(table.num_rows + 1))
        size, ids = np.diff(first), table["id"].to_numpy()
        groups, stray = table["component"].to_numpy(), table["stray"].to_numpy(zero_copy_only=False)
        full = np.flatnonzero(~stray & (size > 0))
        held = np.concatenate([[0], np.cumsum(size[full])])
        rest = codes[np.concatenate([np.arange(first[i], first[i + 1]) for i in full] or [np.empty(0, dtype=np.int64)])]
        mine = np.zeros(codes.max(initial=0) + 1, dtype=bool)
        out = []
        for i in np.flatnonzero(stray):
            own = codes[first[i] : first[i + 1]]
            mine[own] = True
            total = np.concatenate([[0], np.cumsum(mine[rest])])
            both = total[held[1:]] - total[held[:-1]]
            mine[own] = False
            near = full[(both >= threshold * (size[i] + size[full] - both)) & (groups[full] != groups[i])]
            _, one = np.unique(groups[near], return_index=True)
            out += [(ids[i], ids[j]) for j in near[one]]
        return pa.table({"a": pa.array([x[0] for x in out], pa.int64()), "b": pa.array([x[1] for x in out], pa.int64())})

    return run


def _links_between(members: DataFrame, components: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links that join two classes whose texts share a bucket.

    Within a bucket, texts outside its largest class are strays. Strays meet the
    texts that share a bucket with the same class in blocks of bounded size.
    """
    placed = members.join(components, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts")).where("parts > 1")
    near = placed.join(mixed.select("key", F.col("top.component").alias("hall")), "key").select("hall", "id", "component").distinct()
    near = near.join(texts, "id").withColumn("bytes", F.octet_length("text") + 64).withColumn("stray", F.col("component") != F.col("hall"))
    halls = near.groupBy("hall").agg(
        F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("columns"),
        F.ceil(F.sum(F.when(F.col("stray"), F.col("bytes"))) / BLOCK_BYTES).alias("lines"),
    )
    near = near.join(halls, "hall")
    place = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    strays = near.where("stray").select("hall", place("lines").alias("line"), every("columns").alias("column"), "id", "component", "text", "stray")
    others = near.select("hall", every("lines").alias("line"), place("columns").alias("column"), "id", "component", "text", F.lit(False).alias("stray"))
    return strays.union(others).groupBy("hall", "line", "column").applyInArrow(_compare_blocks(threshold), "a long, b long")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The near-duplicate class of every document: ``<id_col>, class_id``.

    A class is a connected component of the near-duplicate relation and is named
    by its smallest id, so a document that resembles no other is its own class.

    * Texts with equal shingle bags, exact copies above all, share a class at
      once, and only the smallest id of each bag is compared further.
    * Null and empty texts and texts of white space have an empty bag: they are
      copies of each other and resemble no other text.
    * Equal ids count as one document, whatever their texts. A row with a null
      id gets the class of its copies, or null if it has none.
    * In a band's bucket, every text is compared with the bucket's most
      connected one, which is the original in a group of edited copies. Texts of
      a bucket that are still in different classes are then compared in blocks,
      so no link that could join two classes is left out.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = rows.mapInArrow(_sign, "id long, bag1 long, bag2 long, keys array<long>").checkpoint()
    bags = signed.groupBy("bag1", "bag2").agg(F.min("id").alias("first"))
    firsts = bags.where("first is not null").select(F.col("first").alias("id")).distinct()
    keys = signed.join(firsts, "id", "left_semi").select("id", F.explode("keys").alias("key")).distinct()
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = keys.join(shared, "key").checkpoint()
    degree = members.groupBy("id").agg(F.sum("members").alias("degree"))
    hubs = members.join(degree, "id").groupBy("key").agg(F.min(F.struct((-F.col("degree")).alias("d"), "id")).alias("hub"))
    stars = members.join(hubs, "key").select(F.col("hub.id").alias("a"), F.col("id").alias("b")).where("a <> b").distinct().checkpoint()
    texts = rows.join(members.select("id").distinct(), "id", "left_semi").checkpoint()
    links = verified_links(stars, texts, threshold).checkpoint()
    components = connected_components(links)

    more = _links_between(members, components, texts, threshold).checkpoint()
    if not more.isEmpty():
        components = connected_components(links.union(more))
    named = bags.join(components.toDF("first", "component"), "first", "left").select("bag1", "bag2", F.coalesce("component", "first").alias("class_id"))
    return signed.join(named, ["bag1", "bag2"]).select(F.col("id").alias(id_col), "class_id")
