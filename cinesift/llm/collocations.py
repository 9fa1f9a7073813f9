"""Phrases whose words occur together more often than chance explains.

Counting works on a prefix-free parse of the corpus. A window of four words whose
hash hits a fixed pattern ends one chunk and begins the next, so chunks overlap
by that window, and equal passages are cut into equal chunks wherever they stand.
The corpus then is a dictionary of distinct chunks with their frequencies, and a
phrase is counted once per distinct chunk, times the chunk's frequency. Phrases
that begin in a chunk's last four words belong to the next chunk.

A phrase is frequent only if all pairs of words within it are. Pairs are therefore
counted first, by a hash of 40 bits or more instead of their text, and phrases only
where all pairs are frequent, which a bitmap of fixed size tells. It may let an
infrequent phrase through, never stop a frequent one; exact counts decide in the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.llm.folders import new_folder
from cinesift.llm.words import Words, gram_hashes, text_chunks

MAX_WORDS = 5
MIN_COUNT = 100
KEPT_PER_PART = 2000
#: One window in this many ends a chunk.
CHUNK_WORDS = 32
#: Bits of the bitmap of frequent pairs, 8 MB, whatever the size of the corpus.
SIEVE_BITS = 1 << 26
#: Pairs that a task counts before it sends them on, and expects in a range of hashes.
PAIRS_AT_ONCE, PAIRS_PER_RANGE = 1 << 21, 1 << 24

_BREAKS = re.compile(rb"[.,;:!?\x0A-\x0D]+")
#: Stands for a break between pieces; no word can hold it.
_BREAK = b"."


def _parse(window: int, chunk_words: int):
    ending = b" " + b" ".join([_BREAK] * window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, *_ in text_chunks(batch.column(1)):
                texts = batch.column(1).slice(start, stop - start).cast(pa.large_binary())
                plain = [b" ".join(_BREAKS.sub(b" . ", text.as_py() or b"").lower().split()) for text in texts]
                plain = [text + ending if text else text for text in plain]
                data = np.frombuffer(b"".join(plain), dtype=np.uint8)
                words = Words(data, np.cumsum([0, *map(len, plain)]))
                marks = gram_hashes(words.hashes(), window) % np.uint64(chunk_words) == 0
                owner = words.owners()
                cut = np.zeros(len(words), dtype=bool)
                cut[: len(marks)] = marks
                # The last window of a text, all breaks, ends its last chunk and begins none.
                full = words.counts > 0
                last = np.repeat(words.first[1:], words.counts) - window
                cut &= np.arange(len(words)) < last
                cut[words.first[:-1][full]] = True
                at = np.flatnonzero(cut)
                end = np.append(at[1:], 0)
                final = np.append(owner[at[1:]] != owner[at[:-1]], True)[: len(at)]
                end = np.where(final, last[at], end[: len(at)]) + window - 1
                raw = data.tobytes()
                chunks = [raw[i:j] for i, j in zip(words.start[at].tolist(), words.end[end].tolist())]
                lang = batch.column(0).slice(start, stop - start).take(pa.array(owner[at]))
                yield pa.RecordBatch.from_arrays([lang, pa.array(chunks, pa.binary()).cast(pa.string())], ["part", "chunk"])

    return run


def chunk_dictionary(texts: DataFrame, max_words: int = MAX_WORDS, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """``part, chunk, n``: the distinct chunks of ``part, text`` and how often each occurs.

    A chunk holds lower-case words with one space between them; a full stop of its
    own stands for a break. The last ``max_words - 1`` words open the next chunk.
    """
    chunks = texts.select("part", "text").mapInArrow(_parse(max_words - 1, chunk_words), "part string, chunk string")
    return chunks.groupBy("part", "chunk").agg(F.count("*").alias("n"))


def _spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The strings between byte positions of one buffer."""
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)])
    take = np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[take])])


def _owned(words: Words, window: int) -> np.ndarray:
    """Words at which this chunk's phrases begin; the last window is the next chunk's."""
    return np.arange(len(words)) < np.repeat(words.first[1:], words.counts) - window


def _count_pairs(window: int, range_bits: int):
    """Counts of pairs by hash, as arrays for each range of hashes."""

    def packed(hashes: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        found, place = np.unique(np.concatenate(hashes) >> np.uint64(32 - range_bits), return_inverse=True)
        total = np.minimum(np.bincount(place, weights=np.concatenate(counts)), 2**31).astype("<u4")
        ends = np.searchsorted(found >> np.uint64(32), np.arange((1 << range_bits) + 1, dtype=np.uint64))
        keys, used = found.astype("<u4"), np.flatnonzero(np.diff(ends))
        parts = [[x[ends[i] : ends[i + 1]].tobytes() for i in used] for x in (keys, total)]
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), *(pa.array(x, pa.binary()) for x in parts)], ["range", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, held = [], [], 0
        for batch in batches:
            weight = batch.column("n").to_numpy()
            for start, _, data, bounds in text_chunks(batch.column("chunk")):
                words = Words(data, bounds)
                free = data[words.start] != _BREAK[0]
                at = np.flatnonzero(_owned(words, window)[:-1] & free[:-1] & free[1:])
                hashes.append(gram_hashes(words.hashes(), 2)[at])
                counts.append(weight[words.owners()[at] + start])
                held += len(at)
                if held >= PAIRS_AT_ONCE:
                    yield packed(hashes, counts)
                    hashes, counts, held = [], [], 0
        if held:
            yield packed(hashes, counts)

    return run


def _frequent_slots(min_count: int, range_bits: int, bits: int):
    """Places in the bitmap of the hashes that the whole corpus has often enough."""

    def run(group: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(group[name].to_pylist()), dtype="<u4") for name in ("keys", "counts"))
        found, place = np.unique(keys, return_inverse=True)
        often = found[np.bincount(place, weights=counts) >= min_count].astype(np.int64)
        slots = (group["range"][0].as_py() << 32 | often) >> (range_bits + 32 - (bits.bit_length() - 1))
        return pa.table({"slot": pa.array(np.unique(slots), pa.int64())})

    return run


def frequent_pairs(chunks: DataFrame, max_words: int, min_count: int, bits: int = SIEVE_BITS) -> bytes:
    """Bitmap of the first bits of all frequent pairs' hashes, put together from slices of 32,768 bits."""
    ranges = max(chunks.count() * CHUNK_WORDS // PAIRS_PER_RANGE, 1 << 8)
    range_bits = min((ranges - 1).bit_length(), 32)
    counted = chunks.select("chunk", "n").mapInArrow(_count_pairs(max_words - 1, range_bits), "range long, keys binary, counts binary")
    slots = counted.groupBy("range").applyInArrow(_frequent_slots(min_count, range_bits, bits), "slot long")
    parts = slots.groupBy(F.shiftright("slot", 15).alias("slice")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bitmap"))
    out = bytearray(bits // 8)
    for row in parts.collect():  # 4 KB a slice, so never more than the bitmap
        out[row["slice"] * 4096 : (row["slice"] + 1) * 4096] = row["bitmap"]
    return bytes(out)


def _count(sizes: tuple[int, ...], window: int, pairs):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.frombuffer(pairs.value, dtype=np.uint8) if pairs else None
        for batch in batches:
            for start, _, data, bounds in text_chunks(batch.column("chunk")):
                words = Words(data, bounds)
                owner, owned = words.owners(), _owned(words, window)
                free = data[words.start] != _BREAK[0]
                if pairs:
                    slots = (gram_hashes(words.hashes(), 2) >> np.uint64(64 - (len(frequent) * 8 - 1).bit_length())).astype(np.int64)
                    passed = frequent[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1
                for size in sizes:
                    n = max(len(words) - size + 1, 0)
                    keep = owned[:n].copy()
                    for step in range(size):
                        keep &= free[step : step + n]
                    for step in range(size - 1 if pairs else 0):
                        keep &= passed[step : step + n]
                    at = np.flatnonzero(keep)
                    phrases = _spans(data, words.start[at], words.end[at + size - 1])
                    rows = pa.array(owner[at] + start)
                    counted = pa.table({"part": batch.column("part").take(rows), "phrase": phrases, "n": batch.column("n").take(rows)})
                    counted = counted.group_by(["part", "phrase"]).aggregate([("n", "sum")])
                    columns = [counted["part"], counted["phrase"].cast(pa.string()), counted["n_sum"], pa.array(np.full(len(counted), size, dtype=np.int32))]
                    yield from pa.table(columns, ["part", "phrase", "n", "words"]).to_batches()

    return run


def count_phrases(chunks: DataFrame, sizes: tuple[int, ...], max_words: int = MAX_WORDS, pairs: bytes | None = None) -> DataFrame:
    """``part, phrase, a, words``: how often each phrase of the given sizes occurs.

    Given the bitmap ``pairs``, phrases with an infrequent pair are left out, but for a few.
    """
    shared = chunks.sparkSession.sparkContext.broadcast(pairs) if pairs else None
    counted = chunks.mapInArrow(_count(sizes, max_words - 1, shared), "part string, phrase string, n long, words int")
    return counted.groupBy("part", "phrase").agg(F.sum("n").alias("a"), F.first("words").alias("words"))


def frequent_phrases(chunks: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, bits: int = SIEVE_BITS) -> tuple[DataFrame, DataFrame]:
    """All phrases that occur ``min_count`` times, and the number of words per part."""
    often = F.col("a") >= min_count
    words = count_phrases(chunks, (1,), max_words).checkpoint()
    pairs = frequent_pairs(chunks, max_words, min_count, bits)
    longer = count_phrases(chunks, tuple(range(2, max_words + 1)), max_words, pairs).where(often).checkpoint()
    return words.where(often).union(longer), words.groupBy("part").agg(F.sum("a").alias("n"))


def _cut_scores(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """The lowest-scoring cut of every phrase of two words or more."""
    words = F.split("phrase", " ")
    cuts = phrases.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", F.array_join(F.slice(words, 1, F.col("k")), " "))
    cuts = cuts.withColumn("right", F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " "))
    counts = lambda side, name: phrases.select("part", F.col("phrase").alias(side), F.col("a").alias(name))
    cuts = cuts.join(counts("left", "l"), ["part", "left"]).join(counts("right", "r"), ["part", "right"]).join(totals, "part")
    # The products may pass 64 bits, so they are taken as decimals.
    score = F.expr("(cast(1000 * a as decimal(19,0)) * cast(n as decimal(18,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    best = cuts.withColumn("score", score).groupBy("part", "phrase", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return best.select("part", "phrase", "words", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(
    docs: DataFrame,
    part_col: str = "lang",
    text_col: str = "text",
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    keep: int = KEPT_PER_PART,
    chunk_words: int = CHUNK_WORDS,
) -> DataFrame:
    """The strongest phrases of each part: ``part, rank, phrase, a, l, r, n, score``.

    Texts are cut at ``. , ; : ! ?`` and line ends, ASCII capitals are lowered, and
    a phrase is 2 to ``max_words`` words in a row. It occurs ``a`` times among the
    part's ``n`` words; at its weakest cut, its halves occur ``l`` and ``r`` times,
    and ``score`` is 1000 times the ratio of ``a`` to what chance would give,
    rounded down. A phrase that occurs only within a longer frequent one is left
    out.

    * A null part is named ``und``. Null and empty texts hold no words, and
      repeated rows count each time.
    * Equal scores rank by ``a``, then by the phrase's bytes.

    The dictionary of chunks is written to a new folder in the checkpoint folder.
    """
    texts = docs.select(F.coalesce(F.col(part_col), F.lit("und")).alias("part"), F.col(text_col).alias("text"))
    spark = docs.sparkSession
    path = new_folder(spark, "phrases")
    chunk_dictionary(texts, max_words, chunk_words).write.parquet(path)
    chunks = spark.read.schema("part string, chunk string, n long").parquet(path)
    phrases, totals = frequent_phrases(chunks, max_words, min_count)
    spans = [(at, size) for size in range(2, max_words) for at in range(1, max_words - size + 2)]
    words = F.split("phrase", " ")
    inner = F.array(*[F.when(F.lit(at + size - 1) <= F.col("words"), F.array_join(F.slice(words, at, size), " ")) for at, size in spans])
    inner = phrases.where("words > 2").select("part", "a", "phrase", F.explode(inner).alias("held")).where("held <> phrase")
    inner = inner.groupBy("part", F.col("held").alias("phrase")).agg(F.max("a").alias("within"))
    free = _cut_scores(phrases, totals).join(inner, ["part", "phrase"], "left").where("within is null or within < a")
    order = Window.partitionBy("part").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return ranked.select("part", "rank", "phrase", "a", "l", "r", "n", "score")
