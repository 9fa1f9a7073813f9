"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A text's fingerprint has 64 bits; each is the majority vote of the same bit in
the hashes of the text's word shingles, so texts that share most shingles get
fingerprints that differ in few bits.

To find all fingerprints within ``d`` bits of each other, they are cut into
``d // 2 + 1`` segments. Among two such fingerprints at least one segment then
differs by one bit or none. Every segment is indexed once for each of its bits,
with that bit left out, so the two meet in an equality join on a segment variant
and are checked in full there. Fewer, longer segments make these keys far more
selective than segments that must agree exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Shingles hashed at once, which bounds the memory a very long text takes.
RUN_SHINGLES = 1 << 16
#: Fingerprints on each side of a block in which a crowded bucket is compared.
BLOCK_ROWS = 4096


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer.

    ASCII capitals are lowered first. A text of fewer words than a shingle has
    one shingle of all its words; a text without words has fingerprint 0. A bit
    is set if more than half of the shingles, repeats included, have it.
    """
    words = b" ".join(text.lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, dtype=np.uint8) == 32)
    size = min(size, len(gaps) + 1)
    starts = np.concatenate([[0], gaps + 1])[: len(gaps) + 2 - size]
    ends = np.append(gaps, len(words))[size - 1 :]
    digest = xxhash.xxh64_digest
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), RUN_SHINGLES):
        spans = zip(starts[at : at + RUN_SHINGLES].tolist(), ends[at : at + RUN_SHINGLES].tolist())
        hashes = b"".join([digest(words[i:j], HASH_SEED) for i, j in spans])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64)
        # Sums of up to 255 votes fit in a byte, which is the fastest to add up.
        votes += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            marks = [fingerprint(text.as_py() or b"", size) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["id", "fingerprint"])

    return run


def text_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` of every row; a null text counts as empty."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_fingerprints(size), "id long, fingerprint long")


def segment_variants(mark: Column, max_distance: int = MAX_DISTANCE) -> Column:
    """The index keys of a fingerprint: each segment with each of its bits left out."""
    cuts = np.linspace(0, 64, max(2, max_distance // 2 + 1) + 1).round().astype(int).tolist()
    keys = []
    for low, high in zip(cuts, cuts[1:]):
        segment = F.shiftrightunsigned(mark, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        keys += [
            segment.bitwiseAND(F.lit(~(1 << bit))).bitwiseOR(F.lit((low + bit) << 32))
            for bit in range(high - low)
        ]
    return F.array(*keys)


def keyed_variants(rows: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each fingerprint's row once for each of its index keys, as ``key``.

    A few rows become many keys here, so the rows are dealt out evenly first.
    Spark goes by the size of those few rows and would broadcast all their keys,
    which the driver cannot hold, so joins with them are merge joins.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks).withColumn("key", F.explode(segment_variants(F.col("fingerprint"), max_distance))).hint("merge")


def _apart(a: str, b: str) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _meetings(near: DataFrame, own: Column, every: Column) -> DataFrame:
    """Pairs of a stray and another member of its bucket.

    In a bucket of several blocks, a stray stands in its own line in every
    column, and the others stand in every line in their own column.
    """
    strays = near.where("stray").select("key", own.alias("line"), every.alias("column"), F.col("fingerprint").alias("a"), F.col("component").alias("from"))
    others = near.select("key", every.alias("line"), own.alias("column"), F.col("fingerprint").alias("b"), F.col("component").alias("to"))
    return strays.join(others, ["key", "line", "column"]).drop("key", "line", "column")


def fingerprint_components(marks: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Connected components of fingerprints at most ``max_distance`` bits apart.

    ``marks`` has distinct ``fingerprint`` and their number of ``copies``. Returns
    ``fingerprint, component`` (a fingerprint of the component) of all that have
    a link.

    In each bucket of equal keys all fingerprints are first compared with one of
    them, the one with most copies. That joins most of a crowd of edited copies
    at linear cost. Fingerprints of a bucket that are then still in another
    component than this centre meet the rest of the bucket, in blocks of bounded
    size, so no link between components is missed and no pair within one is written.
    """
    centre = F.max(F.struct("copies", "fingerprint", "component")).alias("centre")
    keys = keyed_variants(marks.withColumn("component", F.col("fingerprint")), max_distance)
    centres = keys.groupBy("key").agg(centre, F.count("*").alias("members")).where("members > 1")
    stars = keys.select("key", "fingerprint").join(centres.select("key", F.col("centre.fingerprint").alias("hub")), "key")
    links = stars.where((F.col("fingerprint") != F.col("hub")) & (_apart("fingerprint", "hub") <= max_distance))
    links = links.select(F.col("fingerprint").alias("a"), F.col("hub").alias("b")).distinct().checkpoint()
    components = connected_components(links).toDF("fingerprint", "component")

    placed = marks.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")).checkpoint()
    keys = keyed_variants(placed, max_distance)
    mixed = (
        keys.groupBy("key")
        .agg(centre, F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("members > 2 and low < high")
        .select("key", "centre", F.ceil(F.col("members") / block_rows).alias("blocks"))
    )
    near = keys.select("key", "fingerprint", "component").join(mixed, "key").where(F.col("fingerprint") != F.col("centre.fingerprint"))
    near = near.select("key", "fingerprint", "component", "blocks", (F.col("component") != F.col("centre.component")).alias("stray")).checkpoint()
    met = _meetings(near.where("blocks = 1"), F.lit(0), F.lit(0)).union(
        _meetings(near.where("blocks > 1"), F.pmod(F.xxhash64("fingerprint"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    met = met.where((F.col("from") != F.col("to")) & (_apart("a", "b") <= max_distance))
    more = met.select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b")).distinct().checkpoint()
    if more.isEmpty():
        return components
    joined = connected_components(more).toDF("component", "joined")
    return placed.join(joined, "component", "left").select("fingerprint", F.coalesce("joined", "component").alias("component"))


def fingerprint_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Every document's fingerprint and class: ``<id_col>, fingerprint, component_id``.

    Two documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; a class is a connected component and is named by its
    smallest id. ``fingerprint`` is written as 16 hexadecimal digits.

    * Null and empty texts and texts of white space have fingerprint 0 and are
      linked like any other.
    * Repeated rows stay, each with the class of its fingerprint. Rows with a
      null id get a class as well; it is null if no row of the class has an id.
    """
    signed = text_fingerprints(docs, id_col, text_col, size).checkpoint()
    marks = signed.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    components = fingerprint_components(marks.select("fingerprint", "copies"), max_distance)
    placed = marks.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "component").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
