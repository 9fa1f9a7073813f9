"""Byte-level BPE encoding and decoding by a bucketed rank queue.

A piece's adjacent token pairs wait in one bucket per merge rank. A hierarchical
bitmap marks the ranks with a waiting pair, so the next merge is found by a few
find-first-set steps, however long the piece is. Tokens form a linked list; a
pair that a merge has changed stays in its old bucket and is skipped when met.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Unicode white space.
_S = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: The pattern that splits a text into pieces, each encoded by itself.
SPLIT_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
#: Runs that no piece crosses: they repeat in a corpus, so their ids are kept.
_RUNS = re.compile(rf" ?[^{_S}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
_PIECES = regex.compile(SPLIT_PATTERN)

#: Runs in one generation of a task's memory (there are two), and the longest such run.
CACHED_RUNS = 350_000
CACHED_PIECES = 600_000
CACHED_LENGTH = 64

class ByteBPE:
    """An encoder and decoder for the lines of a rank file (base64 token, rank)."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        # One bucket per rank; a bit of a low word marks a rank whose bucket is
        # not empty, a bit of the top word a low word that is not zero.
        self.buckets: list[list[int]] = [[] for _ in range(max(self.tokens) + 1)]
        self.low = [0] * ((max(self.tokens) >> 8) + 1)
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.runs: dict[str, bytes] = {}
        self.older_runs: dict[str, bytes] = {}

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece: lowest rank first, leftmost first among equals."""
        get, size = self.ranks.get, len(piece)
        if (whole := get(piece)) is not None:
            return [whole]
        buckets, low, longest, top = self.buckets, self.low, self.longest, 0
        after, before = list(range(1, size + 1)), list(range(-1, size))
        waiting = [get(piece[i : i + 2], -1) for i in range(size)]  # each position's rank in the queue
        waiting[-1] = -1
        for i, rank in enumerate(waiting):
            if rank >= 0:
                if not (bucket := buckets[rank]):
                    low[rank >> 8] |= 1 << (rank & 255)
                    top |= 1 << (rank >> 8)
                bucket.append(i)  # in order, so the bucket is a heap
        while top:
            word = (top & -top).bit_length() - 1
            bits = low[word]
            rank = word << 8 | (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            left = heappop(bucket)
            if not bucket:
                low[word] = bits = bits & (bits - 1)
                if not bits:
                    top &= top - 1
            if waiting[left] != rank:
                continue  # a merge has changed this pair
            gone = after[left]
            middle = after[left] = after[gone]
            before[middle] = left
            waiting[gone] = -1
            # The merged token has a new pair with its right and left neighbour.
            for start, stop in ((left, after[middle] if middle < size else 0), (before[left], middle)):
                if start < 0:
                    continue
                rank = get(piece[start:stop], -1) if 0 < stop - start <= longest else -1
                waiting[start] = rank
                if rank >= 0:
                    if not (bucket := buckets[rank]):
                        low[rank >> 8] |= 1 << (rank & 255)
                        top |= 1 << (rank >> 8)
                    heappush(bucket, start)
        out, i = [], 0
        while i < size:
            out.append(get(piece[i : after[i]]))
            i = after[i]
        return out

    def _encode_run(self, run: str) -> bytes:
        if (packed := self.older_runs.get(run)) is None:
            ids: list[int] = []
            for piece in _PIECES.findall(run):
                if (known := self.pieces.get(piece)) is None:
                    known = tuple(self.encode_piece(piece.encode()))
                    if len(piece) <= CACHED_LENGTH:
                        if len(self.pieces) >= CACHED_PIECES:
                            self.pieces.clear()
                        self.pieces[piece] = known
                ids += known
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(run) <= CACHED_LENGTH:
            if len(self.runs) >= CACHED_RUNS:
                self.older_runs, self.runs = self.runs, {}
            self.runs[run] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        encode = self._encode_run
        return b"".join([self.runs.get(run) or encode(run) for run in _RUNS.findall(text)])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> ByteBPE:
    """One codec per task process, so known runs serve all its tasks."""
    return ByteBPE(rank_file)


def encode_texts(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, ids``: every row's id and its whole text's token ids.

    ``ids`` is binary, little-endian unsigned 32-bit. A null text counts as
    empty and has no ids. Rows stay as they are: repeated ones are encoded
    again. The rank file, whose size the vocabulary bounds, is read here and
    sent to the tasks.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [bpe.encode(text.as_py() or "") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, rank_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``<id_col>, ids, decoded``: the bytes of packed ids (null: none)."""
    with open(rank_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [bpe.decode(ids.as_py() or b"") for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.binary())], ["id", "ids", "decoded"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary, decoded binary").withColumnRenamed("id", id_col)
