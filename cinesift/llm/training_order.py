"""Token sequences written in a keyed random order that can be read from any slot.

A keyed Feistel network permutes the sequence numbers: values outside the range
are sent through it again until they land inside (cycle walking), so every
sequence gets one slot and no table of the order is needed. Each file holds a
fixed range of slots with a fixed number of bytes per sequence, so a reader
finds any slot by arithmetic and reads on sequentially.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinesift.llm.byte_bpe import SPLIT_PATTERN
from cinesift.llm.words import mix64

SEQUENCE_TOKENS = 2048
#: Sequences in a file; with the sequence length this bounds a task's memory.
FILE_SEQUENCES = 512
ROUNDS = 4


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of range(size), applied to some of its numbers."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    out = np.asarray(numbers, dtype=np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for turn in range(ROUNDS):
            seed = np.uint64(mix64(np.array([key * ROUNDS + turn], dtype=np.uint64))[0])
            left, right = right, left ^ (mix64(right ^ seed) & mask)
        out[todo] = left << shift | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def pack_ids(ids: np.ndarray) -> bytes:
    """Compressed ids, the bytes of equal weight together."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack_ids(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * count, "zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(4, count).T).view("<u4").reshape(-1)


def _sequences(rank_file, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.value.splitlines())}
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        end = np.array([max(ranks.values()) + 1], dtype=np.uint32)
        part, number, parts, held = TaskContext.get().partitionId(), 0, [], 0

        def rows(stream: np.ndarray, first: int) -> pa.RecordBatch:
            pieces = [stream[i : i + length] for i in range(0, len(stream), length)]
            packed = [pack_ids(piece) for piece in pieces]
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(pieces), pa.int64()), pa.array(range(first, first + len(pieces)), pa.int64()), pa.array(map(len, pieces), pa.int32()), pa.array(packed, pa.binary())],
                ["part", "number", "tokens", "packed"],
            )

        for batch in batches:
            for text in batch.column(0):
                parts += [coder.encode_to_numpy(text.as_py() or "", disallowed_special=()), end]
                held += len(parts[-2]) + 1
                if held >= 256 * length:
                    stream = np.concatenate(parts)
                    whole = len(stream) // length * length
                    yield rows(stream[:whole], number)
                    number, parts, held = number + whole // length, [stream[whole:]], len(stream) - whole
        if held:
            yield rows(np.concatenate(parts), number)

    return run


def token_sequences(docs: DataFrame, rank_path: str, text_col: str = "text", length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The documents' tokens as sequences: ``sequence, tokens, packed``.

    Each text is followed by the id after the last rank; a null text is that id
    alone. Sequences run on over text ends; only the last of an input partition
    may be short. ``sequence`` counts from 0 without gaps; ``packed`` holds the
    ids for :func:`unpack_ids`.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    cut = docs.select(F.col(text_col).alias("text")).mapInArrow(_sequences(ranks, length), "part long, number long, tokens int, packed binary").checkpoint()
    sizes = cut.groupBy("part").agg(F.count("*").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    # One small row per input partition, so its size is bounded by the scan's own task list.
    return cut.join(F.broadcast(starts), "part").select((F.col("start") + F.col("number")).alias("sequence"), "tokens", "packed")


def write_in_order(sequences: DataFrame, folder: str, key: int, length: int = SEQUENCE_TOKENS, width: int = 2, per_file: int = FILE_SEQUENCES) -> DataFrame:
    """Write the sequences in training order; one row per file.

    ``folder`` is a path or URI that all executors reach. A file holds the slots
    ``first_slot`` to ``first_slot + sequences - 1``, each ``length`` ids of
    ``width`` bytes, padded with the highest id. A file appears under its name
    only when complete, so a repeated task replaces it with equal bytes.
    Returns ``file, first_slot, sequences, tokens, bytes, crc32``.
    """
    size = sequences.count()
    pad = (1 << (8 * width)) - 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = permuted(batch.column(0).to_numpy(), size, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots // per_file), pa.array(slots), *batch.columns[1:]], ["file", "slot", "tokens", "packed"])

    def write(table: pa.Table) -> pa.Table:
        table = table.sort_by("slot")
        out = np.full((table.num_rows, length), pad, dtype=f"<u{width}")
        for i, (tokens, packed) in enumerate(zip(table["tokens"].to_pylist(), table["packed"])):
            ids = unpack_ids(packed.as_py(), tokens)
            if ids.max(initial=0) >= pad:
                raise ValueError(f"id {ids.max()} does not fit in {width} bytes beside the padding")
            out[i, :tokens] = ids
        number, data = table["file"][0].as_py(), out.tobytes()
        store, root = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"sequences-{number:08d}.bin"
        part = f"{root}/.{name}.{uuid4().hex}"
        with store.open_output_stream(part) as file:
            file.write(data)
        store.move(part, f"{root}/{name}")
        row = {"file": name, "first_slot": number * per_file, "sequences": table.num_rows, "tokens": sum(table["tokens"].to_pylist()), "bytes": len(data), "crc32": zlib.crc32(data)}
        return pa.Table.from_pylist([row])

    placed = sequences.mapInArrow(place, "file long, slot long, tokens int, packed binary")
    return placed.groupBy("file").applyInArrow(write, "file string, first_slot long, sequences long, tokens long, bytes long, crc32 long")


def read_from(folder: str, slot: int, count: int, length: int = SEQUENCE_TOKENS, width: int = 2, per_file: int = FILE_SEQUENCES) -> Iterator[np.ndarray]:
    """Up to ``count`` sequences from a slot on, padding included."""
    store, root = pa.fs.FileSystem.from_uri(folder)
    stride = length * width
    while count > 0:
        path = f"{root}/sequences-{slot // per_file:08d}.bin"
        if store.get_file_info(path).type == pa.fs.FileType.NotFound:
            return
        with store.open_input_file(path) as file:
            file.seek(slot % per_file * stride)
            data = file.read(min(count, per_file - slot % per_file) * stride)
        if not data:
            return
        rows = np.frombuffer(data, dtype=f"<u{width}").reshape(-1, length)
        yield from rows
        slot, count = slot + len(rows), count - len(rows)
