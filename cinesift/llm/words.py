"""Words of many texts at once, as NumPy arrays over an Arrow batch.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, so words can be found on the UTF-8 bytes
without decoding them. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

#: Text handled at once, in bytes; a longer single text is handled whole.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 3
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, size=256, dtype=np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    size = 1 << bits
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(20, int(size).bit_length()))


class Words:
    """The words of a run of texts.

    ``data`` holds the texts' bytes, ``bounds`` each text's first byte (and the
    end), ``start`` and ``end`` each word's bytes, and ``first`` each text's
    first word (and the end).
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        solid = np.empty(len(data) + 2, dtype=bool)
        solid[0] = solid[-1] = False
        np.logical_not(_SPACE[data], out=solid[1:-1])
        opens = solid[1:-1] & ~solid[:-2]
        closes = solid[1:-1] & ~solid[2:]
        inner = bounds[:-1][bounds[:-1] < len(data)]
        opens[inner] = solid[1:-1][inner]
        inner = bounds[1:][bounds[1:] > 0] - 1
        closes[inner] = solid[1:-1][inner]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, bounds)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    @cached_property
    def _total(self) -> np.ndarray:
        up, _ = powers(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * up[: len(self.data)], out=total[1:])
        return total

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, alike in every batch."""
        return mix64((self._total[end] - self._total[start]) * powers(len(self.data) + 1)[1][start])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.span_hashes(self.start, self.end)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of one value per word over each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.first[1:]] - total[self.first[:-1]]

    def bytes_per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes in each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive word hashes from each position on.

    The last ``size - 1`` positions have no full gram and are left out; texts
    are not kept apart, which is the caller's task.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    up, down = powers(len(words) + 1)
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[: len(words)], out=total[1:])
    return mix64((total[size:] - total[:n]) * down[:n])


def text_chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``size`` bytes.

    Yields the first row, the row after the last, the run's bytes and each
    text's bounds in them.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        yield at, to, whole[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to
