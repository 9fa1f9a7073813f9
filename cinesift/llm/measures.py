"""Counts that describe a text's form: words, symbols, repeats, capitals."""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np

from cinesift.llm.words import Words, gram_hashes


def _bytes_in(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _bytes_in(b"#*$%&|<>")
_CAPITALS = _bytes_in(bytes(range(ord("A"), ord("Z") + 1)))
_SMALL = _bytes_in(bytes(range(ord("a"), ord("z") + 1)))
_DIGITS = _bytes_in(b"0123456789")
_MARKS = _bytes_in(b"!?;:()[]{}=/\\@^~_+\"")
_SPACES = _bytes_in(b"\t\n\v\f\r ")
_STARTS = np.ones(256, dtype=bool)
_STARTS[0x80:0xC0] = False  # later bytes of a UTF-8 character


@lru_cache(maxsize=1)
def _letter_kinds() -> np.ndarray:
    """For every code point: 0, 1 for a letter, 2 for a capital."""
    return np.array([c.isalpha() + (c.isalpha() and c.isupper()) for c in map(chr, range(0x110000))], dtype=np.uint8)


class Measures:
    """Measures of a run of texts, each computed when first asked for.

    Every measure is an integer array with one value per text. A text without
    words has 0 everywhere, but for symbols and the like, which need no word.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def narrowed(self, keep: np.ndarray) -> Measures:
        """The measures of the kept texts alone; what is known is carried over."""
        size = np.diff(self.bounds)
        out = Measures(self.data[np.repeat(keep, size)], np.concatenate([[0], np.cumsum(size[keep])]))
        out.__dict__.update({k: v[keep] for k, v in self.__dict__.items() if k in MEASURES})
        return out

    @cached_property
    def words(self) -> Words:
        return Words(self.data, self.bounds)

    @cached_property
    def _hashes(self) -> np.ndarray:
        return self.words.hashes()

    def _count(self, table: np.ndarray) -> np.ndarray:
        return self.words.bytes_per_text(table[self.data])

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words."""
        return self._count(_STARTS & ~_SPACES)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count(_SYMBOLS)

    @cached_property
    def n_capitals(self) -> np.ndarray:
        """ASCII capitals."""
        return self._count(_CAPITALS)

    @cached_property
    def n_small(self) -> np.ndarray:
        """Lower-case ASCII letters."""
        return self._count(_SMALL)

    @cached_property
    def _kinds(self) -> np.ndarray:
        """The letter kind of the character that starts at each byte."""
        kinds = (_CAPITALS * np.uint8(2) + _SMALL)[self.data]
        at = np.flatnonzero(self.data >= 0xC0)
        if len(at):
            lead = self.data[at].astype(np.int64)
            more = 1 + (lead >= 0xE0) + (lead >= 0xF0)
            code = lead & (0x3F >> more)
            for step in (1, 2, 3):
                has = more >= step
                code[has] = code[has] << 6 | self.data[at[has] + step] & 0x3F
            kinds[at] = _letter_kinds()[code]
        return kinds

    @cached_property
    def n_letters(self) -> np.ndarray:
        """Letters of any script."""
        return self.words.bytes_per_text(self._kinds > 0)

    @cached_property
    def n_upper(self) -> np.ndarray:
        """Capitals of any script."""
        return self.words.bytes_per_text(self._kinds == 2)

    @cached_property
    def n_digits(self) -> np.ndarray:
        return self._count(_DIGITS)

    @cached_property
    def n_marks(self) -> np.ndarray:
        """Punctuation that is rare in prose."""
        return self._count(_MARKS)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Owner, start and end of the lines that hold a word."""
        breaks = np.flatnonzero(self.data == 10)
        start = np.sort(np.concatenate([self.bounds[:-1], breaks + 1]))
        owner = np.searchsorted(self.bounds[1:], start, side="right")
        # A break that ends a text opens an empty line, which has no word; an
        # empty text has one empty line of its own.
        end = np.append(start[1:], len(self.data))
        end = np.where(np.isin(end - 1, breaks) & (end > start), end - 1, end)
        solid = np.searchsorted(self.words.start, end) > np.searchsorted(self.words.start, start)
        return owner[solid], start[solid], end[solid]

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Lines that hold a word."""
        return np.bincount(self._lines[0], minlength=len(self))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines that hold a word and equal an earlier line of the text."""
        owner, start, end = self._lines
        return np.bincount(owner[~_first_seen(owner, self.words.span_hashes(start, end))], minlength=len(self))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words in three-word windows that the text holds twice or more."""
        grams, owner = gram_hashes(self._hashes, 3), self.words.owners()
        covered = np.zeros(len(owner), dtype=bool)
        if len(grams):
            whole = np.flatnonzero(owner[:-2] == owner[2:])
            keys = grams[whole] + owner[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            order = np.argsort(keys)
            same = keys[order][1:] == keys[order][:-1]
            twice = whole[order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]] if len(whole) else whole
            for step in range(3):
                covered[twice + step] = True
        return self.words.per_text(covered)

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        return np.bincount(self.words.owners()[_first_seen(self.words.owners(), self._hashes)], minlength=len(self))

    @cached_property
    def n_stutters(self) -> np.ndarray:
        """Words equal to the word before."""
        owner, same = self.words.owners(), np.zeros(len(self.words), dtype=bool)
        same[1:] = (self._hashes[1:] == self._hashes[:-1]) & (owner[1:] == owner[:-1])
        return self.words.per_text(same)


#: The names of all measures.
MEASURES = tuple(k for k, v in vars(Measures).items() if isinstance(v, cached_property) and k.startswith(("n_", "word_")))


def _first_seen(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each item is the first of its value in its text."""
    keys = hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys, kind="stable")
    first = np.ones(len(keys), dtype=bool)
    first[order[1:]] = keys[order][1:] != keys[order][:-1]
    return first
