"""Removal of passages that an earlier document already holds.

A window is 50 consecutive words of one document. A word goes if a window that
covers it also occurs in a document with a smaller id.

1. Of equal texts, all but the first go whole if they have a window at all; only
   the first is searched. Every window has an anchor, its 25-word phrase with the smallest hash, so
   equal windows have equal anchors. Anchors of a single document end there.
2. Windows with a shared anchor are matched by hash, which confirms the passages
   that recur and the first document of each.
3. The passages are dealt into shards. Each shard compiles phrases of its
   passages, one for every 43 words, into an Aho-Corasick automaton; any window
   of a passage holds one of them. The documents that share a window with the
   shard stream through it, and each phrase found is extended, word by word, to
   the longest equal stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinesift.llm.words import Words, gram_hashes, text_chunks

WINDOW_WORDS = 50
ANCHOR_WORDS = 25
PHRASE_WORDS = 8
PHRASE_STEP = WINDOW_WORDS - PHRASE_WORDS + 1
#: Windows of the passages in a shard, and text of the documents that stream through one copy of it.
SHARD_WINDOWS, SHARD_BYTES = 1 << 18, 1 << 21
#: Texts, anchors or windows whose rows are dealt into groups, and the rows in a group.
FREQUENT_KEYS = 4096
GROUP_ROWS = 10_000
#: The end of a stretch that covers any text.
WHOLE = 1 << 40
SALT = np.uint64(0x9E3779B97F4A7C15)


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    step = 1
    while 2 * step <= size:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: -(size - step)], values[size - step :]) if size > step else values


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, position among all words, hash and anchor of each window."""
    hashes, owner = words.hashes(), words.owners()
    if len(hashes) < WINDOW_WORDS:
        none = np.empty(0, dtype=np.uint64)
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), none, none
    at = np.flatnonzero(owner[: 1 - WINDOW_WORDS] == owner[WINDOW_WORDS - 1 :])
    anchors = _sliding_min(gram_hashes(hashes, ANCHOR_WORDS), WINDOW_WORDS - ANCHOR_WORDS + 1)
    return owner[at], at, gram_hashes(hashes, WINDOW_WORDS)[at], anchors[at]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop, data, bounds in text_chunks(batch.column("text")):
            owner, _, _, anchor = _windows(Words(data, bounds))
            _, one = np.unique(anchor + owner.astype(np.uint64) * SALT, return_index=True)
            one.sort()  # texts in turn again
            texts, counts = np.unique(owner[one], return_counts=True)
            rows, ends = pa.array(texts + start), pa.array(np.cumsum([0, *counts]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(anchor[one].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(rows), batch.column("v").take(rows), lists], ["id", "v", "anchors"])


def _shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("anchors")
        for start, stop, data, bounds in text_chunks(batch.column("text")):
            words = Words(data, bounds)
            owner, at, windows, anchor = _windows(words)
            part = lists.slice(start, stop - start)
            known = part.flatten().to_numpy().view(np.uint64)
            holder = np.repeat(np.arange(stop - start), part.value_lengths().to_numpy()).astype(np.uint64)
            near = np.isin(anchor + owner.astype(np.uint64) * SALT, known + holder * SALT)
            owner, place = owner[near], (at - words.first[owner])[near]
            rows = pa.array(owner + start)
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows[near].view(np.int64)), batch.column("id").take(rows), batch.column("v").take(rows), pa.array(place.astype(np.int32))],
                ["window", "id", "v", "place"],
            )


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of text under each run of window places."""
    for batch in batches:
        out = []
        for key, text, places in zip(batch.column("id").to_pylist(), batch.column("text"), batch.column("places")):
            data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
            words = Words(data, np.array([0, len(data)]))
            at = np.unique(places.values.to_numpy())
            for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1):
                out.append((key, data[words.start[run[0]] : words.end[run[-1] + WINDOW_WORDS - 1]].tobytes().decode()))
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.string())], ["owner", "passage"])


def _equal_stretch(a: np.ndarray, i: int, b: np.ndarray, j: int) -> tuple[int, int]:
    """How far a and b agree before and from positions i and j."""

    def run(x: np.ndarray, y: np.ndarray) -> int:
        size, step = min(len(x), len(y)), 64
        done = 0
        while done < size:
            differs = np.flatnonzero(x[done : min(size, done + step)] != y[done : min(size, done + step)])
            if len(differs):
                return done + int(differs[0])
            done, step = done + step, 2 * step
        return size

    return run(a[:i][::-1], b[:j][::-1]), run(a[i:], b[j:])


class PassageFinder:
    """An automaton over passages that finds every window they share with a text."""

    def __init__(self, owners: list[int], passages: list[str]):
        self.codes: dict[str, int] = {}
        self.owners, self.passages = owners, []
        phrases: dict[str, list[tuple[int, int]]] = {}
        for number, passage in enumerate(passages):
            words = split_words(passage)
            self.passages.append(self._coded(words))
            for at in range(0, len(words) - PHRASE_WORDS + 1, PHRASE_STEP):
                phrases.setdefault(f" {' '.join(words[at : at + PHRASE_WORDS])} ", []).append((number, at))
        self.automaton = ahocorasick.Automaton()
        for phrase, places in phrases.items():
            self.automaton.add_word(phrase, places)
        self.automaton.make_automaton()

    def _coded(self, words: list[str]) -> np.ndarray:
        codes = self.codes
        return np.fromiter((codes.setdefault(word, len(codes)) for word in words), dtype=np.int64, count=len(words))

    def covered(self, key: int, text: str) -> np.ndarray:
        """For each word, whether a window over it occurs in a passage of a smaller id."""
        words = split_words(text)
        out = np.zeros(len(words), dtype=bool)
        if not len(self.automaton) or len(words) < WINDOW_WORDS:
            return out
        coded = np.array([self.codes.get(word, -1) for word in words])
        # The blank before each word, in the string that the automaton reads.
        blanks = np.cumsum([0, *(len(word) + 1 for word in words)])
        for last, places in self.automaton.iter(f" {' '.join(words)} "):
            at = int(np.searchsorted(blanks, last)) - PHRASE_WORDS
            # Every window with this phrase lies in this stretch.
            if out[max(0, at - PHRASE_STEP + 1) : at + WINDOW_WORDS].all():
                continue
            for number, place in places:
                if self.owners[number] < key:
                    before, after = _equal_stretch(coded, at, self.passages[number], place)
                    if before + after >= WINDOW_WORDS:
                        out[at - before : at + after] = True
        return out


def split_words(text: str) -> list[str]:
    """Words between spaces, tabs and line ends, unchanged."""
    return [word for word in text.translate(_TO_BLANK).split(" ") if word]


_TO_BLANK = dict.fromkeys(range(9, 14), " ")


def _find(passages: pa.Table, docs: pa.Table) -> pa.Table:
    finder = PassageFinder(passages["owner"].to_pylist(), passages["passage"].to_pylist())
    rows = []
    for key, v, text in zip(docs["id"].to_pylist(), docs["v"].to_pylist(), docs["text"]):
        flags = np.concatenate([[0], finder.covered(key, text.as_py()).astype(np.int8), [0]])
        edges = np.flatnonzero(np.diff(flags))
        if len(edges):
            rows.append({"id": key, "v": v, "edges": edges.tolist()})
    return pa.Table.from_pylist(rows, schema=pa.schema({"id": pa.int64(), "v": pa.int64(), "edges": pa.list_(pa.int64())}))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges, texts, counts, removed = batch.column("edges").to_pylist(), [], [], []
        for start, stop, data, bounds in text_chunks(batch.column("text")):
            words = Words(data, bounds)
            counts += words.counts.tolist()
            for i in range(start, stop):
                if not edges[i]:
                    removed.append(0)
                    texts.append(batch.column("text")[i].as_py())
                    continue
                own = slice(words.first[i - start], words.first[i - start + 1])
                gone = np.zeros(own.stop - own.start, dtype=bool)
                for a, b in zip(edges[i][::2], edges[i][1::2]) if len(gone) >= WINDOW_WORDS else ():
                    gone[a:b] = True
                # A removed word goes with the white space after it.
                ends = np.append(words.start[own][1:], bounds[i - start + 1])
                mark = np.zeros(bounds[i - start + 1] - bounds[i - start] + 1, dtype=np.int8)
                np.add.at(mark, words.start[own][gone] - bounds[i - start], 1)
                np.add.at(mark, ends[gone] - bounds[i - start], -1)
                stay = np.cumsum(mark[:-1]) == 0
                texts.append(data[bounds[i - start] : bounds[i - start + 1]][stay].tobytes().decode())
                removed.append(int(gone.sum()))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], ["row", "text", "n_words", "n_removed"])


def _join_frequent(rows: DataFrame, keys: DataFrame, *key: str) -> DataFrame:
    """Join ``rows`` to ``keys``, which has one row and a row count ``n`` for each key.

    The most frequent keys are known to all tasks (at most ``FREQUENT_KEYS``
    small rows). Their rows are dealt by id into groups, each of which meets a
    copy of the key, so no task gets all rows of a common passage or text.
    """
    frequent = keys.where(F.col("n") > GROUP_ROWS).orderBy(F.desc("n")).limit(FREQUENT_KEYS).select(*key, F.ceil(F.col("n") / GROUP_ROWS).alias("groups")).checkpoint()
    groups = F.coalesce("groups", F.lit(1).cast("long"))
    dealt = rows.join(F.broadcast(frequent), [*key], "left").withColumn("group", F.pmod(F.xxhash64("id"), groups)).drop("groups")
    copied = keys.join(F.broadcast(frequent), [*key], "left").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), groups - 1))).drop("groups", "n")
    return dealt.join(copied, [*key, "group"]).drop("group")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row without repeated passages, and its ``n_words`` and ``n_removed``.

    Columns of those two names are replaced; all others stay as they are.
    The text keeps its white space and is unchanged if nothing was removed; null
    stays null. Rows with equal ids are one document for "smaller id", and each
    is judged on its own text. Rows with a null id are left as they are and
    remove nothing. Windows are judged on the input, not on what is left.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("v"), F.col(text_col).alias("text"))
    real = rows.where("id is not null and text is not null")
    # Of equal texts only the first is searched: all windows of the others start in it.
    keys = real.select("id", "v", F.crc32(F.col("text").cast("binary")).alias("crc")).distinct().checkpoint()
    firsts = keys.groupBy("v", "crc").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    copies = _join_frequent(keys, firsts, "v", "crc").where("id > first").select("id", "v", F.array(F.lit(0), F.lit(WHOLE)).cast("array<long>").alias("edges"))
    anchors = real.mapInArrow(_anchors, "id long, v long, anchors array<long>").join(copies.select("id", "v"), ["id", "v"], "left_anti").checkpoint()
    anchors = anchors.select("id", "v", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n")).where("low < high").select("anchor", "n").checkpoint()
    held = _join_frequent(anchors, shared, "anchor").groupBy("id", "v").agg(F.collect_set("anchor").alias("anchors"))
    texts = real.join(held, ["id", "v"]).dropDuplicates(["id", "v"]).checkpoint()

    windows = texts.mapInArrow(_shared_windows, "window long, id long, v long, place int")
    owners = windows.groupBy("window").agg(F.min("id").alias("owner"), F.max("id").alias("high"), F.count("*").alias("n")).where("owner < high").select("window", "owner", "n").checkpoint()
    recurring = _join_frequent(windows, owners, "window").select("id", "v", "owner", F.when(F.col("id") == F.col("owner"), F.col("place")).alias("place"))
    # One row for each document and owner; the places only matter where they are the same.
    met = recurring.groupBy("id", "v", "owner").agg(F.collect_list("place").alias("places")).checkpoint()

    texts = texts.select("id", "v", "text")
    # Passages and visits are parts of one query, so the texts are shuffled once for both.
    passages = met.where("id = owner").join(texts, ["id", "v"]).select("id", "text", "places").mapInArrow(_passages, "owner long, passage string")
    total = met.where("id = owner").agg(F.sum(F.size("places"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("owner"), F.lit(total // SHARD_WINDOWS + 1)).alias("shard")
    visitors = met.where("id > owner").select("id", "v", shard).distinct()
    sizes = texts.select("id", "v", F.octet_length("text").alias("size"))
    loads = visitors.join(sizes, ["id", "v"]).groupBy("shard").agg(F.ceil(F.sum("size") / SHARD_BYTES).alias("lanes")).checkpoint()
    visits = visitors.join(texts, ["id", "v"])
    visits = visits.join(loads, "shard").select("shard", F.pmod(F.xxhash64("id", "v", F.lit("lane")), "lanes").alias("lane"), "id", "v", "text")
    spread = loads.select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lanes") - 1)).alias("lane"))
    sent = passages.select("owner", "passage", shard).join(spread, "shard")
    found = (
        sent.groupBy("shard", "lane")
        .cogroup(visits.groupBy("shard", "lane"))
        .applyInArrow(_find, "id long, v long, edges array<long>")
        .union(copies)
        .groupBy("id", "v")
        .agg(F.flatten(F.collect_list("edges")).alias("edges"))
    )
    others = [name for name in docs.columns if name not in (text_col, "n_words", "n_removed")]
    whole = docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("v"), F.col(text_col).alias("text"), F.struct(*[F.col(f"`{name}`") for name in others]).alias("row")
    )
    marked = whole.join(found, ["id", "v"], "left").select("row", "text", "edges")
    schema = StructType([marked.schema["row"], *StructType.fromDDL("text string, n_words long, n_removed long")])
    cut = marked.mapInArrow(_cut, schema)
    kept = {name: F.col("row")[name].alias(name) for name in others} | {text_col: F.col("text").alias(text_col)}
    return cut.select(*[kept[name] for name in docs.columns if name in kept], "n_words", "n_removed")
