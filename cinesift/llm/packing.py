"""Packing of documents into training windows with lexically related neighbours.

1. Documents become token ids, in a table. The number of documents that hold each
   term is counted over all of them.
2. Each document is compared with the same few reference documents. Like documents
   have the same nearest references in the same order, so a sort by that order
   brings them together, wherever they were in the input. Ranges of the sorted
   table are the shards of the index.
3. A task reads its shard in pools of bounded size and builds a BM25 index over
   each. The longest unused document seeds a window, and the unused documents most
   relevant to it fill it. The last one is cut where the window ends, and its rest
   stays unused, so windows have no padding. What is left near the end of a pool
   joins the next one.

The work grows with the corpus, and nothing is gathered but counts for each term and
the references. The price is that a seed meets the documents of its own pool only.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from cinesift.llm.folders import new_folder

WINDOW = 4096
#: Tokens and documents that are indexed together.
POOL_TOKENS, POOL_DOCS = 4_000_000, 16_384
#: Reference documents, how many of the nearest make a document's place, and hashed features.
REFERENCES, NEAREST, FEATURES = 255, 7, 512
#: The most frequent terms, matched by a matrix product; the others by postings.
DENSE_TERMS = 1024
#: Seeds that are searched for together.
SEEDS = 64
#: BM25's saturation and length weight.
K1, B = 1.2, 0.75
#: Words whose ids a task remembers.
CACHED_WORDS = 700_000
#: Marks that may end a word; the Latin letters end before the character after them.
MARKS, AFTER_LATIN = "!#$%&*,.:;?|", "\u0250"


class WordTokenizer:
    """Token ids for a byte-level tokenizer that lowers case and never joins words, nor letters and marks.

    Words repeat, so the ids of each are kept and only new words are tokenized.
    Those of Latin letters alone go straight to the model, as there is nothing to
    split or normalise in them.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[str, bytes] = {}
        self.tokens = self.tokenizer.model.tokenize
        letters = filter(str.isalpha, map(chr, range(128, ord(AFTER_LATIN))))
        self.as_bytes = str.maketrans({x: self.tokenizer.pre_tokenizer.pre_tokenize_str(x)[0][0] for x in letters})

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = set(chain.from_iterable(split)).difference(self.words)
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words = {}
            new = set(chain.from_iterable(split))
        # Most new words are known ones with a capital or marks at their end.
        late = []
        for word in new:
            stem, marks = self._parts(word)
            first, second = self._ids(stem), self._ids(marks)
            if first is None or second is None:
                late.append((word, stem, marks))
            else:
                self.words[word] = first + second
        unknown = list({part for _, *pair in late for part in pair if part not in self.words})
        for part, found in zip(unknown, self.tokenizer.encode_batch_fast(unknown, add_special_tokens=False)):
            self.words[part] = array("I", found.ids).tobytes()
        for word, stem, marks in late:
            self.words[word] = self.words[stem] + self.words[marks]
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype="<u4") for words in split]

    def _ids(self, part: str) -> bytes | None:
        """The part's ids if they are known or it is of Latin letters alone."""
        ids = self.words.get(part)
        if ids is None and part.isalpha():
            lower = part.lower()
            if not lower.isascii():
                if not lower.isalpha() or max(lower) >= AFTER_LATIN:
                    return None
                lower = lower.translate(self.as_bytes)
            ids = self.words[part] = array("I", [token.id for token in self.tokens(lower)]).tobytes()
        return ids

    @staticmethod
    def _parts(word: str) -> tuple[str, str]:
        """Two strings whose ids in turn are the word's: marks after a letter or digit stand alone."""
        stem = word.rstrip(MARKS)
        if not stem[-1:].lower().isalnum():
            stem = word
        return stem.lower() if stem.isascii() else stem, word[len(stem) :]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _tokenize(definition, end_id: int, width: str):
    """Each document's number of tokens, and its ids as ``width`` numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _tokenizer(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [np.append(ids, end_id).astype(width) for ids in coder.encode_batch([text or "" for text in part.column(2).to_pylist()])]
                sizes, texts = pa.array([len(ids) for ids in found], pa.int64()), pa.array([ids.tobytes() for ids in found], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), sizes, texts], ["row", "id", "size", "ids"])

    return run


def _some(batches: Iterator[pa.RecordBatch], column: int, width: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches of 64 documents, with their ids and each id's document."""
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            part = batch.slice(at, 64)
            texts = [np.frombuffer(x, dtype=width) for x in part.column(column).to_pylist()]
            yield part, np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(x) for x in texts])


def _count_terms(width: str, terms: int):
    """In how many of a task's documents each term is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = np.zeros(terms, dtype=np.int64)
        for part, ids, owner in _some(batches, 0, width):
            held = np.zeros((part.num_rows, terms), dtype=bool)
            held[owner, ids] = True
            having += held.view(np.uint8).sum(axis=0, dtype=np.uint8)
        held = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(having[held])], ["term", "having"])

    return run


def _features(ids: np.ndarray, owner: np.ndarray, size: int, rarity: np.ndarray) -> np.ndarray:
    """Unit vectors of ``size`` documents: weights of their terms, summed by hash."""
    hashed = ids.astype(np.uint32) * np.uint32(2_654_435_761) >> np.uint32(16)
    sums = np.bincount(owner * FEATURES + hashed % FEATURES, weights=rarity[ids], minlength=size * FEATURES)
    out = np.sqrt(sums).reshape(size, FEATURES)
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _describe(width: str, rarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, owner in _some(batches, 1, width):
            vectors = _features(ids, owner, part.num_rows, rarity.value)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([x.tobytes() for x in vectors], pa.binary())], ["row", "vector"])

    return run


def _place(width: str, rarity, references):
    """Add each document's place: its nearest references, nearest first, a byte each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = references.value
        mean = known.mean(axis=0)  # what all documents share says nothing
        for part, ids, owner in _some(batches, 3, width):
            likeness = (_features(ids, owner, part.num_rows, rarity.value) - mean) @ (known - mean).T
            nearest = np.argsort(-likeness, axis=1, kind="stable")[:, :NEAREST]
            place = np.zeros(part.num_rows, dtype=np.int64)
            for column in nearest.T:
                place = place << 8 | column
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(place)], [*part.schema.names, "place"])

    return run


class Index:
    """BM25 over some documents, with term weights that come from the whole corpus."""

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray, mean: float):
        found = [np.unique(ids, return_counts=True) for ids in texts]
        self.size, self.terms = len(texts), [terms for terms, _ in found]
        owner = np.repeat(np.arange(len(texts)), [len(terms) for terms in self.terms])
        term, count = (np.concatenate(x) for x in zip(*found))
        norm = K1 * (1 - B + B * np.array([len(ids) for ids in texts]) / mean)
        weight = (rarity[term] * count * (K1 + 1) / (count + norm[owner])).astype(np.float32)
        having = np.bincount(term, minlength=len(rarity))
        common = np.argsort(-having, kind="stable")[:DENSE_TERMS]
        self.column = np.full(len(rarity), -1)
        self.column[common] = np.arange(len(common))
        dense = self.column[term] >= 0
        self.dense = np.zeros((len(common), len(texts)), dtype=np.float32)
        self.dense[self.column[term[dense]], owner[dense]] = weight[dense]
        order = np.argsort(term[~dense], kind="stable")
        self.owner, self.weight = owner[~dense][order], weight[~dense][order]
        having[common] = 0
        self.starts = np.concatenate([[0], np.cumsum(having)])

    def scores(self, seeds: np.ndarray) -> np.ndarray:
        """The relevance of every document to each seed, over all terms of the seed."""
        term, seed = np.concatenate([self.terms[i] for i in seeds]), np.repeat(np.arange(len(seeds)), [len(self.terms[i]) for i in seeds])
        dense = self.column[term] >= 0
        asked = np.zeros((len(seeds), len(self.dense)), dtype=np.float32)
        asked[seed[dense], self.column[term[dense]]] = 1
        out = asked @ self.dense
        term, seed = term[~dense].astype(np.int64), seed[~dense]
        held = self.starts[term + 1] - self.starts[term]
        posting = np.arange(held.sum()) + np.repeat(self.starts[term] - np.cumsum(held) + held, held)
        np.add.at(out.reshape(-1), np.repeat(seed, held) * self.size + self.owner[posting], self.weight[posting])
        return out


def fill_windows(texts: list[np.ndarray], rarity: np.ndarray, mean: float, window: int, spare: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents, starts and lengths of the pieces in each window.

    Ends when ``spare`` tokens or fewer are unused. Only the last window can be short,
    and only if ``spare`` is 0.
    """
    size = np.array([len(ids) for ids in texts])
    for doc in np.flatnonzero(size >= window):  # what fills a window alone needs no neighbour
        for start in range(0, size[doc] - window + 1, window):
            yield np.array([doc]), np.array([start]), np.array([window])
    left = size % window
    unused = left.sum()
    if unused <= spare:
        return
    index, scores = Index(texts, rarity, mean), {}
    while unused > spare:
        seed = int(np.argmax(left))
        if seed not in scores:
            longest = np.argsort(-left, kind="stable")[: min(SEEDS, np.count_nonzero(left))]
            scores = dict(zip(longest.tolist(), index.scores(longest)))
        scores[seed][seed] = np.inf
        docs = np.flatnonzero(left)
        docs = docs[np.argsort(-scores[seed][docs], kind="stable")]
        docs = docs[: np.searchsorted(np.cumsum(left[docs]), window) + 1]
        taken = left[docs]
        taken[-1] -= max(0, taken.sum() - window)
        yield docs, size[docs] - left[docs], taken
        left[docs] -= taken
        unused -= taken.sum()


def _pack(width: str, shared, window: int, pool_tokens: int, kind: pa.DataType):
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, mean = shared.value
        keys, texts, starts, sizes = [], [], [], []  # of what is not packed yet
        sequence = held = 0

        def pack(spare: int) -> pa.RecordBatch:
            nonlocal keys, texts, starts, sizes, sequence, held
            out, used = [], np.zeros(len(texts), dtype=np.int64)
            for docs, begins, lengths in fill_windows(texts, rarity, mean, window, spare):
                total, offset = int(lengths.sum()), 0
                # The last tokens go into windows of a power of two, which need no padding.
                rooms = [window] if total == window else [1 << b for b in reversed(range(total.bit_length())) if total >> b & 1]
                for doc, start, length in zip(docs.tolist(), begins.tolist(), lengths.tolist()):
                    used[doc] = start + length
                    while length:
                        take = min(length, rooms[0] - offset)
                        ids = texts[doc][start : start + take].astype("<u4")
                        out.append((keys[doc], starts[doc] + start, take, zlib.crc32(ids), sizes[doc], sequence, offset))
                        start, length, offset = start + take, length - take, offset + take
                        if offset == rooms[0]:
                            rooms, offset, sequence = rooms[1:], 0, sequence + 1
            rest = [i for i, ids in enumerate(texts) if used[i] < len(ids)]
            starts, texts = [starts[i] + int(used[i]) for i in rest], [texts[i][used[i] :] for i in rest]
            keys, sizes = [keys[i] for i in rest], [sizes[i] for i in rest]
            held = sum(map(len, texts))
            columns = list(zip(*out)) or [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *(pa.array(x, pa.int64()) for x in columns[1:])], names)

        for batch in batches:
            for at in range(batch.num_rows):
                if not sequence and not keys:
                    sequence = batch.column(0)[at].as_py() << 40
                keys.append(batch.column(1)[at].as_py())
                texts.append(np.frombuffer(batch.column(2)[at].as_py(), dtype=width))
                starts.append(0)
                sizes.append(len(texts[-1]))
                held += sizes[-1]
                if held >= max(2 * window, pool_tokens) or len(keys) >= POOL_DOCS and held >= 2 * window:
                    yield pack(spare=max(held // 8, window))
        if keys:
            yield pack(spare=0)

    return run


def _references(tokens: DataFrame, width: str, rarity) -> np.ndarray:
    """Vectors of documents chosen by hash, all different."""
    chosen = tokens.select("row").orderBy(F.xxhash64("row"), "row").limit(4 * REFERENCES)
    found = tokens.join(F.broadcast(chosen), "row", "left_semi").select("row", "ids").mapInArrow(_describe(width, rarity), "row long, vector binary").orderBy("row").toArrow()
    vectors = list(dict.fromkeys(found["vector"].to_pylist()))
    return np.stack([np.frombuffer(x, dtype=np.float32) for x in vectors[:: max(1, len(vectors) // REFERENCES)][:REFERENCES]])


def order_by_likeness(tokens: DataFrame, width: str, rarity: np.ndarray, parts: int) -> DataFrame:
    """``tokens`` in ``parts`` sorted ranges, with documents of like terms together."""
    context = tokens.sparkSession.sparkContext
    weights = context.broadcast(rarity)
    references = context.broadcast(_references(tokens, width, weights))
    kind = tokens.schema["id"].dataType.simpleString()
    placed = tokens.select("row", "id", "size", "ids").mapInArrow(_place(width, weights, references), f"row long, id {kind}, size long, ids binary, place long")
    return placed.repartitionByRange(parts, "place", "row").sortWithinPartitions("place", "row")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Every document's place in the training windows, one row per piece.

    Columns: ``<id_col>, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``. A document is its token ids and ``end_id``; a null or empty text is
    that id alone. Only the last tokens of a shard make windows shorter than
    ``window``, each a power of two long. Sequence ids differ, but have gaps
    between shards. Repeated rows are packed as often as they occur. Token ids are
    written to a new folder in the checkpoint folder.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        text = file.read()
    terms = max(Tokenizer.from_str(text).get_vocab_size(), end_id + 1)
    width = "<u2" if terms <= 1 << 16 else "<u4"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType
    schema = f"row long, id {kind.simpleString()}, size long, ids binary"
    path = f"{new_folder(spark, 'packing')}/tokens"
    rows.mapInArrow(_tokenize(spark.sparkContext.broadcast(text), end_id, width), schema).write.parquet(path)
    tokens = spark.read.schema(schema).parquet(path)

    schema = f"id {kind.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    count, total = tokens.agg(F.count("*"), F.sum("size")).first()
    if not count:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    # One row for each term of the tokenizer at most.
    found = tokens.select("ids").mapInArrow(_count_terms(width, terms), "term long, having long").groupBy("term").agg(F.sum("having").alias("having")).toArrow()
    having = np.zeros(terms)
    having[found["term"].to_numpy()] = found["having"].to_numpy()
    rarity = np.log1p((count - having + 0.5) / (having + 0.5))
    shards = order_by_likeness(tokens, width, rarity, total // pool_tokens + 1)
    shared = spark.sparkContext.broadcast((rarity, total / count))
    packed = shards.select(F.spark_partition_id().cast("long").alias("shard"), "id", "ids").mapInArrow(_pack(width, shared, window, pool_tokens, to_arrow_type(kind)), schema)
    return packed.withColumnRenamed("id", id_col)
