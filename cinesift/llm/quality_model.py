"""Document quality by a regularised quadratic discriminant.

Each class of labelled documents is a normal distribution over transformed form
statistics of the text. Its covariance is shrunk towards the diagonal of the
pooled one, so rare classes and constant statistics stay usable. The score is
the logistic function of the difference of the two log densities, each a
Mahalanobis distance through a Cholesky factor that is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.llm.measures import Measures
from cinesift.llm.words import text_chunks

SHRINKAGE = 0.2

STATISTICS = ("length", "word_length", "symbols", "capitals", "digits", "marks", "repeated_lines", "repeated_phrases", "repeated_words", "stutters")


def _log_share(part: np.ndarray, whole: np.ndarray, prior: float = 1.0) -> np.ndarray:
    return np.log((part + prior) / (whole + 2 * prior))


def text_statistics(m: Measures) -> np.ndarray:
    """One row of ``STATISTICS`` per text, on log scales; finite for every text."""
    letters = m.n_capitals + m.n_small
    return np.stack(
        [
            np.log1p(m.n_words),
            _log_share(m.word_chars, m.n_words, 5),
            _log_share(m.n_symbols, m.word_chars),
            _log_share(m.n_capitals, letters, 3),
            _log_share(m.n_digits, m.word_chars),
            _log_share(m.n_marks, m.word_chars),
            _log_share(m.n_dup_lines, m.n_lines, 0.5),
            _log_share(m.n_repeat_words, m.n_words),
            _log_share(m.n_words - m.n_distinct_words, m.n_words, 3),
            _log_share(m.n_stutters, m.n_words),
        ],
        axis=1,
    )


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop, data, bounds in text_chunks(batch.column(1)):
            values = text_statistics(Measures(data, bounds)).reshape(-1)
            ends = np.arange(stop - start + 1, dtype=np.int32) * len(STATISTICS)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), lists], ["id", "x"])


@dataclass(frozen=True)
class QualityModel:
    """Mean, inverse Cholesky factor and constant of the poor and the good class.

    ``classes`` is None if the labels held fewer than two documents of a class;
    every text then scores ``share``, the good documents' share of all labelled
    ones (a half without labels).
    """

    share: float
    classes: tuple[tuple[np.ndarray, np.ndarray, float], ...] | None

    def scores(self, x: np.ndarray) -> np.ndarray:
        """How likely each row of statistics is a good document, from 0 to 1."""
        if self.classes is None:
            return np.full(len(x), self.share)
        poor, good = (constant - 0.5 * np.square((x - mean) @ factor.T).sum(axis=1) for mean, factor, constant in self.classes)
        return 1 / (1 + np.exp(np.clip(poor - good, -700, 700)))


def describe_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, x``: every row's id and the statistics of its whole text (null: empty)."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_describe, "id long, x array<double>")


def fit_quality_model(described: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit both classes on every labelled document.

    ``described`` comes from :func:`describe_texts`; ``labels`` has ``id`` and
    ``good`` (1 or 0; rows with other values or a null id are left out). Spark
    sums the moments; only those sums, a fixed number, reach the session.
    """
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    known = described.join(labels.where("good in (0, 1) and id is not null").select("id", "good"), "id")
    x = F.col("x")
    sums = [F.sum(x[i]) for i in range(size)] + [F.sum(x[i] * x[j]) for i, j in pairs]
    rows = {r["good"]: r for r in known.groupBy("good").agg(F.count("*").alias("n"), F.array(*sums).alias("sums")).collect()}
    count = {k: r["n"] for k, r in rows.items()}
    total = sum(count.values())
    if min(count.get(0, 0), count.get(1, 0)) < 2:
        return QualityModel((count.get(1, 0) + 0.5) / (total + 1) if total else 0.5, None)
    means, covariances = {}, {}
    for k, row in rows.items():
        values = np.array(row["sums"])
        square = np.zeros((size, size))
        for (i, j), v in zip(pairs, values[size:]):
            square[i, j] = square[j, i] = v
        means[k] = values[:size] / count[k]
        covariances[k] = square / count[k] - np.outer(means[k], means[k])
    pooled = reduce(np.add, (covariances[k] * count[k] for k in count)) / total
    target = np.diag(np.maximum(np.diag(pooled), 1e-4))
    classes = []
    for k in (0, 1):
        cholesky = np.linalg.cholesky((1 - shrinkage) * covariances[k] + shrinkage * target)
        constant = float(np.log(count[k] / total) - np.log(np.diag(cholesky)).sum())
        classes.append((means[k], np.linalg.inv(cholesky), constant))
    return QualityModel(count[1] / total, tuple(classes))


def score_texts(described: DataFrame, model: QualityModel) -> DataFrame:
    """``id, score`` for every row of :func:`describe_texts`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x), pa.float64())], ["id", "score"])

    return described.mapInArrow(run, "id long, score double")


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of each text, for filters that should not move the documents."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(text_statistics(Measures(data, bounds))) for _, _, data, bounds in text_chunks(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)
