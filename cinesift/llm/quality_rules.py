"""Quality rules as a short-circuit cascade.

A document is kept if no rule rejects it, so rules may run in any order and a
rejected document needs no further rule. A sample tells each rule's cost and how
much it rejects; the rule with most rejections per second then runs first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.llm.measures import Measures
from cinesift.llm.words import text_chunks

#: Documents on which the cascade's order is estimated; the verdicts do not depend on it.
SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` gives one boolean per text."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


#: Rules that every document must pass.
BASE_RULES = (
    Rule("under 50 words", lambda m: m.n_words < 50),
    Rule("over half of the words in repeated phrases", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)
#: Rules against markup, tables, shouting and stuck text.
FORM_RULES = (
    Rule("over one symbol in five words", lambda m: 5 * m.n_symbols > m.n_words),
    Rule("over half of the letters are capitals", lambda m: 2 * m.n_upper > m.n_letters),
    Rule("over one rare mark in two words", lambda m: 2 * m.n_marks > m.n_words),
    Rule("over half of the lines repeat", lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule("over a fifth of the words stutter", lambda m: 5 * m.n_stutters > m.n_words),
)
RULES = BASE_RULES + FORM_RULES
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Sort rules by rejections per second on up to ``sample_rows`` documents."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = np.zeros(len(rules)), np.zeros(len(rules))
        for batch in batches:
            for _, _, data, bounds in text_chunks(batch.column(0)):
                for i, rule in enumerate(rules):
                    fresh = Measures(data, bounds)
                    fresh.words  # every rule needs the words; finding them is no rule's cost
                    began = time.perf_counter()
                    rejected[i] += rule.rejects(fresh).sum()
                    spent[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules))), pa.array(rejected / (spent + 1e-9))], ["rule", "worth"])

    sample = docs.select(F.col(text_col).alias("text")).limit(sample_rows)
    worth = sample.mapInArrow(measure, "rule long, worth double").groupBy("rule").agg(F.sum("worth").alias("worth")).collect()
    worth = {r["rule"]: r["worth"] for r in worth}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-worth.get(i, 0.0), i))]


def passes(measures: Measures, rules: Sequence[Rule]) -> np.ndarray:
    """Whether each text passes all rules; later rules see only what is left."""
    left, kept = np.arange(len(measures)), measures
    for rule in rules:
        if not len(left):
            break
        good = ~np.asarray(rule.rejects(kept), dtype=bool)
        if not good.all():
            left, kept = left[good], kept.narrowed(good)
    out = np.zeros(len(measures), dtype=bool)
    out[left] = True
    return out


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    report: Sequence[str] = REPORTED,
) -> DataFrame:
    """Every row's id, the ``report`` measures of its whole text, and ``kept``.

    ``rules`` run in the given order; by default ``RULES`` in their estimated
    best order. A null text counts as empty, which fails the word count. Rows
    are judged one by one, so repeated rows and null ids come back as they are.
    """
    ordered = order_rules(docs, RULES, text_col) if rules is None else list(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, bounds in text_chunks(batch.column(1)):
                measures = Measures(data, bounds)
                columns = [pa.array(getattr(measures, name), pa.int64()) for name in report]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), *columns, pa.array(passes(measures, ordered))], ["id", *report, "kept"]
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = "".join(f"{name} long, " for name in report)
    return rows.mapInArrow(judge, f"id {rows.schema['id'].dataType.simpleString()}, {counts}kept boolean").withColumnRenamed("id", id_col)


def passes_rules(text: Column, rules: Sequence[Rule]) -> Column:
    """Whether each text passes the rules, which run in the given order."""

    @F.arrow_udf("boolean")
    def judge(texts: pa.Array) -> pa.Array:
        parts = [passes(Measures(data, bounds), rules) for _, _, data, bounds in text_chunks(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.bool_())

    return judge(text)
