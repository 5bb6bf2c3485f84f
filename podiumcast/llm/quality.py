"""Reject poor documents by a cascade of rules.

Rules differ in what they cost and in how much they reject.  Both are estimated
on a few rows, and the rules then run in order of rejections per second: a
document is measured only until its first rejection.  The order changes the
cost, never the verdict, since one rejection is enough.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class TextMeasures:
    """A text's figures, each computed when it is first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, BLANKS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(BLANKS)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        return repeated_words(self.words)

    @cached_property
    def n_capitals(self) -> int:
        return sum(map(self.text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def repeated_words(words: Sequence[bytes]) -> int:
    """Words inside 8-word windows that stand in the text twice or more.

    Windows get numbers by doubling: two words, two pairs, two fours.
    """
    if len(words) < 9:
        return 0
    numbers = {word: i for i, word in enumerate(set(words))}
    window = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    for half in (1, 2, 4):
        pairs = window[:-half] * len(words) + window[half:]
        _, window, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(pairs):
            return 0
    edges = np.zeros(len(words) + 1, np.int64)
    twice = np.flatnonzero(counts[window] > 1)
    edges[twice] += 1
    edges[twice + 8] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


@dataclass(frozen=True)
class Rule:
    """Rejects a text when ``fails`` says so; ``name`` is the reason given."""

    name: str
    fails: Callable[[TextMeasures], bool]


BASE_RULES = (
    Rule("too_short", lambda t: t.n_words < 20),
    Rule("repeated_passages", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
)
STYLE_RULES = (
    Rule("symbols", lambda t: 10 * t.n_symbols > 3 * t.n_words),
    Rule("repeated_lines", lambda t: 10 * t.n_dup_lines > 5 * len(t.lines)),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words),
    Rule("capitals", lambda t: 10 * t.n_capitals > 5 * t.word_chars),
)
RULES = BASE_RULES + STYLE_RULES


def cascade_order(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text",
                  sample_rows: int = 500) -> list[Rule]:
    """The rules by rejections per second on ``sample_rows`` rows, best first.

    Rules are timed where the data is, each on its own; only their figures come
    back.  Without rows the given order stands.
    """

    def trial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            figures = []
            for number, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = sum(rule.fails(TextMeasures(t)) for t in batch["text"])
                figures.append((number, rejected, time.perf_counter() - began))
            yield pd.DataFrame(figures, columns=["rule", "rejected", "seconds"])

    sample = docs.select(F.col(text_col).alias("text")).limit(sample_rows)
    totals = sample.mapInPandas(trial, "rule int, rejected long, seconds double").groupBy("rule").agg(
        (F.sum("rejected") / F.sum("seconds")).alias("worth")).collect()
    worth = {r["rule"]: r["worth"] for r in totals}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth.get(i, 0.0))]


def rejection(text: Column, cascade: Sequence[Rule]) -> Column:
    """The first rule of the cascade that rejects each text; null for a text to keep."""

    @F.pandas_udf("string")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series([first_failure(TextMeasures(t), cascade) for t in texts], dtype=object)

    return judge(text)


def first_failure(measures: TextMeasures, cascade: Sequence[Rule]) -> str | None:
    return next((rule.name for rule in cascade if rule.fails(measures)), None)


def measured_rejection(text: Column, cascade: Sequence[Rule]) -> Column:
    """A struct of every figure in ``MEASURES`` and ``rejected_by``, as :func:`rejection` gives it."""

    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES) + ", rejected_by string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            measures = TextMeasures(text)
            reason = first_failure(measures, cascade)
            rows.append((*(getattr(measures, m) for m in MEASURES), reason))
        return pd.DataFrame(rows, columns=[*MEASURES, "rejected_by"])

    return judge(text)


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The rows that no rule rejects, with all their columns.  A null text
    counts as empty and is too short; repeated rows share a verdict."""
    return docs.where(rejection(F.col(text_col), cascade_order(docs, rules, text_col)).isNull())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    judged = docs.select("doc_id", measured_rejection(F.col("text"), cascade_order(docs)).alias("q"))
    n_words, repeats = F.col("q.n_words"), F.col("q.n_repeat_words")
    return judged.select("doc_id", *[f"q.{m}" for m in MEASURES],
                         ((n_words < 20) | (100 * repeats > 30 * n_words)).alias("base_failed"),
                         F.col("q.rejected_by").isNull().alias("kept"), "q.rejected_by")
