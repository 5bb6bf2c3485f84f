"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: str | Column) -> Column:
    """Text read as a whole number: surrounding spaces are ignored, '3.0' gives 3,
    and anything else (``\\N``, words, fractions, overflow) gives null."""
    trimmed = F.trim(_col(text))
    as_double = F.when(trimmed.rlike(_NUMBER_TEXT), trimmed.try_cast("double"))
    whole = as_double.isNotNull() & (as_double == F.floor(as_double))
    return F.when(whole, as_double.try_cast("int")).cast("int")


def nan_to_null(value: str | Column) -> Column:
    """Turn NaN into null, so it is neither averaged nor compared."""
    v = _col(value)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def top_k_label(rank: str | Column, k: int = 3) -> Column:
    """1 when the finishing rank is at most ``k``, else 0."""
    return F.when(_col(rank) <= k, F.lit(1)).otherwise(F.lit(0)).cast("int")


def grid_rule_score(grid: str | Column = "grid", k: int = 3) -> Column:
    """The grid rule: 1.0 when the start slot is at most ``k`` (0, a pit-lane
    start, counts), else 0.0."""
    return F.when(_col(grid) <= k, F.lit(1.0)).otherwise(F.lit(0.0))


def start_rule_score(grid: str | Column = "grid", qpos: str | Column = "qpos_filled") -> Column:
    """A start-based score: min(1, 3 / (grid + qpos + 2)), and 1.0 where the
    denominator is not positive."""
    denom = (_col(grid) + _col(qpos) + F.lit(2)).cast("double")
    return F.when(denom > 0, F.least(F.lit(1.0), F.lit(3.0) / denom)).otherwise(F.lit(1.0))


@dataclass(frozen=True)
class SeasonSplits:
    """Inclusive season ranges of the train, validation and test splits."""

    train: tuple[int | None, int | None] = (None, 2018)
    validation: tuple[int | None, int | None] = (2019, 2020)
    test: tuple[int | None, int | None] = (2021, 2023)

    def items(self):
        return (("train", self.train), ("validation", self.validation), ("test", self.test))

    def bounds(self, split: str) -> tuple[int | None, int | None]:
        return dict(self.items())[split]


DEFAULT_SPLITS = SeasonSplits()
SPLIT_NAMES = ("train", "validation", "test")


def in_range(year: Column, lo: int | None, hi: int | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (year >= F.lit(lo))
    if hi is not None:
        cond = cond & (year <= F.lit(hi))
    return cond


def season_split(year: str | Column = "year", splits: SeasonSplits = DEFAULT_SPLITS) -> Column:
    """Split name of a season, or null for a season in no split.  The first
    matching range wins if ranges overlap."""
    y = _col(year)
    expr = None
    for name, (lo, hi) in splits.items():
        cond = in_range(y, lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def sample_hash(seed: int, *keys: str | Column) -> Column:
    """Lower-case hex MD5 of ``seed:key1:key2:...`` with integers in decimal.

    Used to draw reproducible samples that do not depend on partitioning.
    """
    parts = [F.lit(str(seed))] + [_col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))
