"""Grouped summaries and report ordering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURE_FUNCTIONS = ("count", "sum", "avg", "min", "max")
SUM_MARK, COUNT_MARK = "__sum", "__values"


@dataclass(frozen=True)
class Measure:
    """Output column `name` = `fn(column)`; `count` counts rows and takes no column.

    Sums and means skip NULLs and are NULL when every input is NULL; a NaN
    input makes them NaN.
    """

    name: str
    fn: str
    column: str | None = None

    def __post_init__(self):
        if self.fn not in MEASURE_FUNCTIONS:
            raise ValueError(f"unknown measure function {self.fn!r}")
        if self.fn != "count" and self.column is None:
            raise ValueError(f"measure {self.name!r} needs a column")

    def expr(self) -> Column:
        if self.fn == "count":
            return F.count(F.lit(1)).alias(self.name)
        column = F.col("`" + self.column + "`")
        return getattr(F, self.fn)(column).alias(self.name)


def summarize(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """One row per key combination present in `df`, with the measures in order.

    Spark aggregates partially before the shuffle, so only one small record
    per key and input partition crosses the network, however skewed the keys.
    """
    return df.groupBy(*keys).agg(*(m.expr() for m in measures))


def partial_totals(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """Like `summarize`, but so that the rows of several parts can be merged into whole totals.

    A mean is kept as two columns, its sum and the number of its values.
    """
    parts = []
    for m in measures:
        if m.fn == "avg":
            values = F.col("`" + m.column + "`")
            parts += [F.sum(values).alias(m.name + SUM_MARK), F.count(values).alias(m.name + COUNT_MARK)]
        else:
            parts.append(m.expr())
    return df.groupBy(*keys).agg(*parts)


def merge_totals(parts: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """The summary of all rows behind `parts`, which are rows of `partial_totals`."""
    merged = []
    for m in measures:
        if m.fn == "avg":
            merged.append(F.try_divide(F.sum(m.name + SUM_MARK), F.sum(m.name + COUNT_MARK)).alias(m.name))
        else:
            merged.append(getattr(F, "sum" if m.fn == "count" else m.fn)(m.name).alias(m.name))
    return parts.groupBy(*keys).agg(*merged)


def order_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending by `keys` (strings in code-point order, NULLs first)."""
    return df.orderBy(*(F.col(k).asc_nulls_first() for k in keys))
