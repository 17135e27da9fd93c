"""Row rules: named keep-conditions that filter a layer and explain its drops."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_CHECKS = ("not_null", "non_negative", "custom")


@dataclass(frozen=True)
class Rule:
    """A row is kept when its `column` passes `check`.

    * `not_null`: the value is not NULL (NaN passes);
    * `non_negative`: the value is `>= 0`; NULL fails, zero passes and NaN
      passes, since NaN orders above every number;
    * `custom`: `predicate()` returns a boolean Column (NULL fails).
    """

    name: str
    column: str
    check: str = "not_null"
    predicate: Callable[[], Column] | None = None

    def __post_init__(self):
        if self.check not in RULE_CHECKS:
            raise ValueError(f"unknown rule check {self.check!r}")
        if self.check == "custom" and self.predicate is None:
            raise ValueError("a custom rule needs a predicate")

    def keeps(self) -> Column:
        column = F.col("`" + self.column.replace("`", "``") + "`")
        if self.check == "not_null":
            return column.isNotNull()
        if self.check == "non_negative":
            return column >= 0
        return self.predicate()


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep rows that pass every rule; one filter Catalyst can push to the scan."""
    if not rules:
        return df
    condition = rules[0].keeps()
    for rule in rules[1:]:
        condition = condition & rule.keeps()
    return df.where(condition)


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL (NaN is kept, unlike `dropna`)."""
    return apply_rules(df, [Rule(f"missing_{c}", c, "not_null") for c in columns])


def require_non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose listed columns are all `>= 0` (NULL fails, NaN passes)."""
    return apply_rules(df, [Rule(f"negative_{c}", c, "non_negative") for c in columns])


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Name of the first rule the row fails, in list order; NULL when it passes all."""
    expr = None
    for rule in rules:
        fails = ~F.coalesce(rule.keeps(), F.lit(False))
        expr = F.when(fails, rule.name) if expr is None else expr.when(fails, rule.name)
    return F.lit(None).cast("string") if expr is None else expr
