"""Replacing the rows of some keys in a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_keys(current: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`current` with the rows of every key in `changed` replaced by `changed`'s rows.

    Keys match NULL-safely, so a NULL key is one key like any other.
    """
    changed_keys = changed.select(*(F.col(k).alias("_changed_" + k) for k in keys)).distinct()
    condition = None
    for k in keys:
        same = F.col(k).eqNullSafe(F.col("_changed_" + k))
        condition = same if condition is None else condition & same
    kept = current.join(changed_keys, condition, "left_anti")
    return kept.unionByName(changed)
