"""Comparing tables without moving them.

`bag_fingerprint` summarises a table as a multiset in one aggregate (row count
and two independent 64-bit row-hash sums, added exactly as decimals), so two
large tables compare in one scan each and no shuffle. Equal bags always give
equal fingerprints; different bags collide with negligible probability.
`keyed_mismatches` compares keyed tables (such as reports) with a relative
tolerance for floating-point measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def bag_fingerprint(df: DataFrame, exclude: Sequence[str] = ()) -> Row:
    # Spark's hash passes over NULLs, so each column's NULL flag is hashed beside it.
    columns = [value for c in df.columns if c not in set(exclude) for value in (_quoted(c), _quoted(c).isNull())]
    first = F.xxhash64(F.lit("first"), *columns)
    second = F.xxhash64(F.lit("second"), *columns)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(first.cast("decimal(38,0)")).alias("hash_a"),
        F.sum(second.cast("decimal(38,0)")).alias("hash_b"),
    ).first()


def same_bag(a: DataFrame, b: DataFrame, exclude: Sequence[str] = ()) -> bool:
    fa, fb = bag_fingerprint(a, exclude), bag_fingerprint(b, exclude)
    return (fa.rows, fa.hash_a, fa.hash_b) == (fb.rows, fb.hash_a, fb.hash_b)


def keyed_mismatches(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    exclude: Sequence[str] = (),
    relative_tolerance: float = 1e-9,
) -> int:
    """Number of keys present on one side only or whose values differ.

    Floating-point columns may differ by `relative_tolerance`; NaN equals NaN
    and NULL equals NULL, in keys as in values.
    """
    skip = set(keys) | set(exclude)
    float_columns = {f.name for f in a.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    values = [c for c in a.columns if c not in skip]
    left = a.select(*(F.col(k).alias("a_key_" + k) for k in keys), *(F.col(c).alias("a_" + c) for c in values), F.lit(True).alias("in_a"))
    right = b.select(*(F.col(k).alias("b_key_" + k) for k in keys), *(F.col(c).alias("b_" + c) for c in values), F.lit(True).alias("in_b"))
    condition = None
    for k in keys:
        same_key = F.col("a_key_" + k).eqNullSafe(F.col("b_key_" + k))
        condition = same_key if condition is None else condition & same_key
    joined = left.join(right, on=condition, how="full_outer")
    differs = ~(F.coalesce(F.col("in_a"), F.lit(False)) & F.coalesce(F.col("in_b"), F.lit(False)))
    for c in values:
        x, y = F.col("a_" + c), F.col("b_" + c)
        same = x.eqNullSafe(y)
        if c in float_columns:
            same = same | (F.abs(x - y) <= F.lit(relative_tolerance) * F.greatest(F.abs(x), F.abs(y)))
        differs = differs | ~F.coalesce(same, F.lit(False))
    return joined.where(differs).count()
