"""Comparing two deliveries of the same month.

A later delivery mixes exact re-sends of earlier rows with new late trips.
Names are aligned without regard to case and numbers widened, so drifted
layouts compare equal, and all delivered columns are matched as bags of rows:
only then are the rows standardized to the base layout. Each row of the later delivery
counts as repeated as often as it occurs in both deliveries. Spark's
`intersectAll` does this by grouping equal rows and counting each side, so
no rows are paired and a frequently repeated row costs one group, not a
product of its copies. Rows of the first delivery that the later one surely
lacks, by a Bloom filter of its rows, cannot be repeats and are not grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from terrace.functions.columns import free_name
from terrace.operators.bit_filter import filter_of, with_maybe
from terrace.plans.layers import standardized_frame
from terrace.plans.spec import LayerSpec


def _delivered(df: DataFrame) -> DataFrame:
    """Every delivered column, in the order of the lower-cased names, with numbers as doubles."""
    columns = sorted(df.schema.fields, key=lambda field: field.name.lower())
    widened = [F.col(f.name).cast("double") if isinstance(f.dataType, NumericType) else F.col(f.name) for f in columns]
    return df.select(*(column.alias(f.name.lower()) for column, f in zip(widened, columns, strict=True)))


def comparable_rows(first: DataFrame, later: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of `first` that `later` may hold too, and all rows of `later`, with their columns in common types."""
    # Columns are matched by place, and their types widened, as in the bag operations.
    common = later.exceptAll(first).schema
    old, new = (
        side.select(*(F.col(column).cast(field.dataType).alias(field.name) for column, field in zip(side.columns, common, strict=True)))
        for side in (first, later)
    )
    row = F.xxhash64(*new.columns)
    maybe = free_name(old.columns, "maybe")
    return with_maybe(old, row, filter_of(new, row), maybe).where(F.col(maybe)).drop(maybe), new


def delivery_overlap(first: DataFrame, later: DataFrame, spec: LayerSpec, by: str = "pickup_date") -> DataFrame:
    """Per value of `by` in the later delivery: its rows, rows repeating the first delivery, and new rows."""
    old, new = _delivered(first), _delivered(later)
    held, compared = comparable_rows(old, new)
    totals = standardized_frame(new, spec, keep_lineage=False).groupBy(by).agg(F.count(F.lit(1)).alias("delivery_rows"))
    repeated = standardized_frame(compared.intersectAll(held), spec, keep_lineage=False).groupBy(F.col(by).alias("_key")).agg(F.count(F.lit(1)).alias("_repeated"))
    joined = totals.join(repeated, totals[by].eqNullSafe(repeated["_key"]), "left")
    repeated_rows = F.coalesce(F.col("_repeated"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col(by),
        F.col("delivery_rows").cast("bigint").alias("delivery_rows"),
        repeated_rows.alias("repeated_rows"),
        (F.col("delivery_rows") - repeated_rows).cast("bigint").alias("new_rows"),
    )


def merged_deliveries(first: DataFrame, later: DataFrame, spec: LayerSpec) -> DataFrame:
    """Both deliveries in the base layout, with the later one's exact re-sends counted once.

    The result is the first delivery plus the later rows left after taking
    away, copy for copy, the rows the first delivery already holds
    (`exceptAll`, a bag difference computed by grouping, not pairing).
    """
    old, new = _delivered(first), _delivered(later)
    held, compared = comparable_rows(old, new)
    return standardized_frame(old, spec, keep_lineage=False).unionByName(standardized_frame(compared.exceptAll(held), spec, keep_lineage=False))
