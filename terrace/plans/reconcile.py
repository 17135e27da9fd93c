"""Explaining layer counts: how many rows each rule removes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.operators.rules import first_failed_rule
from terrace.plans.spec import LayerSpec

DROPS_SCHEMA = "layer string, rule string, rows_dropped bigint"


def dropped_by_rule(standardized: DataFrame, spec: LayerSpec) -> DataFrame:
    """One row per base and curated rule with the rows it removes.

    A removed row is charged to the first rule it fails, base rules before
    curated ones, so the counts add up to the differences between layer
    counts. One aggregate over the standardized rows; rules that remove
    nothing still appear with 0.
    """
    ordered = [("base", r) for r in spec.base_rules] + [("curated", r) for r in spec.curated_rules]
    failed = first_failed_rule([r for _, r in ordered])
    counts = standardized.select(failed.alias("rule")).agg(
        *(F.count_if(F.col("rule") == r.name).alias(f"r{i}") for i, (_, r) in enumerate(ordered))
    )
    entries = F.array(
        *(
            F.struct(F.lit(layer).alias("layer"), F.lit(r.name).alias("rule"), F.col(f"r{i}").cast("bigint").alias("rows_dropped"))
            for i, (layer, r) in enumerate(ordered)
        )
    )
    return counts.select(F.inline(entries))
