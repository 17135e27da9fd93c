"""The all-text trip export: conversion to base types, quarantine and a conversion report.

Every judgement uses the literal rules of `terrace.functions.text`, applied to
the source columns that base keeps. All work is column expressions in one
pass per output; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.text import convert_text, text_type_name
from terrace.operators.standardize import DayOf, Field, resolve_column, standardize
from terrace.plans.spec import LayerSpec
from terrace.sources.tables import TableName, replace_table

CONVERSION_REPORT_SCHEMA = "column_name string, target_type string, null_values bigint, converted bigint, failed bigint"


def judged_columns(spec: LayerSpec) -> list[tuple[str, str]]:
    """(source column, target type) for each source column that base keeps, in source order.

    A column used by several fields (the pickup time feeds both the time and
    the day) is judged once, by its time conversion.
    """
    seen: dict[str, str] = {}
    for field in spec.base_fields or ():
        if isinstance(field, Field) and field.dtype:
            seen.setdefault(field.source, field.dtype)
        elif isinstance(field, DayOf):
            seen.setdefault(field.source, "timestamp")
    return list(seen.items())


def _source_order(df: DataFrame, columns: list[tuple[str, str]]) -> list[tuple[str, str, str]]:
    """(name in file, mapped name, target type), ordered as in the file."""
    resolved = [(resolve_column(df, name), name, dtype) for name, dtype in columns]
    position = {c: i for i, c in enumerate(df.columns)}
    return sorted(resolved, key=lambda item: position[item[0]])


def standardize_text(feed: DataFrame, spec: LayerSpec, on_error: str = "null") -> DataFrame:
    """The base data columns of a text export (no rows removed, no lineage)."""
    return standardize(feed, spec.base_fields, on_error=on_error)


def failed_columns(feed: DataFrame, spec: LayerSpec):
    """Array of the source column names whose non-NULL value fails to convert, in file order."""
    flags = [
        F.when(convert_text(F.col(f"`{actual}`"), dtype).failed, F.lit(actual))
        for actual, _, dtype in _source_order(feed, judged_columns(spec))
    ]
    return F.filter(F.array(*flags), lambda name: name.isNotNull())


def quarantined_rows(feed: DataFrame, spec: LayerSpec) -> DataFrame:
    """Rows with at least one failing value: the judged columns as delivered, plus `bad_columns`."""
    ordered = [actual for actual, _, _ in _source_order(feed, judged_columns(spec))]
    flagged = feed.select(*(F.col(f"`{c}`") for c in ordered), failed_columns(feed, spec).alias("bad_columns"))
    return flagged.where(F.size("bad_columns") > 0)


def clean_rows(feed: DataFrame, spec: LayerSpec) -> DataFrame:
    """Rows whose every judged value converts (NULLs allowed), standardized."""
    return standardize_text(feed.where(F.size(failed_columns(feed, spec)) == 0), spec)


def split_feed(feed: DataFrame, spec: LayerSpec, good: TableName, quarantine: TableName) -> tuple[int, int]:
    """Write the good rows as a standardized table and the rest to quarantine; return both counts.

    Each output is its own pass over the export; the conversion is cheap
    column arithmetic, so a second scan costs less than caching the input.
    """
    good_rows = replace_table(clean_rows(feed, spec), good)
    bad_rows = replace_table(quarantined_rows(feed, spec), quarantine)
    return good_rows, bad_rows


def conversion_report(feed: DataFrame, spec: LayerSpec) -> DataFrame:
    """Per judged column: NULL values, values that convert and values that fail (one pass)."""
    columns = _source_order(feed, judged_columns(spec))
    aggs = []
    for i, (actual, _, dtype) in enumerate(columns):
        conversion = convert_text(F.col(f"`{actual}`"), dtype)
        aggs += [
            F.count_if(F.col(f"`{actual}`").isNull()).alias(f"n{i}"),
            F.count_if(conversion.value.isNotNull()).alias(f"c{i}"),
            F.count_if(conversion.failed).alias(f"f{i}"),
        ]
    counts = feed.agg(*aggs)
    entries = F.array(
        *(
            F.struct(
                F.lit(actual).alias("column_name"),
                F.lit(text_type_name(dtype)).alias("target_type"),
                F.col(f"n{i}").cast("bigint").alias("null_values"),
                F.col(f"c{i}").cast("bigint").alias("converted"),
                F.col(f"f{i}").cast("bigint").alias("failed"),
            )
            for i, (actual, _, dtype) in enumerate(columns)
        )
    )
    return counts.select(F.inline(entries))
