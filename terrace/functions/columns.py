"""Scalar expressions used by the layer rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType


def day_of(column: Column, dtype) -> Column:
    """Calendar day of a time value as the file recorded it.

    A zoneless time (`timestamp_ntz`) gives the same day in every session time
    zone, so the day is taken from the source column before any cast to a
    zoned timestamp.
    """
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.to_date(column)
    if isinstance(dtype, StringType):
        return F.to_date(column.try_cast("timestamp_ntz"))
    return F.to_date(column)


def derive_date(df: DataFrame, source: str, target: str) -> DataFrame:
    """Append `target`, the calendar day of the time in `source` as recorded (see `day_of`)."""
    return df.withColumn(target, day_of(F.col(source), df.schema[source].dataType))


def add_provenance(df: DataFrame, source_file: Column | str, source_system: str) -> DataFrame:
    """Append `_source_file` (a path, or a per-row path column) and the constant `_source_system`."""
    path = F.lit(source_file) if isinstance(source_file, str) else source_file
    return df.withColumns({"_source_file": path, "_source_system": F.lit(source_system)})


def decode_codes(column: Column, labels: Mapping[int, str], default: str) -> Column:
    """Label each code; codes without a label (and NULL) get `default`."""
    expr = None
    for code, label in labels.items():
        expr = F.when(column == code, label) if expr is None else expr.when(column == code, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def stamp_time(df: DataFrame, column: str) -> DataFrame:
    """Append the query's time; every row of one query gets the same value."""
    return df.withColumn(column, F.current_timestamp())


def free_name(taken: Iterable[str], wanted: str) -> str:
    """`wanted`, with underscores appended until no column in `taken` has that name in any case."""
    lowered = {name.lower() for name in taken}
    while wanted.lower() in lowered:
        wanted += "_"
    return wanted
