"""Standardize: select mapped source columns, convert their types, rename them.

Source names are matched without regard to case, so a delivery whose column
case drifted (`vendorid` for `VendorID`) maps the same way. Conversions:

* text sources use the literal rules of `terrace.functions.text`;
* other sources use Spark casts (a double becomes an int by truncation toward
  zero, so 2.7 gives 2).

With `on_error="fail"` a non-NULL value that does not convert stops the query
with an error naming its column; with `on_error="null"` it becomes NULL.
Casts that cannot fail (same type, widening) are emitted as plain casts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
    _parse_datatype_string,
)

from terrace.functions.columns import day_of
from terrace.functions.text import convert_text

ON_ERROR_MODES = ("fail", "null")


class MissingColumnsError(ValueError):
    """A mapped source column is absent from the input."""

    def __init__(self, missing: Sequence[str], available: Sequence[str]):
        self.missing = list(missing)
        super().__init__(
            "missing source column(s): " + ", ".join(self.missing) + "; available: " + ", ".join(available)
        )


@dataclass(frozen=True)
class Field:
    """Target column `target` from source column `source`, converted to `dtype` (None keeps the type)."""

    target: str
    source: str
    dtype: str | None = None


@dataclass(frozen=True)
class DayOf:
    """Target column `target`: the calendar day of the time in source column `source`."""

    target: str
    source: str


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def resolve_column(df: DataFrame, name: str) -> str:
    """The input's own spelling of `name`, matched without regard to case."""
    exact = [c for c in df.columns if c == name]
    if exact:
        return exact[0]
    folded = [c for c in df.columns if c.lower() == name.lower()]
    if len(folded) == 1:
        return folded[0]
    if len(folded) > 1:
        raise ValueError(f"column {name!r} matches several input columns: {folded}")
    raise MissingColumnsError([name], df.columns)


_INTEGRAL_RANK = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4}


def _cast_cannot_fail(source: DataType, target: DataType) -> bool:
    if source == target:
        return True
    s_rank, t_rank = _INTEGRAL_RANK.get(type(source)), _INTEGRAL_RANK.get(type(target))
    if s_rank and t_rank:
        return s_rank <= t_rank
    if isinstance(target, DoubleType) and (s_rank or isinstance(source, FloatType)):
        return True
    if isinstance(source, TimestampNTZType) and isinstance(target, TimestampType):
        return True
    if isinstance(source, TimestampType) and isinstance(target, TimestampNTZType):
        return True
    return False


def _strict(value: Column, failed: Column, source: Column, column_name: str, target: str) -> Column:
    message = F.concat(
        F.lit(f"column {column_name}: value cannot be converted to {target}: '"),
        source.cast("string"),
        F.lit("'"),
    )
    return F.when(failed, F.raise_error(message)).otherwise(value)


def convert_column(source: Column, source_type: DataType, target: str, on_error: str, column_name: str) -> Column:
    """Convert one column to the type named `target` under the chosen error mode."""
    target_type = _parse_datatype_string(target)
    if isinstance(source_type, StringType) and not isinstance(target_type, StringType):
        conversion = convert_text(source, target)
        if on_error == "null":
            return conversion.value
        return _strict(conversion.value, conversion.failed, source, column_name, target)
    if _cast_cannot_fail(source_type, target_type):
        return source.cast(target_type)
    value = source.try_cast(target_type)
    if on_error == "null":
        return value
    return _strict(value, source.isNotNull() & value.isNull(), source, column_name, target)


def standardize(
    df: DataFrame,
    fields: Sequence[Field | DayOf],
    keep: Sequence[str] = (),
    on_error: str = "fail",
) -> DataFrame:
    """Project `df` to `fields` (in order), then the `keep` columns unchanged.

    Every other input column is dropped. Missing source columns raise
    `MissingColumnsError` naming all of them, before any data is read.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = []
    for name in [f.source for f in fields] + list(keep):
        try:
            resolve_column(df, name)
        except MissingColumnsError:
            missing.append(name)
    if missing:
        raise MissingColumnsError(missing, df.columns)

    exprs = []
    for field in fields:
        actual = resolve_column(df, field.source)
        source, source_type = _quoted(actual), types[actual]
        if isinstance(field, DayOf):
            if isinstance(source_type, StringType):
                wall_clock = convert_column(source, source_type, "timestamp_ntz", on_error, field.source)
                expr = F.to_date(wall_clock)
            else:
                expr = day_of(source, source_type)
        elif field.dtype is None:
            expr = source
        else:
            expr = convert_column(source, source_type, field.dtype, on_error, field.source)
        exprs.append(expr.alias(field.target))
    exprs.extend(_quoted(resolve_column(df, name)).alias(name) for name in keep)
    return df.select(*exprs)
