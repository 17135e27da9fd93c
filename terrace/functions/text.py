"""Converting text exports to typed values.

A value converts when, after removing leading and trailing spaces and tabs,
it is a plain ASCII literal of the target type:

* int: an optional sign and digits (`'1.7'`, `'12,50'` and full-width digits do not);
* double: an optional sign, digits, and optionally `.` followed by digits;
* timestamp: `YYYY-MM-DD HH:MM:SS`, with a space or `T` between date and time,
  naming a real calendar time in the years 0001 to 9999.

Anything else does not convert. All checks are built-in expressions, so they
run inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal shapes accepted for each target type, as full-string regular expressions.
INT_LITERAL = r"^[+-]?[0-9]+\z"
DOUBLE_LITERAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Years 0001 to 9999; the all-zero year marks a missing date in some exports.
TIMESTAMP_LITERAL = r"^([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"

BLANKS = " \t"


def strip_blanks(column: Column) -> Column:
    """Remove leading and trailing spaces and tabs (other white space is kept)."""
    return F.btrim(column, F.lit(BLANKS))


@dataclass(frozen=True)
class TextConversion:
    """A converted value and whether a non-NULL input failed to convert."""

    value: Column
    failed: Column


def convert_text(column: Column, target_type: str) -> TextConversion:
    """Convert a text column to `int`, `bigint`, `double`, `timestamp` or `timestamp_ntz`.

    NULL input gives NULL and does not count as a failure.
    """
    text = strip_blanks(column)
    if target_type in ("int", "bigint"):
        value = F.when(text.rlike(INT_LITERAL), text.try_cast(target_type))
    elif target_type == "double":
        value = F.when(text.rlike(DOUBLE_LITERAL), text.try_cast("double"))
    elif target_type in ("timestamp", "timestamp_ntz"):
        wall_clock = F.when(text.rlike(TIMESTAMP_LITERAL), text.try_cast("timestamp_ntz"))
        value = wall_clock if target_type == "timestamp_ntz" else wall_clock.cast("timestamp")
    elif target_type == "string":
        value = column
    else:
        raise ValueError(f"no text conversion to {target_type}")
    return TextConversion(value=value, failed=column.isNotNull() & value.isNull())


def text_type_name(target_type: str) -> str:
    """The type family reported for a conversion target."""
    return {"bigint": "int", "timestamp_ntz": "timestamp"}.get(target_type, target_type)
