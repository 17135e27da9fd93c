"""Column expressions: dates, code labels, time stamps and text conversion."""

from terrace.functions.columns import add_provenance, day_of, decode_codes, derive_date, stamp_time
from terrace.functions.text import (
    TextConversion,
    convert_text,
    strip_blanks,
)

__all__ = [
    "TextConversion",
    "add_provenance",
    "derive_date",
    "convert_text",
    "day_of",
    "decode_codes",
    "stamp_time",
    "strip_blanks",
]
