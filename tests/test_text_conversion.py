"""Text literal conversion: which delivered strings become typed values."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from terrace.functions.text import convert_text


def convert(spark, values, target):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    conversion = convert_text(F.col("s"), target)
    return [(r.value, r.failed) for r in df.select(conversion.value.alias("value"), conversion.failed.alias("failed")).collect()]


def test_int_literals(spark):
    # Made-up delivered values, including padding, junk and look-alike digits.
    values = ["2", " 2", "\t3\t", "+4", "-5", "1.7", "12,50", "１２", "", "x", "N/A", None, "99999999999", "\n2"]
    got = convert(spark, values, "int")
    assert got == [
        (2, False), (2, False), (3, False), (4, False), (-5, False),
        (None, True), (None, True), (None, True), (None, True), (None, True), (None, True),
        (None, False), (None, True), (None, True),
    ]


def test_double_literals(spark):
    values = ["12.50", " 0.5 ", "-0.91", "7", ".5", "5.", "12,50", "NaN", "NaN?", "1e3", "２.６３", "-", "#", None]
    got = convert(spark, values, "double")
    assert got == [
        (12.5, False), (0.5, False), (-0.91, False), (7.0, False),
        (None, True), (None, True), (None, True), (None, True), (None, True),
        (None, True), (None, True), (None, True), (None, True), (None, False),
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-05 13:22:01", datetime(2024, 1, 5, 13, 22, 1)),
        ("2024-01-05T13:22:01", datetime(2024, 1, 5, 13, 22, 1)),
        (" 2024-01-05 13:22:01\t", datetime(2024, 1, 5, 13, 22, 1)),
        ("2024/01/05 13:22", None),
        ("0000-00-00 00:00:00", None),
        ("2024-02-30 10:00:00", None),
        ("unknown", None),
        ("", None),
        ("2024-01-05", None),
    ],
)
def test_timestamp_literals(spark, text, expected):
    [(value, failed)] = convert(spark, [text], "timestamp_ntz")
    assert value == expected
    assert failed == (expected is None)
