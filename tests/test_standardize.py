"""Standardize: mapping, drifted names and types, missing columns, strict and lenient conversion."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import IntegerType, TimestampType

from terrace.operators.standardize import DayOf, Field, MissingColumnsError, standardize

FIELDS = (
    Field("vendor_id", "VendorID", "int"),
    Field("pickup_at", "pickup", "timestamp"),
    DayOf("pickup_date", "pickup"),
    Field("passengers", "passenger_count", "int"),
    Field("extra_amount", "extra", "double"),
)


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_renames_casts_orders_and_drops(spark):
    df = frame(
        spark,
        [(1, datetime(2024, 1, 1, 23, 59, 59), 2, 0.5, "drop me")],
        "VendorID bigint, pickup timestamp_ntz, passenger_count bigint, extra double, other string",
    )
    out = standardize(df, FIELDS)
    assert out.columns == ["vendor_id", "pickup_at", "pickup_date", "passengers", "extra_amount"]
    assert isinstance(out.schema["vendor_id"].dataType, IntegerType)
    assert isinstance(out.schema["pickup_at"].dataType, TimestampType)
    row = out.first()
    assert row.pickup_date == date(2024, 1, 1)
    assert row.pickup_at == datetime(2024, 1, 1, 23, 59, 59)


def test_drifted_case_and_types(spark):
    df = frame(
        spark,
        [(1, datetime(2024, 1, 2, 0, 0), 2.7, 1.0), (2, datetime(2024, 1, 3, 0, 0), 0.4, 1.0), (2, None, -2.7, None)],
        "vendorid bigint, PICKUP timestamp_ntz, passenger_count double, EXTRA double",
    )
    rows = standardize(df, FIELDS).collect()
    assert [r.passengers for r in rows] == [2, 0, -2]
    assert [r.vendor_id for r in rows] == [1, 2, 2]
    assert rows[2].pickup_date is None


def test_missing_column_is_named(spark):
    df = frame(spark, [(1, datetime(2024, 1, 1), 1)], "VendorID bigint, pickup timestamp_ntz, passenger_count bigint")
    with pytest.raises(MissingColumnsError) as error:
        standardize(df, FIELDS)
    assert "extra" in str(error.value)


def test_time_zone_does_not_move_the_day(spark):
    df = frame(spark, [(1, datetime(2024, 1, 1, 23, 59, 59), 1, 0.0)], "VendorID bigint, pickup timestamp_ntz, passenger_count bigint, extra double")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert standardize(df, FIELDS).first().pickup_date == date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_strict_text_fails_naming_column_and_lenient_nulls(spark):
    # Made-up text rows: one malformed passenger count.
    df = frame(
        spark,
        [("1", "2024-01-05 10:00:00", "2", "0.5"), ("2", "2024-01-05 11:00:00", "x", "1.0")],
        "VendorID string, pickup string, passenger_count string, extra string",
    )
    lenient = standardize(df, FIELDS, on_error="null").collect()
    assert [r.passengers for r in lenient] == [2, None]
    assert lenient[0].pickup_date == date(2024, 1, 5)
    with pytest.raises(PySparkException) as error:
        standardize(df, FIELDS, on_error="fail").collect()
    assert "passenger_count" in str(error.value)


def test_strict_numeric_overflow_names_column(spark):
    df = frame(spark, [(4294967297, datetime(2024, 1, 1), 1, 0.0)], "VendorID bigint, pickup timestamp_ntz, passenger_count bigint, extra double")
    with pytest.raises(PySparkException) as error:
        standardize(df, FIELDS).collect()
    assert "VendorID" in str(error.value)
    assert standardize(df, FIELDS, on_error="null").first().vendor_id is None


def test_strict_mode_does_not_depend_on_ansi_setting(spark):
    df = frame(spark, [(4294967297, datetime(2024, 1, 1), 1, 0.0)], "VendorID bigint, pickup timestamp_ntz, passenger_count bigint, extra double")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(PySparkException, match="VendorID"):
            standardize(df, FIELDS).collect()
        assert standardize(df, FIELDS, on_error="null").first().vendor_id is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
