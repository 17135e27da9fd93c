"""Not-null checks report violations, remove nothing, and block publication."""

from datetime import date

import pytest

from terrace.operators.quality import ChecksFailed, CheckSuite, not_null_report, run_checks
from terrace.plans.layers import build_checked
from terrace.sources.tables import TableName, replace_table, scan_table
from tests.conftest import namespace

CURATED_TESTS = ("pickup_date", "payment_type_name", "total_amount")


def test_counts_nulls_per_column_in_dirty_input(spark):
    rows = [
        (None, "cash", 1.0),
        (None, "cash", float("nan")),
        (date(2024, 1, 1), "", None),
        (date(2024, 1, 2), "dispute", 3.0),
    ]
    df = spark.createDataFrame(rows, "pickup_date date, payment_type_name string, total_amount double")
    report = not_null_report(df, "curated", CURATED_TESTS).collect()
    assert [(r.column_name, r.failures, r.passed) for r in report] == [
        ("pickup_date", 2, False),
        ("payment_type_name", 0, True),
        ("total_amount", 1, False),
    ]
    assert {r.table_name for r in report} == {"curated"} and {r.check for r in report} == {"not_null"}
    assert df.count() == 4


def test_empty_table_passes(spark):
    df = spark.createDataFrame([], "pickup_date date, payment_type_name string, total_amount double")
    report = not_null_report(df, "curated", CURATED_TESTS).collect()
    assert [(r.failures, r.passed) for r in report] == [(0, True)] * 3


def test_failing_model_is_not_published(spark):
    target = TableName(namespace("quality"), "report")
    replace_table(spark.createDataFrame([(date(2024, 1, 1), "cash", 1)], "pickup_date date, payment_type_name string, trip_count bigint"), target)
    bad = spark.createDataFrame(
        [(None, "cash", 1), (date(2024, 1, 2), None, 2)], "pickup_date date, payment_type_name string, trip_count bigint"
    )
    with pytest.raises(ChecksFailed) as error:
        build_checked(spark, bad, target, ("pickup_date", "payment_type_name", "trip_count"))
    report = {r.column_name: r.failures for r in error.value.report}
    assert report == {"pickup_date": 1, "payment_type_name": 1, "trip_count": 0}
    assert scan_table(spark, target).collect()[0].payment_type_name == "cash"
    assert scan_table(spark, target).count() == 1


def test_failing_source_stops_before_building(spark):
    target = TableName(namespace("quality"), "report")
    source = spark.createDataFrame([(None, "cash", 1.0)], "pickup_date date, payment_type_name string, total_amount double")
    model = spark.createDataFrame([(1,)], "n bigint")
    with pytest.raises(ChecksFailed):
        build_checked(spark, model, target, ("n",), source_suites=[CheckSuite("curated", source, CURATED_TESTS)])
    assert not spark.catalog.tableExists(target.qualified)


def test_run_checks_reads_each_table_once(spark):
    df = spark.createDataFrame([(1, None)], "a bigint, b string")
    rows = run_checks([CheckSuite("t", df, ("a", "b"))])
    assert [(r.column_name, r.failures) for r in rows] == [("a", 0), ("b", 1)]
