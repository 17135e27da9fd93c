"""Jobs against plain SQL statements of their results, run on DuckDB over the same landed tables."""

import pytest

from terrace.plans import jobs
from terrace.plans.expected_sql import EXPECTED_SQL_FILES, EXPECTED_SQL_WITHOUT_STAMP, read_sql
from tests.conftest import assert_same_bag, data_dir, duckdb_rows

TABLES = ("yellow_trips", "yellow_trips_resent", "green_trips", "trip_feed_text", "lineitem", "trip_deliveries", "orders", "customer")
FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", sorted(EXPECTED_SQL_FILES))
def test_job_matches_expected_sql(spark, job, folder):
    source = data_dir(folder)
    result = getattr(jobs, job)(spark, source)
    columns, expected = duckdb_rows(read_sql(EXPECTED_SQL_FILES[job]), source, TABLES)
    assert result.columns == columns
    assert_same_bag(result.collect(), expected)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", sorted(EXPECTED_SQL_WITHOUT_STAMP))
def test_report_matches_expected_sql(spark, job, folder):
    source = data_dir(folder)
    result = getattr(jobs, job)(spark, source)
    assert result.columns[-1] == "_enriched_processed_at"
    if job not in ("incremental_daily_revenue", "withdraw_trip_file", "rebuild_pickup_days"):
        assert result.select("_enriched_processed_at").distinct().count() == 1
    columns, expected = duckdb_rows(read_sql(EXPECTED_SQL_WITHOUT_STAMP[job]), source, TABLES)
    assert result.columns[:-1] == columns
    assert_same_bag(result.drop("_enriched_processed_at").collect(), expected)
