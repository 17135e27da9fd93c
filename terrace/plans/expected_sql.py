"""Plain SQL statements of what some jobs return, kept beside the jobs as `.sql` files.

Each file is a single `SELECT` over the landed tables registered under their
file names (`yellow_trips`, `yellow_trips_resent`, `green_trips`,
`trip_feed_text`, `trip_deliveries`, `lineitem`, `orders`, `customer`). They are written for DuckDB,
and the tests run them to check the Spark jobs against an independent engine.
"""

from __future__ import annotations

from importlib.resources import files

# Job name -> file holding the SQL that states its result.
EXPECTED_SQL_FILES = {
    "summarize_by_keys": "revenue_by_day_and_vendor.sql",
    "not_null_check_report": "trip_null_counts.sql",
    "standardize_feed_lenient": "feed_lenient_conversion.sql",
    "feed_conversion_report": "feed_conversion_counts.sql",
    "quarantine_feed_rows": "feed_quarantined_rows.sql",
    "green_dropped_trips_by_rule": "green_trip_rule_drops.sql",
    "resent_overlap_report": "resent_overlap_by_day.sql",
    "deduplicated_daily_revenue": "daily_revenue_resent_once.sql",
    "revenue_by_source_file": "daily_revenue_by_file.sql",
    "late_trip_delay_report": "late_trips_by_copy.sql",
    "daily_revenue_history": "daily_revenue_versions.sql",
    "run_value_tests": "value_test_failures.sql",
    "delivery_drift_report": "file_drift_by_column.sql",
    "peak_trips_underway": "daily_trip_peaks.sql",
}

# Job name -> SQL stating every column of its result except the run's time stamp.
EXPECTED_SQL_WITHOUT_STAMP = {
    "refresh_green_layers": "green_daily_revenue.sql",
    "refresh_lineitem_layers": "daily_lineitem_revenue.sql",
    "refresh_with_resent_file": "daily_revenue_both_deliveries.sql",
    "incremental_daily_revenue": "daily_revenue_both_deliveries.sql",
    "rebuild_pickup_days": "daily_revenue_relabelled_week.sql",
}


def read_sql(file_name: str) -> str:
    return files("terrace.plans").joinpath(file_name).read_text()


def expected_sql(job: str) -> str:
    return read_sql(EXPECTED_SQL_FILES[job])
