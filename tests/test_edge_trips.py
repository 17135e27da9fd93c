"""One hand-built trip per rule, pushed through all four layers."""

from datetime import date, datetime

import pytest

from terrace.plans.layers import refresh_all
from terrace.plans.trips import YELLOW
from terrace.sources.tables import scan_table
from tests.conftest import namespace

SOURCE_SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, "
    "trip_distance double, RatecodeID bigint, store_and_fwd_flag string, PULocationID int, DOLocationID int, "
    "payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, Airport_fee double"
)

T = datetime
NAN = float("nan")
# (pickup, dropoff, passengers, distance, payment code, total): each row exercises one rule.
EDGE_TRIPS = [
    (T(2024, 1, 1, 8, 0), T(2024, 1, 1, 8, 10), 1, 2.0, 1, 10.0),
    (T(2024, 1, 1, 8, 0), T(2024, 1, 1, 8, 10), 1, 2.0, 1, 10.0),
    (T(2024, 1, 1, 23, 59, 59), T(2024, 1, 2, 0, 20), None, 5.0, 1, 40.0),
    (T(2024, 1, 1, 9, 0), T(2024, 1, 1, 9, 0), 0, 0.0, 2, 0.0),
    (T(2024, 1, 2, 0, 0), T(2024, 1, 1, 23, 0), 2, 1.0, 3, 5.0),
    (T(2009, 1, 1, 10, 0), T(2009, 1, 1, 10, 5), 1, 1.0, 4, 7.0),
    (T(2024, 1, 2, 10, 0), T(2024, 1, 2, 10, 5), None, 1.0, 5, 8.0),
    (T(2024, 1, 2, 10, 0), T(2024, 1, 2, 10, 5), 1, 1.0, 6, NAN),
    (T(2024, 1, 2, 11, 0), T(2024, 1, 2, 11, 5), 1, 1.0, 0, 3.0),
    (T(2024, 1, 2, 11, 0), T(2024, 1, 2, 11, 5), 1, 1.0, 7, 6.0),
    (T(2024, 1, 2, 11, 0), T(2024, 1, 2, 11, 5), 1, 1.0, None, 9.0),
    (T(2024, 1, 2, 12, 0), T(2024, 1, 2, 12, 5), 1, 1.0, 1, -0.01),
    (T(2024, 1, 2, 12, 0), T(2024, 1, 2, 12, 5), 1, -1.0, 1, 9.0),
    (T(2024, 1, 2, 12, 0), T(2024, 1, 2, 12, 5), 1, None, 1, 9.0),
    (None, T(2024, 1, 2, 12, 5), 1, 1.0, 1, 9.0),
    (T(2024, 1, 2, 12, 0), None, 1, 1.0, 1, 9.0),
    (T(2024, 1, 2, 12, 0), T(2024, 1, 2, 12, 5), 1, 1.0, 1, None),
]

EXPECTED_REPORT = [
    (date(2009, 1, 1), "dispute", 1, 1, 1.0, 7.0, 7.0),
    (date(2024, 1, 1), "cash", 1, 0, 0.0, 0.0, 0.0),
    (date(2024, 1, 1), "credit_card", 3, 2, 9.0, 60.0, 20.0),
    (date(2024, 1, 2), "no_charge", 1, 2, 1.0, 5.0, 5.0),
    (date(2024, 1, 2), "not_provided", 3, 3, 3.0, 18.0, 6.0),
    (date(2024, 1, 2), "unknown", 1, None, 1.0, 8.0, 8.0),
    (date(2024, 1, 2), "voided_trip", 1, 1, 1.0, NAN, NAN),
]


def source_rows():
    return [
        (1, p, d, n, dist, 1, "N", 132, 10, code, 10.0, 0.5, 0.5, 1.0, 0.0, 1.0, total, 2.5, 0.0)
        for p, d, n, dist, code, total in EDGE_TRIPS
    ]


@pytest.fixture(scope="module")
def edge_refresh(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("edge") / "edge_trips.parquet")
    spark.createDataFrame(source_rows(), SOURCE_SCHEMA).coalesce(1).write.parquet(path)
    spec = YELLOW.in_namespace(namespace("edge"))
    counts = {r.layer: r.rows_written for r in refresh_all(spark, path, spec).collect()}
    return spec, counts


def test_layer_counts(edge_refresh):
    _, counts = edge_refresh
    assert counts == {"raw": 17, "base": 14, "curated": 11, "enriched": 7}


def _same(a, b):
    if isinstance(a, float) and a != a:
        return isinstance(b, float) and b != b
    return a == b


def test_report_values(spark, edge_refresh):
    spec, _ = edge_refresh
    rows = (
        scan_table(spark, spec.names.enriched)
        .orderBy("pickup_date", "payment_type_name")
        .select("pickup_date", "payment_type_name", "trip_count", "passenger_count", "total_trip_distance", "total_revenue", "average_trip_amount")
        .collect()
    )
    assert len(rows) == len(EXPECTED_REPORT)
    for got, want in zip(rows, EXPECTED_REPORT):
        assert all(_same(a, b) for a, b in zip(tuple(got), want)), (got, want)


def test_curated_labels_and_lineage(spark, edge_refresh):
    spec, _ = edge_refresh
    curated = scan_table(spark, spec.names.curated)
    assert curated.columns[-2:] == ["payment_type_name", "_curated_processed_at"]
    labels = {r.payment_type: r.payment_type_name for r in curated.select("payment_type", "payment_type_name").collect()}
    assert labels == {
        1: "credit_card", 2: "cash", 3: "no_charge", 4: "dispute", 5: "unknown", 6: "voided_trip",
        0: "not_provided", 7: "not_provided", None: "not_provided",
    }
    stamps = curated.select("_source_system", "_curated_processed_at", "_base_processed_at").distinct().collect()
    assert len(stamps) == 1 and stamps[0]._source_system == "nyc_tlc"


def test_session_time_zone_does_not_move_report_days(spark, tmp_path):
    path = str(tmp_path / "edge_trips.parquet")
    spark.createDataFrame(source_rows(), SOURCE_SCHEMA).coalesce(1).write.parquet(path)
    spec = YELLOW.in_namespace(namespace("edge_zone"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        refresh_all(spark, path, spec)
        days = sorted({(r.pickup_date, r.payment_type_name) for r in scan_table(spark, spec.names.enriched).collect()})
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days == sorted((row[0], row[1]) for row in EXPECTED_REPORT)
