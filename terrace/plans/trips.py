"""Taxi trip configuration: mappings, rules, payment labels and the daily revenue report."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.operators.rules import Rule
from terrace.operators.standardize import DayOf, Field
from terrace.operators.summarize import Measure, summarize
from terrace.plans.spec import CodeLabels, LayerNames, LayerSpec

SOURCE_SYSTEM = "nyc_tlc"

# Payment codes of the trip files and their report labels; any other code,
# and a missing code, is reported as "not_provided".
PAYMENT_LABELS = (
    (1, "credit_card"),
    (2, "cash"),
    (3, "no_charge"),
    (4, "dispute"),
    (5, "unknown"),
    (6, "voided_trip"),
)
PAYMENT_DEFAULT_LABEL = "not_provided"


def trip_fields(pickup: str, dropoff: str) -> tuple[Field | DayOf, ...]:
    """Base trip columns in output order, from a file whose meter times are `pickup` and `dropoff`."""
    return (
        Field("vendor_id", "VendorID", "int"),
        Field("pickup_at", pickup, "timestamp"),
        Field("dropoff_at", dropoff, "timestamp"),
        DayOf("pickup_date", pickup),
        Field("passenger_count", "passenger_count", "int"),
        Field("trip_distance", "trip_distance", "double"),
        Field("pickup_location_id", "PULocationID", "int"),
        Field("dropoff_location_id", "DOLocationID", "int"),
        Field("payment_type", "payment_type", "int"),
        Field("fare_amount", "fare_amount", "double"),
        Field("extra_amount", "extra", "double"),
        Field("mta_tax", "mta_tax", "double"),
        Field("tip_amount", "tip_amount", "double"),
        Field("tolls_amount", "tolls_amount", "double"),
        Field("improvement_surcharge", "improvement_surcharge", "double"),
        Field("total_amount", "total_amount", "double"),
    )


YELLOW_FIELDS = trip_fields("tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN_FIELDS = trip_fields("lpep_pickup_datetime", "lpep_dropoff_datetime")

# Base keeps a trip only when its meter times and charged total are present.
BASE_RULES = (
    Rule("missing_pickup", "pickup_at", "not_null"),
    Rule("missing_dropoff", "dropoff_at", "not_null"),
    Rule("missing_total", "total_amount", "not_null"),
)
# Curated keeps a trip with a pickup day, a total of at least zero and a
# known, non-negative distance.
CURATED_RULES = (
    Rule("missing_pickup_date", "pickup_date", "not_null"),
    Rule("negative_total", "total_amount", "non_negative"),
    Rule("bad_distance", "trip_distance", "non_negative"),
)

DAILY_REVENUE_KEYS = ("pickup_date", "payment_type_name")
DAILY_REVENUE_MEASURES = (
    Measure("trip_count", "count"),
    Measure("passenger_count", "sum", "passenger_count"),
    Measure("total_trip_distance", "sum", "trip_distance"),
    Measure("fare_amount", "sum", "fare_amount"),
    Measure("tip_amount", "sum", "tip_amount"),
    Measure("tolls_amount", "sum", "tolls_amount"),
    Measure("total_revenue", "sum", "total_amount"),
    Measure("average_trip_amount", "avg", "total_amount"),
)

# The enriched model: each pickup day's trips and money by payment label.
DAILY_REVENUE_SQL = """
SELECT
    pickup_date,
    payment_type_name,
    count(*) AS trip_count,
    sum(passenger_count) AS passenger_count,
    sum(trip_distance) AS total_trip_distance,
    sum(fare_amount) AS fare_amount,
    sum(tip_amount) AS tip_amount,
    sum(tolls_amount) AS tolls_amount,
    sum(total_amount) AS total_revenue,
    avg(total_amount) AS average_trip_amount,
    current_timestamp() AS _enriched_processed_at
FROM {curated}
GROUP BY pickup_date, payment_type_name
"""

YELLOW_NAMES = LayerNames.of(
    "raw.nyc_yellow_taxi_trips", "base.taxi_trips", "curated.taxi_trips", "enriched.daily_taxi_revenue"
)
GREEN_NAMES = LayerNames.of(
    "raw.nyc_green_taxi_trips",
    "base.green_taxi_trips",
    "curated.green_taxi_trips",
    "enriched.green_daily_taxi_revenue",
)

YELLOW = LayerSpec(
    source_system=SOURCE_SYSTEM,
    names=YELLOW_NAMES,
    base_fields=YELLOW_FIELDS,
    base_rules=BASE_RULES,
    curated_rules=CURATED_RULES,
    labels=CodeLabels("payment_type", "payment_type_name", PAYMENT_LABELS, PAYMENT_DEFAULT_LABEL),
    report_keys=DAILY_REVENUE_KEYS,
    measures=DAILY_REVENUE_MEASURES,
    model_sql=DAILY_REVENUE_SQL,
    source_checks=("pickup_date", "payment_type_name", "total_amount"),
    model_checks=("pickup_date", "payment_type_name", "trip_count", "total_revenue"),
)

#: The same layers with curated laid out by day, for jobs that read or replace single days.
YELLOW_BY_DAY = replace(YELLOW, curated_partitions=("pickup_date",))

GREEN = replace(YELLOW, names=GREEN_NAMES, base_fields=GREEN_FIELDS)


def daily_revenue_sql(curated: DataFrame) -> DataFrame:
    """The enriched model over curated trips, run as SQL."""
    return curated.sparkSession.sql(DAILY_REVENUE_SQL, curated=curated)


def daily_revenue(curated: DataFrame) -> DataFrame:
    """The same report as `daily_revenue_sql`, through the DataFrame API."""
    return summarize(curated, DAILY_REVENUE_KEYS, DAILY_REVENUE_MEASURES).withColumn(
        "_enriched_processed_at", F.current_timestamp()
    )
