"""Runnable jobs over a folder of landed files.

Each job takes a SparkSession and the folder holding the landed files
(`yellow_trips.parquet`, `yellow_trips_resent.parquet`, `green_trips.parquet`,
`trip_feed_text.parquet`, `lineitem.parquet`, `trip_deliveries.parquet`), does its work on Spark, and
returns the DataFrame it produces (usually a table read back after the write).

Jobs that write tables put them under schemas prefixed with `namespace`
(for example `prod` gives `prod_raw.nyc_yellow_taxi_trips`); a rerun with
the same namespace replaces its tables. Without a namespace every run gets
a fresh one, so runs in one session never overwrite each other's tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators import value_tests
from terrace.operators.compare import bag_fingerprint, keyed_mismatches
from terrace.operators.quality import ChecksFailed, not_null_report
from terrace.operators.summarize import Measure, order_report
from terrace.operators.underway import daily_peaks
from terrace.plans import feed
from terrace.plans.demand import forecast_week
from terrace.plans.deliveries import delivery_overlap, merged_deliveries
from terrace.plans.file_loads import FileLayers, load_files, withdraw_file
from terrace.plans.file_reports import arrival_delays, delivery_drift, file_differences, report_history
from terrace.plans.incremental import incremental_update, publish_report_view, rebuild_days
from terrace.plans.kept_loads import keep_load, read_load, restore_load
from terrace.plans.layers import (
    build_base,
    build_checked,
    build_curated,
    build_enriched,
    data_tests,
    daily_report_frame,
    ingest_raw,
    label_codes,
    raw_frame,
    refresh_all,
    report_from_standardized,
    standardized_frame,
)
from terrace.plans.lineitem import LINEITEM
from terrace.plans.reconcile import dropped_by_rule
from terrace.plans.spec import LAYERS, STAMPS, LayerSpec
from terrace.plans.trips import GREEN, YELLOW, YELLOW_BY_DAY
from terrace.sources.files import scan_parquet
from terrace.sources.tables import TableName, replace_table, scan_table

YELLOW_FILE = "yellow_trips.parquet"
RESENT_FILE = "yellow_trips_resent.parquet"
GREEN_FILE = "green_trips.parquet"
FEED_FILE = "trip_feed_text.parquet"
LINEITEM_FILE = "lineitem.parquet"
DELIVERIES_FILE = "trip_deliveries.parquet"


# Revenue per pickup day and vendor: the keys and measures of the vendor summary.
VENDOR_REPORT_KEYS = ("pickup_date", "vendor_id")
VENDOR_REPORT_MEASURES = (
    Measure("trip_count", "count"),
    Measure("passenger_count", "sum", "passenger_count"),
    Measure("total_revenue", "sum", "total_amount"),
    Measure("average_trip_amount", "avg", "total_amount"),
)


def landed(data_dir: str, file_name: str) -> str:
    return data_dir.rstrip("/") + "/" + file_name


def run_spec(spec: LayerSpec, job: str, namespace: str | None = None) -> LayerSpec:
    """`spec` with its tables under `namespace`, or under a fresh namespace of this run's own."""
    return spec.in_namespace(namespace or f"{job}_{uuid.uuid4().hex[:8]}")


def resent_raw_name(spec: LayerSpec) -> TableName:
    return spec.names.raw.sibling("_resent")


# --- the four layers ---------------------------------------------------------------------


def ingest_raw_trips(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """The landed yellow file in the raw table, unchanged, with provenance columns."""
    spec = run_spec(YELLOW, "ingest_raw_trips", namespace)
    ingest_raw(spark, landed(data_dir, YELLOW_FILE), spec)
    return scan_table(spark, spec.names.raw)


def build_base_trips(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Typed, renamed base trips with pickup, dropoff and total present."""
    spec = run_spec(YELLOW, "build_base_trips", namespace)
    ingest_raw(spark, landed(data_dir, YELLOW_FILE), spec)
    build_base(spark, spec)
    return scan_table(spark, spec.names.base)


def build_curated_trips(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Base trips that pass the business rules, with the payment label."""
    spec = run_spec(YELLOW, "build_curated_trips", namespace)
    refresh_all(spark, landed(data_dir, YELLOW_FILE), spec, stop_after="curated")
    return scan_table(spark, spec.names.curated)


def build_enriched_daily_revenue(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """The tested daily revenue table, built by the SQL model after a full refresh."""
    spec = run_spec(YELLOW, "build_enriched_daily_revenue", namespace)
    refresh_all(spark, landed(data_dir, YELLOW_FILE), spec)
    return scan_table(spark, spec.names.enriched)


def refresh_all_layers(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Full refresh of the four yellow layers; one row per layer with the rows written."""
    return refresh_all(spark, landed(data_dir, YELLOW_FILE), run_spec(YELLOW, "refresh_all_layers", namespace))


def daily_revenue_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's revenue by payment type straight from the landed yellow file; writes nothing."""
    return daily_report_frame(spark, landed(data_dir, YELLOW_FILE), YELLOW)


def _fingerprints(spark: SparkSession, spec: LayerSpec) -> dict[str, object]:
    stamps = list(STAMPS.values())
    return {layer: bag_fingerprint(scan_table(spark, getattr(spec.names, layer)), stamps) for layer in LAYERS[:3]}


def rerun_refresh_all_layers(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Refresh twice; per layer, row counts of both runs and whether the second reproduced the first.

    Trip layers are compared as bags through one-pass fingerprints; the
    report is compared key by key with a relative tolerance of 1e-9.
    """
    spec = run_spec(YELLOW, "rerun_refresh_all_layers", namespace)
    path = landed(data_dir, YELLOW_FILE)
    first_counts = {r.layer: r.rows_written for r in refresh_all(spark, path, spec).collect()}
    first = _fingerprints(spark, spec)
    snapshot = spec.names.enriched.sibling("_first_run")
    replace_table(scan_table(spark, spec.names.enriched), snapshot)
    second_counts = {r.layer: r.rows_written for r in refresh_all(spark, path, spec).collect()}
    second = _fingerprints(spark, spec)
    same = {layer: tuple(first[layer]) == tuple(second[layer]) for layer in first}
    mismatches = keyed_mismatches(
        scan_table(spark, snapshot), scan_table(spark, spec.names.enriched), spec.report_keys, exclude=[STAMPS["enriched"]]
    )
    same["enriched"] = mismatches == 0
    rows = [(layer, first_counts[layer], second_counts[layer], same[layer]) for layer in LAYERS]
    return spark.createDataFrame(rows, "layer string, rows_first bigint, rows_second bigint, same_rows boolean")


def reingest_raw_replaces(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Raw after loading the yellow file and then the resent file: only the second remains."""
    spec = run_spec(YELLOW, "reingest_raw_replaces", namespace)
    ingest_raw(spark, landed(data_dir, YELLOW_FILE), spec)
    ingest_raw(spark, landed(data_dir, RESENT_FILE), spec)
    return scan_table(spark, spec.names.raw)


def run_data_tests(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """The seven not-null tests on the published curated and enriched tables."""
    spec = run_spec(YELLOW, "run_data_tests", namespace)
    refresh_all(spark, landed(data_dir, YELLOW_FILE), spec)
    return data_tests(spark, spec)


def daily_revenue_fallback(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """The daily revenue table built through the DataFrame API instead of the SQL model."""
    spec = run_spec(YELLOW, "daily_revenue_fallback", namespace)
    refresh_all(spark, landed(data_dir, YELLOW_FILE), spec, stop_after="curated")
    build_enriched(spark, spec, route="dataframe")
    return scan_table(spark, spec.names.enriched)


def ordered_daily_revenue(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """The daily revenue table read in (pickup_date, payment_type_name) order."""
    spec = run_spec(YELLOW, "ordered_daily_revenue", namespace)
    refresh_all(spark, landed(data_dir, YELLOW_FILE), spec)
    return order_report(scan_table(spark, spec.names.enriched), spec.report_keys)


def refresh_green_layers(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """The four layers over the green-cab file; returns its daily revenue table."""
    spec = run_spec(GREEN, "refresh_green_layers", namespace)
    refresh_all(spark, landed(data_dir, GREEN_FILE), spec)
    return scan_table(spark, spec.names.enriched)


def refresh_lineitem_layers(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """The four layers over lineitem; returns revenue per ship day and return flag."""
    spec = run_spec(LINEITEM, "refresh_lineitem_layers", namespace)
    refresh_all(spark, landed(data_dir, LINEITEM_FILE), spec)
    return scan_table(spark, spec.names.enriched)


# --- drifted and text deliveries ---------------------------------------------------------


def standardize_feed_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text export in base columns; values that do not convert become NULL."""
    return feed.standardize_text(scan_parquet(spark, landed(data_dir, FEED_FILE)), YELLOW, on_error="null")


def standardize_drifted_resent(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Base trips from the resent file, whose column case and types drifted."""
    spec = run_spec(YELLOW, "standardize_drifted_resent", namespace)
    ingest_raw(spark, landed(data_dir, RESENT_FILE), spec)
    build_base(spark, spec)
    return scan_table(spark, spec.names.base)


def quarantine_feed_rows(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Rows of the text export with values that fail conversion, naming the failing columns.

    The good rows are written to a standardized table alongside.
    """
    spec = run_spec(YELLOW, "quarantine_feed_rows", namespace)
    good = spec.names.base.sibling("_from_feed")
    quarantine = spec.names.raw.sibling("_feed_quarantine")
    feed.split_feed(scan_parquet(spark, landed(data_dir, FEED_FILE)), YELLOW, good, quarantine)
    return scan_table(spark, quarantine)


def feed_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept column of the text export: NULL, converting and failing values."""
    return feed.conversion_report(scan_parquet(spark, landed(data_dir, FEED_FILE)), YELLOW)


# --- checks and reports ------------------------------------------------------------------


def not_null_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null test of every column of the landed yellow file, in one pass."""
    trips = scan_parquet(spark, landed(data_dir, YELLOW_FILE))
    return not_null_report(trips, "yellow_trips", trips.columns)


def summarize_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trips grouped by pickup day and vendor: trips, passengers, revenue, mean total.

    The curated rows come from the landed yellow file through the base and
    curated rules inside the plan (one scan, one shuffle, nothing written);
    over a stored curated table the same call is `summarize(scan_table(...),
    keys, measures)`.
    """
    return daily_report_frame(spark, landed(data_dir, YELLOW_FILE), YELLOW, VENDOR_REPORT_KEYS, VENDOR_REPORT_MEASURES)


def dropped_trips_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each base and curated rule removes from the landed yellow file."""
    trips = scan_parquet(spark, landed(data_dir, YELLOW_FILE))
    return dropped_by_rule(standardized_frame(trips, YELLOW, keep_lineage=False), YELLOW)


def green_dropped_trips_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each base and curated rule removes from the landed green file, under its own mapping."""
    trips = scan_parquet(spark, landed(data_dir, GREEN_FILE))
    return dropped_by_rule(standardized_frame(trips, GREEN, keep_lineage=False), GREEN)


def daily_revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup day's trips and revenue per pickup zone, straight from the landed yellow file.

    One busy zone (an airport) holds about a tenth of all trips; partial
    aggregation in every task keeps it from loading one reducer.
    """
    measures = (
        Measure("trip_count", "count"),
        Measure("passenger_count", "sum", "passenger_count"),
        Measure("total_trip_distance", "sum", "trip_distance"),
        Measure("total_revenue", "sum", "total_amount"),
        Measure("average_trip_amount", "avg", "total_amount"),
    )
    return daily_report_frame(spark, landed(data_dir, YELLOW_FILE), YELLOW, ("pickup_date", "pickup_location_id"), measures)


def deduplicated_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue by payment label over both yellow deliveries, a re-sent row counted once."""
    first = scan_parquet(spark, landed(data_dir, YELLOW_FILE))
    later = scan_parquet(spark, landed(data_dir, RESENT_FILE))
    return report_from_standardized(merged_deliveries(first, later, YELLOW), YELLOW)


def resent_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup day of the resent delivery: its rows, exact repeats of the first delivery, and new rows."""
    first = scan_parquet(spark, landed(data_dir, YELLOW_FILE))
    later = scan_parquet(spark, landed(data_dir, RESENT_FILE))
    return delivery_overlap(first, later, YELLOW)


def failed_overwrite_keeps_table(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Base after a replacement by the strict text standardization failed: unchanged.

    Raises if the replacement unexpectedly succeeds.
    """
    spec = run_spec(YELLOW, "failed_overwrite_keeps_table", namespace)
    ingest_raw(spark, landed(data_dir, YELLOW_FILE), spec)
    build_base(spark, spec)
    strict = feed.standardize_text(scan_parquet(spark, landed(data_dir, FEED_FILE)), YELLOW, on_error="fail")
    try:
        replace_table(strict, spec.names.base)
    except Exception as failure:
        if "cannot be converted" not in str(failure):
            raise
        return scan_table(spark, spec.names.base)
    raise AssertionError("the strict standardization of the text export was expected to fail")


def publish_blocked_by_failed_check(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """The check report of a report model built from raw, whose NULL pickup days block publication."""
    spec = run_spec(YELLOW, "publish_blocked_by_failed_check", namespace)
    refresh_all(spark, landed(data_dir, YELLOW_FILE), spec)
    published = bag_fingerprint(scan_table(spark, spec.names.enriched))
    unfiltered = label_codes(standardized_frame(scan_table(spark, spec.names.raw), spec), spec)
    model = spark.sql(spec.model_sql, curated=unfiltered)
    try:
        build_checked(spark, model, spec.names.enriched, spec.model_checks)
    except ChecksFailed as failure:
        if tuple(bag_fingerprint(scan_table(spark, spec.names.enriched))) != tuple(published):
            raise AssertionError("a refused publication changed the published table") from failure
        report = failure.report_df(spark)
        return report.select("column_name", "check", "failures", "passed")
    raise AssertionError("the model built from raw was expected to fail its not-null tests")


# --- deliveries and publication modes ----------------------------------------------------


def refresh_with_resent_file(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """All layers from both yellow deliveries; each lands in its own raw table."""
    spec = run_spec(YELLOW, "refresh_with_resent_file", namespace)
    resent_raw = resent_raw_name(spec)
    ingest_raw(spark, landed(data_dir, YELLOW_FILE), spec)
    ingest_raw(spark, landed(data_dir, RESENT_FILE), spec.with_names(spec.names.with_tables(raw=resent_raw)))
    build_base(spark, spec, raw_tables=[spec.names.raw, resent_raw])
    build_curated(spark, spec)
    build_enriched(spark, spec)
    return scan_table(spark, spec.names.enriched)


def incremental_daily_revenue(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """The report after a late delivery replaced only the pickup days it touches."""
    spec = run_spec(YELLOW_BY_DAY, "incremental_daily_revenue", namespace)
    refresh_all(spark, landed(data_dir, YELLOW_FILE), spec)
    incremental_update(spark, landed(data_dir, RESENT_FILE), spec, resent_raw_name(spec))
    return scan_table(spark, spec.names.enriched)


def rebuild_pickup_days(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 8),
    last: date = date(2024, 1, 14),
    labels: Mapping[int, str] = MappingProxyType({0: "flex_fare"}),
    namespace: str | None = None,
) -> DataFrame:
    """The daily revenue table after payment codes got new `labels`, which hold for the pickup days from `first` to `last` only."""
    spec = run_spec(YELLOW_BY_DAY, "rebuild_pickup_days", namespace)
    refresh_all(spark, landed(data_dir, YELLOW_FILE), spec)
    relabelled = replace(spec.labels, labels=tuple((dict(spec.labels.labels) | dict(labels)).items()))
    rebuild_days(spark, replace(spec, labels=relabelled), first, last)
    return scan_table(spark, spec.names.enriched)


def restore_previous_load(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Daily revenue in three versions: of the yellow file, of the resent file that replaced it by mistake, and after the first was restored."""
    spec = run_spec(YELLOW, "restore_previous_load", namespace)
    for file_name in (YELLOW_FILE, RESENT_FILE):
        refresh_all(spark, landed(data_dir, file_name), spec)
        keep_load(spark, spec)
    restore_load(spark, spec, 1)
    reports = [read_load(spark, spec, 1, "enriched"), read_load(spark, spec, 2, "enriched"), scan_table(spark, spec.names.enriched)]
    versions = [report.select(F.lit(number).alias("version"), "*") for number, report in enumerate(reports, 1)]
    return versions[0].unionByName(versions[1]).unionByName(versions[2])


def delivered_layers(job: str, namespace: str | None = None) -> FileLayers:
    """The yellow layers as fed by daily files that may be delivered again."""
    return FileLayers(run_spec(YELLOW, job, namespace), "file_id", "delivered_at")


def load_landed_copies(spark: SparkSession, data_dir: str, layers: FileLayers, as_of: datetime | None = None) -> int:
    """Load the copies that had landed by `as_of` (all, when None) and are not loaded yet."""
    rows = raw_frame(spark, landed(data_dir, DELIVERIES_FILE), layers.spec)
    return load_files(spark, rows if as_of is None else rows.where(F.col(layers.delivered) <= F.lit(as_of)), layers)


def load_trip_deliveries(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """The daily revenue table after loading the daily files that have landed since the last run."""
    layers = delivered_layers("load_trip_deliveries", namespace)
    load_landed_copies(spark, data_dir, layers)
    return scan_table(spark, layers.spec.names.enriched)


def withdraw_trip_file(spark: SparkSession, data_dir: str, file_id: int | None = None, namespace: str | None = None) -> DataFrame:
    """The daily revenue table after one daily file was taken back out of every layer; by default the largest."""
    layers = delivered_layers("withdraw_trip_file", namespace)
    load_landed_copies(spark, data_dir, layers)
    if file_id is None:
        sizes = scan_table(spark, layers.spec.names.raw).groupBy(layers.file).count()
        largest = sizes.orderBy(F.desc("count"), layers.file).first()
        file_id = largest[layers.file] if largest else None
    withdraw_file(spark, layers, file_id)
    return scan_table(spark, layers.spec.names.enriched)


def revenue_by_source_file(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Daily revenue by payment label and daily file: what each file in force adds to the report."""
    layers = delivered_layers("revenue_by_source_file", namespace)
    load_landed_copies(spark, data_dir, layers)
    totals = scan_table(spark, layers.by_file)
    keys = [*layers.spec.report_keys, layers.file]
    return totals.select(*keys, *(c for c in totals.columns if c not in keys))


def late_trip_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed copy of a daily file: how many trips it brought how many days after their pickup day."""
    copies = scan_parquet(spark, landed(data_dir, DELIVERIES_FILE))
    return arrival_delays(copies, "file_id", "delivered_at", "tpep_pickup_datetime")


def daily_revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of daily revenue by payment label as daily files landed, and how long each held."""
    copies = scan_parquet(spark, landed(data_dir, DELIVERIES_FILE))
    return report_history(copies, YELLOW, "file_id", "delivered_at", "total_amount")


def audit_loaded_files(spark: SparkSession, data_dir: str, raw_table: TableName) -> DataFrame:
    """Per daily file: the rows that a raw table lacks of the latest landed copy, and those it has beyond it."""
    copies = scan_parquet(spark, landed(data_dir, DELIVERIES_FILE))
    latest = copies.groupBy("file_id").agg(F.max("delivered_at").alias("delivered_at"))
    trip_columns = [c for c in copies.columns if c not in ("file_id", "delivered_at")]
    current = copies.join(F.broadcast(latest), ["file_id", "delivered_at"], "left_semi")
    found = file_differences(current, scan_table(spark, raw_table), "file_id", trip_columns)
    matches = (F.col("missing_rows") == 0) & (F.col("surplus_rows") == 0)
    return found.withColumnRenamed("loaded_rows", "raw_rows").withColumn("matches", matches)


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed copy of a daily file and column: how far its mix of values is from that of the week before."""
    copies = scan_parquet(spark, landed(data_dir, DELIVERIES_FILE))
    names = ("VendorID", "passenger_count", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type")
    compared = {"pickup_hour": F.hour("tpep_pickup_datetime")} | {name: F.col(name) for name in names}
    return delivery_drift(copies, "file_id", "delivered_at", compared)


def peak_trips_underway(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Per calendar day the most curated yellow trips underway at one moment, and when that was."""
    spec = run_spec(YELLOW, "peak_trips_underway", namespace)
    refresh_all(spark, landed(data_dir, YELLOW_FILE), spec, stop_after="curated")
    peaks = daily_peaks(scan_table(spark, spec.names.curated), "pickup_at", "dropoff_at")
    return peaks.withColumnRenamed("peak", "peak_trips")


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yellow trips to be expected in each pickup zone and hour from January 25 to 31, learned from the days before."""
    trips = scan_parquet(spark, landed(data_dir, YELLOW_FILE))
    found = forecast_week(trips, "PULocationID", "tpep_pickup_datetime", datetime(2024, 1, 1), datetime(2024, 1, 25))
    return found.withColumnRenamed("zone", "pickup_zone")


def run_value_tests(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Tests of keys, codes and links on the trip tables and the order tables; failing rows are kept as tables."""
    spec = run_spec(YELLOW, "run_value_tests", namespace)
    refresh_all(spark, landed(data_dir, YELLOW_FILE), spec)
    raw, enriched = scan_table(spark, spec.names.raw), scan_table(spark, spec.names.enriched)
    lineitem, orders, customer = (scan_parquet(spark, landed(data_dir, f"{name}.parquet")) for name in ("lineitem", "orders", "customer"))
    tests = [
        value_tests.unique("enriched", enriched, "pickup_date", "payment_type_name"),
        value_tests.unique("lineitem", lineitem, "l_orderkey", "l_linenumber"),
        value_tests.accepted_values("raw", raw, "payment_type", range(7)),
        value_tests.accepted_values("raw", raw, "store_and_fwd_flag", ("Y", "N")),
        value_tests.accepted_values("orders", orders, "o_orderstatus", ("F", "O", "P")),
        value_tests.relationships("lineitem", lineitem, "l_orderkey", orders, "o_orderkey"),
        value_tests.relationships("orders", orders, "o_custkey", customer, "c_custkey"),
    ]
    return value_tests.run_value_tests(spark, tests, f"{spec.names.enriched.schema}_failures")


def daily_revenue_view(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """One read of the report published as a stored view over curated."""
    spec = run_spec(YELLOW, "daily_revenue_view", namespace)
    refresh_all(spark, landed(data_dir, YELLOW_FILE), spec)
    publish_report_view(spark, spec)
    return scan_table(spark, spec.names.enriched)


def materialize_daily_revenue(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """The report rebuilt from curated with no data tests (models-only run)."""
    spec = run_spec(YELLOW, "materialize_daily_revenue", namespace)
    refresh_all(spark, landed(data_dir, YELLOW_FILE), spec, stop_after="curated")
    build_enriched(spark, spec, run_tests=False)
    return scan_table(spark, spec.names.enriched)

