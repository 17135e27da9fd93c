"""Laws of the layer jobs: counts reconcile, routes agree, failures keep tables, reruns reproduce."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from terrace.operators.compare import bag_fingerprint, keyed_mismatches
from terrace.operators.standardize import MissingColumnsError
from terrace.plans import jobs
from terrace.plans.layers import build_base, build_enriched, ingest_raw, refresh_all
from terrace.plans.spec import STAMPS
from terrace.plans.trips import YELLOW
from terrace.sources.tables import scan_table
from tests.conftest import data_dir, namespace

SF = data_dir("sf0.001")
YELLOW_PATH = f"{SF}/yellow_trips.parquet"


@pytest.fixture(scope="module")
def refreshed(spark):
    spec = YELLOW.in_namespace(namespace("layers"))
    counts = {r.layer: r.rows_written for r in refresh_all(spark, YELLOW_PATH, spec).collect()}
    return spec, counts


def test_counts_reconcile(spark, refreshed):
    spec, counts = refreshed
    source_rows = spark.read.parquet(YELLOW_PATH).count()
    assert counts["raw"] == source_rows >= counts["base"] >= counts["curated"]
    enriched = scan_table(spark, spec.names.enriched)
    assert enriched.agg(F.sum("trip_count")).first()[0] == counts["curated"]
    assert enriched.count() == enriched.select(*spec.report_keys).distinct().count() == counts["enriched"]
    for layer, rows in counts.items():
        assert scan_table(spark, getattr(spec.names, layer)).count() == rows


def test_drops_reconcile_rule_by_rule(spark, refreshed):
    _, counts = refreshed
    drops = jobs.dropped_trips_by_rule(spark, SF).collect()
    by_layer = {"base": 0, "curated": 0}
    for r in drops:
        by_layer[r.layer] += r.rows_dropped
    assert len(drops) == 6
    assert by_layer == {"base": counts["raw"] - counts["base"], "curated": counts["base"] - counts["curated"]}


def test_sql_model_equals_dataframe_route(spark, refreshed):
    spec, _ = refreshed
    sql_report = scan_table(spark, spec.names.enriched)
    other = spec.with_names(spec.names.with_tables(enriched=spec.names.enriched.sibling("_dataframe")))
    build_enriched(spark, other, route="dataframe")
    df_report = scan_table(spark, other.names.enriched)
    assert df_report.columns == sql_report.columns
    assert keyed_mismatches(sql_report, df_report, spec.report_keys, exclude=[STAMPS["enriched"]]) == 0


def test_raw_keeps_source_and_adds_provenance(spark, refreshed):
    spec, _ = refreshed
    raw = scan_table(spark, spec.names.raw)
    source = spark.read.parquet(YELLOW_PATH)
    assert raw.columns == source.columns + ["_source_file", "_source_system", "_ingested_at"]
    assert [f.dataType for f in raw.schema.fields][:19] == [f.dataType for f in source.schema.fields]
    lineage = raw.select("_source_file", "_source_system", "_ingested_at").distinct().collect()
    assert len(lineage) == 1 and lineage[0]._source_file.endswith("yellow_trips.parquet")
    assert tuple(bag_fingerprint(raw.drop("_source_file", "_source_system", "_ingested_at"))) == tuple(bag_fingerprint(source))


def test_ordered_report_is_in_key_order(spark):
    rows = jobs.ordered_daily_revenue(spark, SF).collect()
    keys = [(r.pickup_date, r.payment_type_name) for r in rows]
    assert keys == sorted(keys)


def test_rerun_reproduces_every_layer(spark):
    rows = jobs.rerun_refresh_all_layers(spark, SF).collect()
    assert [r.layer for r in rows] == ["raw", "base", "curated", "enriched"]
    assert all(r.same_rows and r.rows_first == r.rows_second for r in rows)


def test_second_load_replaces_raw(spark):
    raw = jobs.reingest_raw_replaces(spark, SF)
    resent = spark.read.parquet(f"{SF}/yellow_trips_resent.parquet")
    assert raw.columns[:19] == resent.columns and "vendorid" in raw.columns
    assert tuple(bag_fingerprint(raw.drop("_source_file", "_source_system", "_ingested_at"))) == tuple(bag_fingerprint(resent))


def test_drifted_resent_standardizes(spark):
    base = jobs.standardize_drifted_resent(spark, SF)
    assert base.columns == scan_table(spark, base_table_of_refresh(spark)).columns
    assert base.where(F.col("pickup_at").isNull() | F.col("dropoff_at").isNull() | F.col("total_amount").isNull()).count() == 0


def base_table_of_refresh(spark):
    spec = YELLOW.in_namespace(namespace("shape"))
    ingest_raw(spark, YELLOW_PATH, spec)
    build_base(spark, spec)
    return spec.names.base


def test_missing_column_fails_base_naming_it(spark, tmp_path):
    path = str(tmp_path / "no_extra.parquet")
    spark.read.parquet(YELLOW_PATH).drop("extra").write.parquet(path)
    spec = YELLOW.in_namespace(namespace("missing"))
    assert ingest_raw(spark, path, spec) > 0
    with pytest.raises(MissingColumnsError, match="extra"):
        build_base(spark, spec)


def test_empty_source_gives_empty_typed_tables(spark, tmp_path):
    path = str(tmp_path / "empty.parquet")
    spark.read.parquet(YELLOW_PATH).limit(0).write.parquet(path)
    spec = YELLOW.in_namespace(namespace("empty"))
    counts = [r.rows_written for r in refresh_all(spark, path, spec).collect()]
    assert counts == [0, 0, 0, 0]
    assert len(scan_table(spark, spec.names.enriched).columns) == 11


def test_failed_overwrite_keeps_base(spark):
    kept = jobs.failed_overwrite_keeps_table(spark, SF)
    expected = scan_table(spark, base_table_of_refresh(spark))
    assert kept.columns == expected.columns
    stamps = list(STAMPS.values())
    assert tuple(bag_fingerprint(kept, stamps)) == tuple(bag_fingerprint(expected, stamps))


def test_blocked_publication_reports_and_raises(spark):
    report = {r.column_name: (r.failures, r.passed) for r in jobs.publish_blocked_by_failed_check(spark, SF).collect()}
    raw_null_days = spark.read.parquet(YELLOW_PATH).where("tpep_pickup_datetime IS NULL").count()
    assert report["pickup_date"][0] >= 1 and raw_null_days >= 1
    assert report["trip_count"] == (0, True)


def test_data_tests_pass_on_published_tables(spark):
    rows = jobs.run_data_tests(spark, SF).collect()
    assert [(r.table_name, r.column_name) for r in rows] == [
        ("curated", "pickup_date"), ("curated", "payment_type_name"), ("curated", "total_amount"),
        ("enriched", "pickup_date"), ("enriched", "payment_type_name"), ("enriched", "trip_count"),
        ("enriched", "total_revenue"),
    ]
    assert all(r.passed and r.failures == 0 for r in rows)


def test_not_null_report_covers_every_column(spark):
    rows = jobs.not_null_check_report(spark, SF).collect()
    assert [r.column_name for r in rows] == spark.read.parquet(YELLOW_PATH).columns
    assert {r.column_name for r in rows if r.failures == 0} >= {"VendorID", "PULocationID", "DOLocationID"}


def test_summary_by_other_keys_sums_to_curated(spark, refreshed):
    spec, counts = refreshed
    summary = jobs.summarize_by_keys(spark, SF)
    assert summary.columns == ["pickup_date", "vendor_id", "trip_count", "passenger_count", "total_revenue", "average_trip_amount"]
    assert summary.agg(F.sum("trip_count")).first()[0] == counts["curated"]
    from terrace.operators.summarize import summarize

    stored = summarize(scan_table(spark, spec.names.curated), jobs.VENDOR_REPORT_KEYS, jobs.VENDOR_REPORT_MEASURES)
    assert keyed_mismatches(summary, stored, jobs.VENDOR_REPORT_KEYS) == 0


def test_feed_split_and_report_laws(spark):
    source = spark.read.parquet(f"{SF}/trip_feed_text.parquet")
    rows = source.count()
    quarantined = jobs.quarantine_feed_rows(spark, SF)
    good = jobs.standardize_feed_lenient(spark, SF)
    assert good.count() == rows
    report = jobs.feed_conversion_report(spark, SF).collect()
    assert len(report) == 15
    assert all(r.null_values + r.converted + r.failed == rows for r in report)
    assert quarantined.count() <= sum(r.failed for r in report)
    assert quarantined.where(F.size("bad_columns") == 0).count() == 0


def test_incremental_keeps_untouched_days(spark):
    spec = YELLOW.in_namespace(namespace("incremental"))
    refresh_all(spark, YELLOW_PATH, spec)
    before = {(r.pickup_date, r.payment_type_name): r for r in scan_table(spark, spec.names.enriched).collect()}
    from terrace.plans.incremental import incremental_update

    incremental_update(spark, f"{SF}/yellow_trips_resent.parquet", spec, spec.names.raw.sibling("_resent"))
    resent_days = {
        r.d for r in spark.read.parquet(f"{SF}/yellow_trips_resent.parquet").select(F.to_date("tpep_pickup_datetime").alias("d")).collect()
    }
    after = {(r.pickup_date, r.payment_type_name): r for r in scan_table(spark, spec.names.enriched).collect()}
    untouched = [k for k in before if k[0] not in resent_days]
    assert untouched
    assert all(after[k] == before[k] for k in untouched)
    delivery = F.col("_source_file").contains("yellow_trips_resent")
    base_stamps = {r[0] for r in scan_table(spark, spec.names.base).where(delivery).select("_base_processed_at").distinct().collect()}
    curated_stamps = {r[0] for r in scan_table(spark, spec.names.curated).where(delivery).select("_base_processed_at").distinct().collect()}
    assert len(base_stamps) == 1 and curated_stamps == base_stamps
    # A rerun of the same delivery neither doubles nor loses rows.
    incremental_update(spark, f"{SF}/yellow_trips_resent.parquet", spec, spec.names.raw.sibling("_resent"))
    again = {(r.pickup_date, r.payment_type_name): r.trip_count for r in scan_table(spark, spec.names.enriched).collect()}
    assert again == {k: r.trip_count for k, r in after.items()}


def test_view_reflects_current_curated(spark):
    spec = YELLOW.in_namespace(namespace("view"))
    refresh_all(spark, YELLOW_PATH, spec)
    from terrace.plans.incremental import publish_report_view

    publish_report_view(spark, spec)
    first = scan_table(spark, spec.names.enriched).agg(F.sum("trip_count")).first()[0]
    refresh_all(spark, f"{SF}/yellow_trips_resent.parquet", spec, stop_after="curated")
    second = scan_table(spark, spec.names.enriched).agg(F.sum("trip_count")).first()[0]
    assert second == scan_table(spark, spec.names.curated).count() != first


def test_lineitem_keeps_null_flag_group(spark):
    report = jobs.refresh_lineitem_layers(spark, data_dir("odd"))
    assert report.columns == ["ship_date", "l_returnflag", "line_count", "total_quantity", "total_revenue", "average_price", "_enriched_processed_at"]
    assert report.where(F.col("ship_date") < date(1900, 1, 1)).count() == 0
    lines = spark.read.parquet(f"{data_dir('odd')}/lineitem.parquet")
    kept_null_flags = lines.where(
        "l_returnflag IS NULL AND l_shipdate IS NOT NULL AND l_extendedprice >= 0 AND l_quantity >= 0"
    ).count()
    assert kept_null_flags > 0
    assert report.where(F.col("l_returnflag").isNull()).agg(F.sum("line_count")).first()[0] == kept_null_flags


def test_feed_split_covers_every_row(spark):
    from terrace.plans.feed import split_feed
    from terrace.sources.tables import TableName

    ns = namespace("feed")
    source = spark.read.parquet(f"{SF}/trip_feed_text.parquet")
    good, bad = split_feed(source, YELLOW, TableName(ns, "good"), TableName(ns, "quarantine"))
    assert good + bad == source.count()
    assert good == scan_table(spark, TableName(ns, "good")).count()
    assert scan_table(spark, TableName(ns, "good")).columns == jobs.standardize_feed_lenient(spark, SF).columns


def test_jobs_with_a_namespace_replace_their_tables(spark):
    ns = namespace("named")
    first = {r.layer: (r.table_name, r.rows_written) for r in jobs.refresh_all_layers(spark, SF, namespace=ns).collect()}
    second = {r.layer: (r.table_name, r.rows_written) for r in jobs.refresh_all_layers(spark, SF, namespace=ns).collect()}
    assert first == second
    assert first["raw"][0] == f"{ns}_raw.nyc_yellow_taxi_trips"
    enriched = jobs.build_enriched_daily_revenue(spark, SF, namespace=ns)
    assert enriched.count() == first["enriched"][1]
    assert spark.table(f"{ns}_raw.nyc_yellow_taxi_trips").count() == first["raw"][1]
