"""Single days replaced, earlier loads restored, values tested, and trips counted while underway."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from terrace.operators.compare import keyed_mismatches, same_bag
from terrace.operators.quality import ChecksFailed
from terrace.operators.underway import daily_peaks
from terrace.operators.value_tests import accepted_values, relationships, run_value_tests, unique
from terrace.plans import incremental, jobs
from terrace.plans.incremental import incremental_update, rebuild_days
from terrace.plans.kept_loads import keep_load, read_load, restore_load
from terrace.plans.layers import refresh_all
from terrace.plans.spec import LAYERS, STAMPS
from terrace.plans.trips import YELLOW_BY_DAY
from terrace.sources.tables import TableName, published_query, replace_table, replace_where, scan_table
from tests.conftest import data_dir, namespace

DATA = data_dir("sf0.001")
STAMP_COLUMNS = list(STAMPS.values())
FIRST, LAST = date(2024, 1, 8), date(2024, 1, 14)
CHOSEN = f"pickup_date BETWEEN DATE '{FIRST}' AND DATE '{LAST}'"


def refreshed(spark, job, file_name="yellow_trips.parquet", spec=None):
    spec = spec or jobs.run_spec(YELLOW_BY_DAY, job, namespace())
    refresh_all(spark, f"{DATA}/{file_name}", spec)
    return spec


def relabelled(spec):
    return replace(spec, labels=replace(spec.labels, labels=(*spec.labels.labels, (0, "flex_fare"))))


def table(spark, spec, layer):
    return scan_table(spark, getattr(spec.names, layer))


# --- single days -------------------------------------------------------------------------


def test_only_chosen_days_change(spark):
    spec = refreshed(spark, "rebuild")
    before = {layer: published_query(spark, getattr(spec.names, layer)) for layer in LAYERS}
    columns = table(spark, spec, "curated").columns
    rebuild_days(spark, relabelled(spec), FIRST, LAST)
    assert table(spark, spec, "curated").columns == columns
    for layer in ("raw", "base"):
        assert published_query(spark, getattr(spec.names, layer)) == before[layer]
    for layer in ("curated", "enriched"):
        others = [df.where(f"NOT ({CHOSEN})") for df in (spark.sql(before[layer]), table(spark, spec, layer))]
        assert same_bag(*others) and others[0].count()
    labels = table(spark, spec, "curated").where("payment_type = 0").groupBy("payment_type_name").agg(F.min("pickup_date"), F.max("pickup_date"))
    assert {row[0]: FIRST <= row[1] and row[2] <= LAST for row in labels.collect()} == {"flex_fare": True, "not_provided": False}

    whole = refreshed(spark, "whole", spec=relabelled(jobs.run_spec(YELLOW_BY_DAY, "whole", namespace())))
    rebuild_days(spark, relabelled(spec), date(1900, 1, 1), date(2100, 1, 1))
    assert same_bag(table(spark, spec, "curated"), table(spark, whole, "curated"), STAMP_COLUMNS)
    assert keyed_mismatches(table(spark, spec, "enriched"), table(spark, whole, "enriched"), spec.report_keys, STAMP_COLUMNS) == 0


def test_stopped_rebuild_is_repeated(spark, monkeypatch):
    """Made-up stop: the rebuild ends after curated was published and before the report was."""
    spec, other = refreshed(spark, "stopped"), refreshed(spark, "other")
    rebuild_days(spark, relabelled(other), FIRST, LAST)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "replace_report_days", stop)
        with pytest.raises(KeyboardInterrupt):
            rebuild_days(spark, relabelled(spec), FIRST, LAST)
    rebuild_days(spark, relabelled(spec), FIRST, LAST)
    assert same_bag(table(spark, spec, "curated"), table(spark, other, "curated"), STAMP_COLUMNS)
    assert keyed_mismatches(table(spark, spec, "enriched"), table(spark, other, "enriched"), spec.report_keys, STAMP_COLUMNS) == 0


def test_late_delivery_reads_only_its_days(spark, scratch):
    spec = refreshed(spark, "late")
    spark.read.parquet(f"{DATA}/yellow_trips.parquet").where("tpep_pickup_datetime::date = DATE '2024-01-10'").write.parquet(scratch)
    incremental_update(spark, scratch, spec, spec.names.raw.sibling("_late"))
    read = table(spark, spec, "curated").where(incremental.of_days("pickup_date", [date(2024, 1, 10)])).inputFiles()
    assert len(read) == 2 and all("/pickup_date=2024-01-10/" in path for path in read)
    whole = jobs.run_spec(YELLOW_BY_DAY, "both", namespace())
    refresh_all(spark, [f"{DATA}/yellow_trips.parquet", scratch], whole)
    assert keyed_mismatches(table(spark, spec, "enriched"), table(spark, whole, "enriched"), spec.report_keys, STAMP_COLUMNS) == 0


def test_rows_outside_the_condition_are_refused(spark):
    target = TableName(namespace(), "numbers")
    replace_table(spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "n int, k string"), target)
    with pytest.raises(ValueError, match="don't meet"):
        replace_where(spark.createDataFrame([(3, "x")], "n int, k string"), target, "n = 2")
    assert replace_where(spark.createDataFrame([("x", 2), ("y", 2)], "k string, n long"), target, "n = 2", partition_by=["n"]) == 2
    assert sorted(map(str, scan_table(spark, target).select("k").toArrow().column(0).to_pylist())) == ["a", "c", "x", "y"]
    assert scan_table(spark, target).columns == ["n", "k"]


# --- earlier loads -----------------------------------------------------------------------


def test_bad_load_is_undone(spark):
    spec = refreshed(spark, "loads")
    first = {layer: table(spark, spec, layer) for layer in LAYERS}
    assert keep_load(spark, spec) == 1
    refreshed(spark, "loads", "yellow_trips_resent.parquet", spec)
    second = {layer: table(spark, spec, layer) for layer in LAYERS}
    assert keep_load(spark, spec) == 2
    for load, kept in ((1, first), (2, second), (1, first), (1, first)):
        restore_load(spark, spec, load)
        for layer in LAYERS:
            assert table(spark, spec, layer).schema == kept[layer].schema
            assert same_bag(table(spark, spec, layer), kept[layer])
            assert same_bag(read_load(spark, spec, 2, layer), second[layer])
    with pytest.raises(ValueError, match="not kept"):
        restore_load(spark, spec, 7)


# --- value tests -------------------------------------------------------------------------


def test_failing_rows_are_kept(spark):
    rows = spark.createDataFrame([(1, "a", 5), (1, "a", 6), (1, None, 7), (None, None, 8), (2, "A ", 9)], "id int, k string, v int")
    empty = rows.where("false")
    tests = [unique("t", rows, "id", "k"), accepted_values("t", rows, "k", ["a"]), relationships("t", rows, "id", rows.where("id = 2"), "id")]
    tests += [unique("none", empty, "id"), relationships("linked", rows, "id", empty, "id")]
    schema = f"{namespace()}_failures"
    assert [tuple(row) for row in run_value_tests(spark, tests, schema).collect()] == [
        ("t", "id, k", "unique", 2, False),
        ("t", "k", "accepted_values", 1, False),
        ("t", "id", "relationships", 3, False),
        ("none", "id", "unique", 0, True),
        ("linked", "id", "relationships", 4, False),
    ]
    kept = scan_table(spark, TableName(schema, "t_id_k_unique"))
    assert kept.columns == rows.columns and sorted(map(tuple, kept.collect())) == [(1, "a", 5), (1, "a", 6)]


# --- trips underway ----------------------------------------------------------------------


def test_peaks_over_midnight(spark):
    at = lambda day, hour, minute=0: datetime(2024, 1, day, hour, minute)
    trips = [(at(1, 22), at(3, 0)), (at(1, 23), at(2, 1)), (at(1, 22), at(1, 23)), (at(2, 5), at(2, 5)), (at(2, 6), at(2, 4)), (None, at(2, 4)), (at(5, 1), at(5, 2)), (at(5, 2), at(5, 3))]
    found = daily_peaks(spark.createDataFrame(trips, "a timestamp_ntz, b timestamp_ntz"), "a", "b").orderBy("day").collect()
    assert [tuple(row) for row in found] == [(date(2024, 1, 1), 2, at(1, 22)), (date(2024, 1, 2), 2, at(2, 0)), (date(2024, 1, 5), 1, at(5, 1))]


def test_failed_test_keeps_the_days(spark):
    spec = refreshed(spark, "refused")
    shown = published_query(spark, spec.names.curated)
    with pytest.raises(ChecksFailed):
        rebuild_days(spark, replace(spec, source_checks=("passenger_count",)), FIRST, LAST)
    assert published_query(spark, spec.names.curated) == shown
