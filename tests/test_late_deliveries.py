"""Late deliveries whose folders grow or change, and file paths as they are on storage."""

import pytest
from pyspark.sql import functions as F

from terrace.functions.text import convert_text
from terrace.operators.compare import same_bag
from terrace.plans import jobs
from terrace.plans.incremental import DeliveryChanged, append_delivery, incremental_update, key_filter
from terrace.plans.deliveries import delivery_overlap
from terrace.plans.layers import raw_frame, refresh_all
from terrace.plans.spec import STAMPS
from terrace.plans.trips import YELLOW
from terrace.sources.tables import TableName, create_view, replace_table, scan_table

from .conftest import data_dir, namespace

DATA = data_dir("sf0.001")


def update(spark, folder, spec):
    return incremental_update(spark, folder, spec, spec.names.raw.sibling("_late"))


def test_rows_are_not_shuffled_to_find_their_file(spark, capsys):
    # Tables beyond the threshold for broadcasting by themselves.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(100).selectExpr("id % 3 AS file", "id")
        found = key_filter(rows.where("file > 0"), "file")(rows)
        found.explain()
        assert found.count() == 66
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_growing_and_changed_delivery_folders(spark, scratch):
    spec = jobs.run_spec(YELLOW, "late", namespace())
    trips = spark.read.parquet(f"{DATA}/yellow_trips.parquet")
    late = spark.read.parquet(f"{DATA}/yellow_trips.parquet").limit(900)
    late.limit(300).coalesce(1).write.parquet(f"{scratch}/late")
    refresh_all(spark, f"{DATA}/yellow_trips.parquet", spec)
    update(spark, f"{scratch}/late", spec)
    late.limit(700).coalesce(1).write.mode("append").parquet(f"{scratch}/late")
    update(spark, f"{scratch}/late", spec)
    update(spark, f"{scratch}/late", spec)

    whole = jobs.run_spec(YELLOW, "whole", namespace())
    refresh_all(spark, [f"{DATA}/yellow_trips.parquet", f"{scratch}/late"], whole)
    stamps = list(STAMPS.values())
    for layer in ("base", "curated"):
        assert same_bag(scan_table(spark, getattr(spec.names, layer)), scan_table(spark, getattr(whole.names, layer)), stamps)
    count = lambda s: scan_table(spark, s.names.enriched).agg(F.sum("trip_count")).first()[0]
    assert count(spec) == count(whole)

    raw = spec.names.raw.sibling("_late")
    replace_table(raw_frame(spark, f"{scratch}/late", spec).where("VendorID = 1"), raw)
    with pytest.raises(DeliveryChanged):
        append_delivery(spark, spec, raw)
    assert trips.count()


def test_invalid_view_keeps_the_table(spark):
    name = TableName(namespace(), "published")
    replace_table(spark.range(5), name)
    with pytest.raises(Exception, match="no_such_column"):
        create_view(spark, name, "SELECT no_such_column FROM {t}", {"t": name})
    assert scan_table(spark, name).count() == 5


def test_values_that_end_in_a_newline_do_not_convert(spark):
    rows = spark.createDataFrame([("12\n", "1.5\n", "2024-01-05 13:22:01\n")], "i string, d string, t string")
    found = rows.select(*(convert_text(F.col(c), kind).value for c, kind in (("i", "int"), ("d", "double"), ("t", "timestamp_ntz")))).first()
    assert tuple(found) == (None, None, None)


def test_fingerprint_tells_which_column_is_null(spark):
    schema = "a double, b double"
    assert not same_bag(spark.createDataFrame([(None, 5.0)], schema), spark.createDataFrame([(5.0, None)], schema))


def test_source_file_is_the_path_on_storage(spark, scratch):
    folder = f"{scratch}/my dir+50%"
    spark.read.parquet(f"{DATA}/yellow_trips.parquet").limit(3).write.parquet(folder)
    assert "/my dir+50%/" in raw_frame(spark, folder, YELLOW).select("_source_file").first()[0]


def test_rows_that_differ_in_any_delivered_column_are_new(spark):
    first = spark.read.parquet(f"{DATA}/yellow_trips.parquet").where("passenger_count = 1 and RatecodeID = 1").limit(1)
    changed = [first, first.withColumn("RatecodeID", F.lit(2)), first.withColumn("passenger_count", F.lit(1.7)), first.withColumn("Airport_fee", F.lit(9.5))]
    repeated = [delivery_overlap(first, later, YELLOW).first().repeated_rows for later in changed]
    assert repeated == [1, 0, 0, 0]
