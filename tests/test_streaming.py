"""Streaming layers: files landing over two runs give the batch result, with nothing lost or doubled."""

from pyspark.sql import functions as F

from terrace.operators.compare import bag_fingerprint, keyed_mismatches
from terrace.plans.layers import refresh_all
from terrace.plans.spec import STAMPS
from terrace.plans.trips import YELLOW
from terrace.sources.tables import scan_table
from terrace.streaming import stream_base, stream_curated, stream_daily_report, stream_ingest_raw
from tests.conftest import data_dir, namespace

YELLOW_PATH = f"{data_dir('sf0.001')}/yellow_trips.parquet"
LINEAGE = ["_source_file", "_source_system", *STAMPS.values()]


def land_parts(spark, folder, parts):
    """Spread the yellow rows over `parts` files, written under folder/part=i."""
    rows = spark.read.parquet(YELLOW_PATH).withColumn("part", (F.monotonically_increasing_id() % parts).cast("int"))
    rows.write.partitionBy("part").parquet(folder)


def copy_part(spark, parts_folder, landing, i):
    spark.read.parquet(f"{parts_folder}/part={i}").coalesce(1).write.mode("append").parquet(landing)


def run_chain(spark, spec, landing, work):
    stream_ingest_raw(spark, landing, spec, f"{work}/raw", max_files_per_trigger=1).awaitTermination()
    stream_base(spark, spec, f"{work}/base").awaitTermination()
    stream_curated(spark, spec, f"{work}/curated").awaitTermination()
    stream_daily_report(spark, spec, f"{work}/enriched").awaitTermination()


def test_stream_restart_matches_batch(spark, scratch):
    parts_folder, landing = f"{scratch}/parts", f"{scratch}/landing"
    land_parts(spark, parts_folder, 4)
    spec = YELLOW.in_namespace(namespace("stream"))
    batch = YELLOW.in_namespace(namespace("batch"))
    refresh_all(spark, YELLOW_PATH, batch)

    for i in (0, 1):
        copy_part(spark, parts_folder, landing, i)
    run_chain(spark, spec, landing, scratch)
    first_raw = scan_table(spark, spec.names.raw).count()
    assert 0 < first_raw < spark.read.parquet(YELLOW_PATH).count()
    assert scan_table(spark, spec.names.raw).select("_source_file").distinct().count() == 2

    for i in (2, 3):
        copy_part(spark, parts_folder, landing, i)
    run_chain(spark, spec, landing, scratch)
    # A run with nothing new lands nothing.
    run_chain(spark, spec, landing, scratch)

    for layer in ("raw", "base", "curated"):
        streamed = scan_table(spark, getattr(spec.names, layer))
        batched = scan_table(spark, getattr(batch.names, layer))
        assert streamed.columns == batched.columns
        assert tuple(bag_fingerprint(streamed, LINEAGE)) == tuple(bag_fingerprint(batched, LINEAGE)), layer
    assert scan_table(spark, spec.names.raw).select("_source_file").distinct().count() == 4
    report = scan_table(spark, spec.names.enriched)
    assert report.columns == scan_table(spark, batch.names.enriched).columns
    assert keyed_mismatches(report, scan_table(spark, batch.names.enriched), spec.report_keys, exclude=[STAMPS["enriched"]]) == 0


def test_empty_landing_needs_a_schema(spark, scratch):
    import os

    import pytest

    os.makedirs(f"{scratch}/empty", exist_ok=True)
    spec = YELLOW.in_namespace(namespace("stream_empty"))
    with pytest.raises(ValueError, match="schema="):
        stream_ingest_raw(spark, f"{scratch}/empty", spec, f"{scratch}/ck")
    schema = spark.read.parquet(YELLOW_PATH).schema
    stream_ingest_raw(spark, f"{scratch}/empty", spec, f"{scratch}/ck", schema=schema).awaitTermination()
    assert scan_table(spark, spec.names.raw).count() == 0
