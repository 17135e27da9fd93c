"""Physical plans keep the properties large inputs depend on: pushdown, pruning, few shuffles."""

import contextlib
import io

from terrace.operators.quality import not_null_report
from terrace.plans.layers import base_frame, daily_report_frame
from terrace.plans.trips import YELLOW
from terrace.sources.files import scan_parquet
from terrace.sources.tables import scan_table
from tests.conftest import data_dir

YELLOW_PATH = f"{data_dir('sf0.001')}/yellow_trips.parquet"


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def read_schema(plan: str) -> str:
    return next(line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line)


def test_report_has_one_shuffle_with_pushdown_and_pruning(spark):
    plan = physical_plan(daily_report_frame(spark, YELLOW_PATH, YELLOW))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan and "partial_count" in plan
    assert "IsNotNull(tpep_pickup_datetime)" in plan
    scan = read_schema(plan)
    for unused in ("RatecodeID", "store_and_fwd_flag", "congestion_surcharge", "Airport_fee", "PULocationID"):
        assert unused not in scan


def test_layer_build_has_no_shuffle(spark, tmp_path):
    from terrace.plans.layers import ingest_raw
    from tests.conftest import namespace

    spec = YELLOW.in_namespace(namespace("plans"))
    ingest_raw(spark, YELLOW_PATH, spec)
    plan = physical_plan(base_frame(scan_table(spark, spec.names.raw), spec))
    assert "Exchange" not in plan
    assert "IsNotNull(total_amount)" in plan
    assert "RatecodeID" not in read_schema(plan)


def test_not_null_tests_read_only_their_columns(spark):
    trips = scan_parquet(spark, YELLOW_PATH)
    plan = physical_plan(not_null_report(trips, "yellow_trips", ["VendorID", "total_amount"]))
    assert plan.count("Exchange") == 1 and "SinglePartition" in plan
    scan = read_schema(plan)
    assert "VendorID" in scan and "total_amount" in scan and "fare_amount" not in scan


def test_no_python_in_the_hot_path(spark):
    plan = physical_plan(daily_report_frame(spark, YELLOW_PATH, YELLOW))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
