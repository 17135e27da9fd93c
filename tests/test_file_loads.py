"""Files delivered again: any spread over runs and any stop ends as one whole load does; withdrawals; reports on copies."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from terrace.operators.compare import keyed_mismatches, same_bag
from terrace.operators.quality import ChecksFailed
from terrace.operators.summarize import Measure, merge_totals, partial_totals, summarize
from terrace.plans import file_loads, jobs
from terrace.plans.file_loads import load_files, withdraw_file
from terrace.plans.file_reports import arrival_delays, file_differences, report_history
from terrace.plans.layers import raw_frame
from terrace.plans.spec import STAMPS
from terrace.plans.trips import YELLOW
from terrace.sources.tables import published_query, replace_table, scan_table
from tests.conftest import assert_same_bag, data_dir, duckdb_rows, namespace

DATA = data_dir("sf0.001")
STAMP_COLUMNS = list(STAMPS.values())


def trips(spark, layers, condition="true"):
    return raw_frame(spark, f"{DATA}/trip_deliveries.parquet", layers.spec).where(condition)


def some_files(spark):
    """Ten files, those delivered again among them."""
    copies = spark.read.parquet(f"{DATA}/trip_deliveries.parquet").groupBy("file_id").agg(F.countDistinct("delivered_at").alias("n"))
    return f"file_id in ({', '.join(str(r.file_id) for r in copies.orderBy(F.desc('n'), 'file_id').limit(10).collect())})"


def assert_same_layers(spark, layers, others):
    for layer in ("raw", "base", "curated"):
        rows = [scan_table(spark, getattr(each.spec.names, layer)) for each in (layers, others)]
        assert rows[0].columns == rows[1].columns
        assert same_bag(*rows, STAMP_COLUMNS), layer
    reports = [scan_table(spark, each.spec.names.enriched) for each in (layers, others)]
    assert keyed_mismatches(*reports, YELLOW.report_keys, exclude=STAMP_COLUMNS) == 0


def shown(spark, layers):
    names = layers.spec.names
    return [published_query(spark, n) for n in (names.raw, names.base, names.curated, names.enriched, layers.ledger)]


def test_spread_over_runs_and_idle_runs(spark):
    wanted = some_files(spark)
    whole, spread = (jobs.delivered_layers("loads", namespace()) for _ in range(2))
    load_files(spark, trips(spark, whole, wanted), whole)
    moments = trips(spark, spread, wanted).select("delivered_at").distinct().orderBy("delivered_at").collect()
    for moment in (moments[3][0], moments[len(moments) // 2][0], moments[-2][0]):
        load_files(spark, trips(spark, spread, f"{wanted} and delivered_at <= timestamp_ntz '{moment}'"), spread)
    before = scan_table(spark, spread.spec.names.enriched)
    last = trips(spark, spread, wanted)
    assert load_files(spark, last, spread) > 0
    assert_same_layers(spark, spread, whole)

    # Days without a trip of a new or replaced copy keep their rows, time stamps included.
    new = f"delivered_at > timestamp_ntz '{moments[-2][0]}'"
    files = [r[0] for r in last.where(new).select("file_id").distinct().collect()]
    touched = last.where(F.col("file_id").isin(files)).select(F.to_date("tpep_pickup_datetime").alias("pickup_date")).distinct()
    after = scan_table(spark, spread.spec.names.enriched)
    assert same_bag(before.join(touched, "pickup_date", "left_anti"), after.join(touched, "pickup_date", "left_anti"))

    state = shown(spark, spread)
    assert load_files(spark, last, spread) == 0
    assert load_files(spark, last.where("delivered_at < timestamp_ntz '2024-01-10'"), spread) == 0
    assert shown(spark, spread) == state


class Stopped(BaseException):
    """Made up by these tests, like a killed process."""


def stop_at(monkeypatch, step):
    """Makes the `step`-th write of a load fail, and leaves what was written where it is."""
    calls = []

    def counted(function):
        def call(*args, **kwargs):
            calls.append(function)
            if len(calls) == step:
                raise Stopped
            return function(*args, **kwargs)

        return call

    for name in ("write_version", "_append", "publish_query"):
        monkeypatch.setattr(file_loads, name, counted(getattr(file_loads, name)))
    monkeypatch.setattr(file_loads, "_forget", lambda *args: None)


def test_stops_between_all_writes(spark, monkeypatch):
    """The first load is stopped before each of its writes in turn, then so is the next one, which replaces copies."""
    wanted = some_files(spark)
    whole, stopped = (jobs.delivered_layers("stops", namespace()) for _ in range(2))
    early = "delivered_at < timestamp_ntz '2024-01-14'"
    load_files(spark, trips(spark, whole, f"{wanted} and {early}"), whole)
    for condition in (f"{wanted} and {early}", wanted):
        step = 1
        while True:
            with monkeypatch.context() as patched:
                stop_at(patched, step)
                try:
                    load_files(spark, trips(spark, stopped, condition), stopped)
                    break
                except Stopped:
                    step += 1
            if condition == wanted and step <= 7:
                assert_same_layers(spark, stopped, whole)
        assert step >= 7
        load_files(spark, trips(spark, whole, condition), whole)
        assert_same_layers(spark, stopped, whole)


def test_withdrawn_file_leaves_all_layers(spark, monkeypatch):
    wanted = some_files(spark)
    layers, without = (jobs.delivered_layers("withdrawn", namespace()) for _ in range(2))
    rows = trips(spark, layers, wanted)
    load_files(spark, rows, layers)
    largest = rows.groupBy("file_id").count().orderBy(F.desc("count")).first().file_id
    load_files(spark, trips(spark, without, f"{wanted} and file_id <> {largest}"), without)
    for step in (1, 2, 3):
        with monkeypatch.context() as patched:
            stop_at(patched, step)
            with pytest.raises(Stopped):
                withdraw_file(spark, layers, largest)
    assert withdraw_file(spark, layers, largest) == 1
    assert_same_layers(spark, layers, without)
    state = shown(spark, layers)
    assert withdraw_file(spark, layers, largest) == 0
    assert withdraw_file(spark, layers, -5) == 0
    assert load_files(spark, rows, layers) == 0
    assert shown(spark, layers) == state
    again = rows.where(f"file_id = {largest}").withColumn("delivered_at", F.expr("timestamp_ntz '2030-01-01'"))
    assert load_files(spark, again, layers) == 1
    assert scan_table(spark, layers.spec.names.raw).where(f"file_id = {largest}").count() == again.count()


def test_failed_test_changes_nothing(spark):
    layers = jobs.delivered_layers("refused", namespace())
    rows = trips(spark, layers, "file_id % 3 = 0")
    load_files(spark, rows, layers)
    state = shown(spark, layers)
    with pytest.raises(ChecksFailed):
        load_files(spark, rows.withColumn("file_id", F.lit(None).cast("bigint")), layers)
    assert shown(spark, layers) == state


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_matches_expected_sql(spark, folder):
    source = data_dir(folder)
    copies = spark.read.parquet(f"{source}/trip_deliveries.parquet")
    first = copies.groupBy("file_id").agg(F.min("delivered_at").alias("delivered_at"))
    raw = jobs.run_spec(YELLOW, "audit", namespace()).names.raw
    replace_table(copies.join(first, ["file_id", "delivered_at"], "left_semi"), raw)
    from terrace.plans.expected_sql import read_sql

    columns, expected = duckdb_rows(read_sql("first_copies_against_latest.sql"), source, ["trip_deliveries"])
    found = jobs.audit_loaded_files(spark, source, raw)
    assert found.columns == columns
    assert_same_bag(found.collect(), expected)


def test_rows_are_not_shuffled_to_find_differing_files(spark, capsys):
    # Tables beyond the threshold for broadcasting by themselves.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        file_differences(*(spark.range(9).selectExpr("id % 3 AS f", "id AS x") for _ in range(2)), "f", ["x"]).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in capsys.readouterr().out.splitlines() if "LeftSemi" in line]
    assert len(joins) == 2 and all("BroadcastHashJoin" in join for join in joins)


def test_differences_pair_off_equal_rows(spark):
    nan = float("nan")
    landed = [(1, nan, None), (1, nan, None), (1, -0.0, "a"), (2, 1.0, "a "), (3, None, "x")]
    loaded = [(1, nan, None), (1, 0.0, "a"), (2, 1.0, "a"), (4, 1.0, "x")]
    found = file_differences(*(spark.createDataFrame(rows, "f int, x double, k string") for rows in (landed, loaded)), "f", ["x", "k"])
    assert sorted(map(tuple, found.collect())) == [(1, 3, 2, 1, 0), (2, 1, 1, 1, 1), (3, 1, 0, 1, 0), (4, 0, 1, 0, 1)]


def test_rows_arrive_once(spark):
    first, second, third = (datetime(2024, 1, day, 23) for day in (3, 4, 6))
    trip, other = (datetime(2024, 1, 3, 5), 2.0), (datetime(2024, 1, 1, 5), 1.0)
    rows = [(1, first, *trip), (1, first, *other)]
    rows += [(1, second, *trip), (1, second, *trip), (1, second, None, 1.0)]
    rows += [(1, third, *trip), (1, third, *trip), (1, third, *other), (1, third, *other), (1, third, trip[0], 2.5)]
    landed = spark.createDataFrame(rows, "f int, at timestamp_ntz, pickup timestamp_ntz, x double")
    found = arrival_delays(landed, "f", "at", "pickup")
    assert sorted(map(tuple, found.collect())) == [(1, first, 2, 1), (1, second, 1, 1), (1, third, 3, 1), (1, third, 5, 1)]


def test_history_drops_what_leaves(spark):
    """A day goes with its only copy and returns later; NaN and large amounts leave nothing behind."""
    day = datetime(2024, 1, 1, 8)
    moments = [datetime(2024, 1, d) for d in (2, 3, 4, 5)]
    amounts = {(1, moments[0]): [0.1, 0.2, 1e12], (1, moments[1]): [float("nan")], (1, moments[2]): [-5.0], (1, moments[3]): [0.3], (2, moments[3]): [0.1]}
    source = spark.read.parquet(f"{DATA}/trip_deliveries.parquet").limit(1).drop("file_id", "delivered_at", "total_amount")
    source = source.withColumns({"tpep_pickup_datetime": F.lit(day).cast("timestamp_ntz"), "tpep_dropoff_datetime": F.lit(day).cast("timestamp_ntz")})
    source = source.withColumns({"trip_distance": F.lit(1.0), "payment_type": F.lit(1).cast("bigint")})
    rows = [(file, at, x) for (file, at), values in amounts.items() for x in values]
    landed = source.crossJoin(spark.createDataFrame(rows, "file_id bigint, delivered_at timestamp_ntz, total_amount double"))
    found = report_history(landed, YELLOW, "file_id", "delivered_at", "total_amount").orderBy("valid_from").collect()
    assert [(r.trip_count, str(r.total_revenue), r.valid_from, r.valid_to) for r in found] == [
        (3, "1000000000000.3", moments[0], moments[1]),
        (1, "nan", moments[1], moments[2]),
        (2, "0.4", moments[3], None),
    ]


def test_merged_totals_equal_one_summary(spark):
    rows = [("a", i % 3, None if i % 5 == 0 else i / 4) for i in range(40)] + [("b", 1, None)]
    df = spark.createDataFrame(rows, "k string, part int, x double")
    measures = [Measure("n", "count")] + [Measure(fn, fn, "x") for fn in ("sum", "avg", "min", "max")]
    merged = merge_totals(partial_totals(df, ["k", "part"], measures), ["k"], measures)
    assert_same_bag(merged.collect(), summarize(df, ["k"], measures).collect())
