"""The demand forecast against the plain mean of the same hour one, two and three weeks earlier."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from terrace.plans import jobs
from terrace.plans.demand import forecast_week
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_better_than_the_plain_mean(spark, folder):
    found = jobs.forecast_zone_demand(spark, data_dir(folder)).collect()
    trips = spark.read.parquet(f"{data_dir(folder)}/yellow_trips.parquet").where("tpep_pickup_datetime >= '2024-01-01' and tpep_pickup_datetime < '2024-02-01'")
    counts = {(row[0], row[1]): row[2] for row in trips.groupBy("PULocationID", F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz")).count().collect()}
    zones = {zone for zone, hour in counts if hour < datetime(2024, 1, 25)}
    hours = [datetime(2024, 1, 25) + timedelta(hours=n) for n in range(168)]
    assert {(row.pickup_zone, row.hour_start) for row in found} == {(zone, hour) for zone in zones for hour in hours}
    assert len(found) == 168 * len(zones)
    errors = plain = 0.0
    for zone, hour, predicted, actual in found:
        assert actual == counts.get((zone, hour), 0) and 0 <= predicted < float("inf")
        errors += (predicted - actual) ** 2
        plain += (sum(counts.get((zone, hour - timedelta(days=days)), 0) for days in (7, 14, 21)) / 3 - actual) ** 2
    print(folder, errors / plain)
    assert errors <= 0.9 * plain


def test_later_trips_change_no_forecast(spark):
    trips = spark.read.parquet(f"{data_dir('sf0.001')}/yellow_trips.parquet")
    forecast = lambda df: {(r.zone, r.hour_start): r.predicted_trips for r in forecast_week(df, "PULocationID", "tpep_pickup_datetime", datetime(2024, 1, 1), datetime(2024, 1, 25)).collect()}
    assert forecast(trips) == pytest.approx(forecast(trips.where("tpep_pickup_datetime < '2024-01-25'")))
    assert forecast(trips.where("false")) == {}
