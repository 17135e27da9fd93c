"""Forecasts how many trips start in each zone in each hour of a week.

Most zones have few trips in an hour, so their own past says little about one hour
of the week. All zones together say much: how an hour of the week compares with the
average one. A zone's forecast therefore begins with its average times that
comparison, and moves towards the zone's own mean for the hour the more weeks there
are: the usual estimate for counts whose rates are themselves spread around a mean.

Trips are counted per zone and hour first; all later steps work on these counts.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: As many weeks of a zone's own counts weigh as much as what all zones together say.
OWN_WEEKS = 4.0
#: Hours in a week.
HOURS = 168


def _hour_of_week(hour: Column) -> Column:
    return F.weekday(hour) * 24 + F.hour(hour)


def forecast_week(trips: DataFrame, zone: str, start: str, learn_from: datetime, forecast_from: datetime) -> DataFrame:
    """(zone, hour_start, predicted_trips, actual_trips) for the 168 hours from `forecast_from` on.

    Learns from starts between `learn_from` and `forecast_from`, and covers every
    zone that has one. Rows without a zone or start are left out. All times are the
    wall-clock times of the rows.
    """
    moment = lambda value: F.lit(value.isoformat(" ")).cast("timestamp_ntz")
    started = F.col(start).cast("timestamp_ntz")
    end = forecast_from + timedelta(hours=HOURS)
    wanted = trips.where((started >= moment(learn_from)) & (started < moment(end)) & F.col(zone).isNotNull())
    hourly = wanted.groupBy(F.col(zone).alias("zone"), F.date_trunc("hour", started).cast("timestamp_ntz").alias("hour_start")).agg(F.count("*").alias("trips"))
    learned = hourly.where(F.col("hour_start") < moment(forecast_from)).withColumn("hour", _hour_of_week(F.col("hour_start")))

    # How often each hour of the week occurs while learning; hours without any trip count too.
    hours = int((forecast_from - learn_from).total_seconds() // 3600)
    calendar = trips.sparkSession.range(hours).select(_hour_of_week(F.timestamp_add("HOUR", F.col("id").cast("int"), moment(learn_from))).alias("hour"))
    calendar = calendar.groupBy("hour").agg(F.count("*").alias("weeks"))
    zones = learned.groupBy("zone").agg((F.sum("trips") / hours).alias("zone_mean"))
    every = learned.groupBy("hour").agg(F.sum("trips").alias("hour_trips"))
    profile = calendar.join(every, "hour", "left").withColumn("hour_trips", F.coalesce("hour_trips", F.lit(0)))
    average = F.sum("hour_trips").over(Window.partitionBy(F.lit(1))) / hours  # over the 168 hours of a week
    profile = profile.select("hour", "weeks", F.coalesce(F.try_divide(F.col("hour_trips") / F.col("weeks"), average), F.lit(0.0)).alias("factor"))

    coming = F.sequence(moment(forecast_from), moment(end - timedelta(hours=1)), F.expr("INTERVAL 1 HOUR"))
    asked = zones.select("zone", "zone_mean", F.explode(coming).alias("hour_start")).withColumn("hour", _hour_of_week(F.col("hour_start")))
    own = learned.groupBy("zone", "hour").agg(F.sum("trips").alias("own"))
    known = asked.join(F.broadcast(profile), "hour").join(own, ["zone", "hour"], "left")
    expected = F.col("zone_mean") * F.col("factor")
    predicted = (F.coalesce("own", F.lit(0)) + OWN_WEEKS * expected) / (F.col("weeks") + OWN_WEEKS)
    return known.join(hourly, ["zone", "hour_start"], "left").select(
        F.col("zone"), "hour_start", predicted.alias("predicted_trips"), F.coalesce("trips", F.lit(0)).alias("actual_trips")
    )
