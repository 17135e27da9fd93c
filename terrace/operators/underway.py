"""How many things are underway at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_peaks(df: DataFrame, start: str, end: str) -> DataFrame:
    """Per calendar day the most rows underway at one moment, and the first such moment: (day, peak, peak_at).

    A row is underway from `start` (included) to `end` (excluded) and counts on
    every day it touches; a row that does not end after its start, or lacks
    either, never is. Starts and ends are added up per moment before they are put
    in order, so a day has at most as many rows to order as it has moments.
    """
    begun, ended = F.col(start), F.col(end)
    days = F.explode(F.sequence(F.to_date(begun), F.to_date(ended))).alias("day")
    touched = df.where(begun < ended).select(begun.cast("timestamp_ntz").alias("begun"), ended.cast("timestamp_ntz").alias("ended"), days)
    first, next_day = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    touched = touched.where(F.col("ended") > first)
    moments = F.array(
        F.struct(F.greatest("begun", first).alias("moment"), F.lit(1).alias("change")),
        F.struct(F.when(F.col("ended") < next_day, F.col("ended")).alias("moment"), F.lit(-1).alias("change")),
    )
    changes = touched.select("day", F.inline(moments)).where("moment IS NOT NULL").groupBy("day", "moment").agg(F.sum("change").alias("change"))
    at_once = changes.select("day", "moment", F.sum("change").over(Window.partitionBy("day").orderBy("moment")).alias("underway"))
    most = F.min(F.struct((-F.col("underway")).alias("fewer"), "moment")).alias("most")
    return at_once.groupBy("day").agg(most).select("day", (-F.col("most.fewer")).alias("peak"), F.col("most.moment").alias("peak_at"))
