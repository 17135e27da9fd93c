"""Reports on files that are delivered again: what changed between copies, how late trips came, what a report said when.

All of them compare copies by grouping and by running totals, never row against
row, so a row that repeats very often costs no more than others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.operators.rules import apply_rules
from terrace.plans.layers import label_codes, standardized_frame
from terrace.plans.spec import LayerSpec

#: Parts of a unit of money in which revenue is added up exactly: hundredths of a cent.
MONEY_PARTS = 10_000


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


# --- lost and surplus rows ---------------------------------------------------------------


def _files_alike(landed: DataFrame, loaded: DataFrame, file: str, columns: Sequence[str]) -> DataFrame:
    """Per file its rows on both sides, and whether both hold the same rows by two independent 64-bit hash sums."""
    values = [v for c in columns for v in (_column(c), _column(c).isNull())]

    def total(df: DataFrame, name: str) -> DataFrame:
        sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).alias(f"{seed}") for seed in ("first", "second")]
        by_file = df.groupBy(_column(file).alias("file")).agg(F.count("*").alias("rows"), *sums)
        return by_file.select("file", F.col("rows").alias(f"{name}_rows"), F.struct("rows", "first", "second").alias(name))

    both = total(landed, "landed").join(total(loaded, "loaded"), "file", "full_outer")
    rows = [F.coalesce(f"{side}_rows", F.lit(0)).alias(f"{side}_rows") for side in ("landed", "loaded")]
    return both.select("file", *rows, F.col("landed").eqNullSafe(F.col("loaded")).alias("alike"))


def file_differences(landed: DataFrame, loaded: DataFrame, file: str, columns: Sequence[str]) -> DataFrame:
    """Per file: landed_rows, loaded_rows, missing_rows (landed only) and surplus_rows (loaded only), as bags of rows.

    Rows are equal when all `columns` are; NULL equals NULL, NaN equals NaN and
    -0.0 equals 0.0. Files that hold the same rows on both sides, as nearly all
    do, are told by sums of row hashes and are not shuffled. The rows of the
    others are counted with a sign for their side, in one grouping.
    """
    files = _files_alike(landed, loaded, file, columns)
    # One row per file: broadcast, so that only rows of differing files are ever shuffled.
    differing = F.broadcast(files.where("not alike").select(F.col("file").alias(file)))
    signed = [
        df.select(file, *map(_column, columns)).join(differing, file, "left_semi").withColumn("side", F.lit(sign))
        for df, sign in ((landed, 1), (loaded, -1))
    ]
    balance = signed[0].unionByName(signed[1]).groupBy(file, *map(_column, columns)).agg(F.sum("side").alias("balance"))
    unpaired = balance.groupBy(_column(file).alias("file")).agg(
        F.sum(F.greatest("balance", F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-F.col("balance"), F.lit(0))).alias("surplus_rows")
    )
    missing, surplus = (F.coalesce(name, F.lit(0)).alias(name) for name in ("missing_rows", "surplus_rows"))
    return files.join(unpaired, "file", "left").select(F.col("file").alias(file), "landed_rows", "loaded_rows", missing, surplus)


# --- late trips --------------------------------------------------------------------------


def arrival_delays(landed: DataFrame, file: str, delivered: str, event: str) -> DataFrame:
    """Per copy and delay in days: the rows that arrived that many days after their event day, at least one.

    A row arrives with the first copy of its file that holds it. Of rows that
    are equal in every column, a later copy brings only those beyond the most
    that any earlier copy held. Rows without an event time are left out.
    """
    day, event_day = F.to_date(_column(delivered)), F.to_date(_column(event))
    # A row whose event day is not before its file's last copy is late in no copy.
    last = landed.groupBy(file).agg(F.max(day).alias("last_day"))
    candidates = landed.join(last, file).where(event_day < F.col("last_day")).drop("last_day")
    values = [c for c in landed.columns if c not in (file, delivered)]
    counted = candidates.groupBy(*map(_column, landed.columns)).agg(F.count("*").alias("held"))
    earlier = Window.partitionBy(file, *map(_column, values)).orderBy(delivered).rowsBetween(Window.unboundedPreceding, -1)
    arrived = F.greatest(F.col("held") - F.coalesce(F.max("held").over(earlier), F.lit(0)), F.lit(0))
    delays = counted.select(file, delivered, F.datediff(day, event_day).alias("delay_days"), arrived.alias("arrived"))
    late = delays.where("delay_days > 0 and arrived > 0")
    return late.groupBy(file, delivered, "delay_days").agg(F.sum("arrived").alias("late_trips"))


# --- earlier versions of a report --------------------------------------------------------


def report_history(landed: DataFrame, spec: LayerSpec, file: str, delivered: str, amount: str) -> DataFrame:
    """Every version of the report's count and revenue per key, and from when to when each held.

    A copy is in force from its landing until the file's next copy lands. Its
    totals per report key enter at the first moment and leave at the second, so
    running totals per key give the report at every moment. Amounts are added
    in whole parts of a cent, which is exact, so leaving amounts leave nothing
    behind; NaN and infinite ones are counted apart. A version ends when the
    count, or the revenue to the cent, changes.
    """
    carried = replace(spec, lineage=(file, delivered))
    curated = label_codes(apply_rules(apply_rules(standardized_frame(landed, carried), spec.base_rules), spec.curated_rules), spec)
    value = _column(amount)
    infinite = value == F.lit(float("inf"))
    parts = F.when(~F.isnan(value) & ~infinite, F.round(value * MONEY_PARTS).cast("long"))
    sums = {"trips": F.count("*"), "parts": F.sum(parts), "nans": F.count_if(F.isnan(value)), "infinites": F.count_if(infinite)}
    keys = list(spec.report_keys)
    totals = curated.groupBy(*keys, file, delivered).agg(*(F.coalesce(total, F.lit(0)).alias(name) for name, total in sums.items()))

    copies = landed.select(file, delivered).distinct()
    copies = copies.withColumn("replaced_at", F.lead(delivered).over(Window.partitionBy(file).orderBy(delivered)))
    signs = F.array(F.struct(_column(delivered).alias("moment"), F.lit(1).alias("sign")), F.struct(F.col("replaced_at").alias("moment"), F.lit(-1).alias("sign")))
    changes = totals.join(copies, [file, delivered]).select(*keys, *sums, F.inline(signs)).where("moment is not null")
    changes = changes.groupBy(*keys, "moment").agg(*(F.sum(F.col(name) * F.col("sign")).alias(name) for name in sums))

    in_order = Window.partitionBy(*keys).orderBy("moment")
    at_moment = changes.select(*keys, "moment", *(F.sum(name).over(in_order).alias(name) for name in sums))
    cents = F.round(F.col("parts") / (MONEY_PARTS / 100)) / 100
    revenue = F.when(F.col("nans") > 0, F.lit(float("nan"))).when(F.col("infinites") > 0, F.lit(float("inf"))).otherwise(cents)
    shown = at_moment.select(*keys, "moment", F.struct(F.col("trips").alias("trip_count"), revenue.alias("total_revenue")).alias("shown"))
    before = F.lag("shown").over(in_order)
    versions = shown.withColumn("before", before).where(~F.col("shown").eqNullSafe(F.col("before")))
    versions = versions.withColumn("valid_to", F.lead("moment").over(in_order)).where("shown.trip_count > 0")
    return versions.select(*keys, "shown.*", F.col("moment").alias("valid_from"), "valid_to")


# --- drifted files -----------------------------------------------------------------------


def delivery_drift(landed: DataFrame, file: str, delivered: str, compared: Mapping[str, Column], days: int = 7) -> DataFrame:
    """Per copy and compared column, how far its mix of values is from that of the days before.

    `compared` gives each column's values by name. The earlier rows are those of all
    copies that landed up to `days` days before the copy, not at the same moment.
    `drift` is half the sum of the differences between a value's shares on both
    sides: 0 for equal mixes, 1 if no value is shared, NULL without earlier rows.

    Rows are counted per copy and value in one pass; from then on the work depends
    on the number of different values only. Values that the copy lacks need no rows:
    their shares are what the others leave of the whole.
    """
    named = [F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value")) for name, value in compared.items()]
    values = landed.select(file, delivered, F.inline(F.array(*named)))
    counts = values.groupBy(file, delivered, "column_name", "value").agg(F.count("*").alias("rows"))
    # Moments are wall-clock times; between two of them lie the same microseconds in every time zone.
    moment = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), _column(delivered))
    counts = counts.withColumn("moment", moment)
    before = lambda *keys: Window.partitionBy(*keys).orderBy("moment").rangeBetween(-days * 86_400_000_000, -1)
    counts = counts.withColumn("earlier", F.coalesce(F.sum("rows").over(before("column_name", "value")), F.lit(0)))

    copies = counts.groupBy(file, delivered, "moment", "column_name").agg(F.sum("rows").alias("row_count"))
    copies = copies.withColumn("earlier_rows", F.coalesce(F.sum("row_count").over(before("column_name")), F.lit(0)))
    keys = [file, delivered, "column_name"]
    share, earlier_share = F.col("rows") / F.col("row_count"), F.try_divide("earlier", "earlier_rows")
    drift = (F.sum(F.abs(share - earlier_share)) + 1 - F.sum(earlier_share)) / 2
    return counts.drop("moment").join(copies.drop("moment"), keys).groupBy(*keys, "row_count", "earlier_rows").agg(drift.alias("drift"))
