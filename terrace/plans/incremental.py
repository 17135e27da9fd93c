"""Late deliveries: append them and recompute only the report days they touch.

The new delivery lands in its own raw table; its base and curated rows are
appended to the shared base and curated tables; the report rows of every
affected day are recomputed from all curated rows of those days and take the place
of that day's rows, while rows of other days are left as they are (time stamps
included).

Every file is judged by itself: its rows are appended where a table has none
of them, and skipped where it has the same ones, so growing delivery folders
and reruns of a stopped update neither lose nor double rows. A file whose
content changed under the same path is refused with `DeliveryChanged`.

The delivery's files are few beside its rows, so their names are broadcast and no
trip is shuffled to find out which file it is from. With curated laid out by day, only
the partitions of the affected days are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.quality import CheckSuite, raise_on_failures, run_checks
from terrace.plans.layers import base_frame, curated_frame, model_frame, raw_frame
from terrace.plans.spec import STAMPS, LayerSpec
from terrace.sources.tables import TableName, append_table, create_view, quote_identifier, replace_table, replace_where, scan_table, table_exists


class DeliveryChanged(ValueError):
    """A landed file no longer has the rows that were taken from it before."""


def key_filter(keys: DataFrame, column: str) -> Callable[[DataFrame], DataFrame]:
    """A function keeping the rows of a DataFrame whose `column` is among `keys`, with its columns in their order.

    The distinct keys are broadcast.
    """
    distinct = F.broadcast(keys.select(column).distinct())
    return lambda df: df.join(distinct, column, "left_semi").select(*df.columns)


def _by_file(rows: DataFrame, name: str) -> DataFrame:
    """One value per file that changes with its rows, whatever their order; time stamps don't count."""
    values = [v for c in rows.columns if c not in STAMPS.values() for v in (F.col(c), F.col(c).isNull())]
    total = F.struct(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*values).cast("decimal(38,0)")).alias("hash"))
    return rows.groupBy("_source_file").agg(total.alias(name))


def _append_new_files(spark: SparkSession, rows: DataFrame, target: TableName, fmt: str, partition_by: Sequence[str] = ()) -> None:
    """Append the rows of files that the target has no rows of; raise if it has other rows of a file."""
    if table_exists(spark, target):
        held = _by_file(key_filter(rows, "_source_file")(scan_table(spark, target)), "held")
        compared = _by_file(rows, "landed").join(held, "_source_file", "left")
        changed = [row[0] for row in compared.where("held is not null and held <> landed").select("_source_file").limit(10).collect()]
        if changed:
            raise DeliveryChanged(f"{target.qualified} has other rows of: {', '.join(changed)}")
        rows = key_filter(compared.where("held is null"), "_source_file")(rows)
    append_table(rows, target, fmt=fmt, partition_by=partition_by)


def append_delivery(spark: SparkSession, spec: LayerSpec, delivery_raw: TableName) -> Callable[[DataFrame], DataFrame]:
    """Append a landed delivery's base and curated rows; return a filter selecting its rows.

    Curated rows are built from the base rows as written, so they carry the
    same base time stamp as the base table, as in a full refresh.
    """
    raw = scan_table(spark, delivery_raw)
    of_delivery = key_filter(raw, "_source_file")
    _append_new_files(spark, base_frame(raw, spec), spec.names.base, spec.table_format)
    new_base = of_delivery(scan_table(spark, spec.names.base))
    _append_new_files(spark, curated_frame(new_base, spec), spec.names.curated, spec.table_format, spec.curated_partitions)
    return of_delivery


def replace_report_days(spark: SparkSession, spec: LayerSpec, condition: str) -> int:
    """Compute the report anew for the days that a SQL condition selects, test it, and put it in the place of their rows."""
    curated_days = scan_table(spark, spec.names.curated).where(condition)
    raise_on_failures(run_checks([CheckSuite("curated", curated_days, spec.source_checks)]))

    def inspect(version: TableName) -> None:
        raise_on_failures(run_checks([CheckSuite("enriched", scan_table(spark, version), spec.model_checks)]))

    return replace_where(model_frame(curated_days, spec), spec.names.enriched, condition, fmt=spec.table_format, inspect=inspect)


def of_days(column: str, days: Iterable[date]) -> str:
    """A SQL condition for the rows of some days. Files and partitions of other days are skipped."""
    listed = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return f"{quote_identifier(column)} IN ({listed})" if listed else "FALSE"


def incremental_update(
    spark: SparkSession,
    paths: str | Sequence[str],
    spec: LayerSpec,
    delivery_raw: TableName,
) -> int:
    """Land a late delivery and replace the report days it touches; returns the report rows written.

    The days are collected: there are never more than the calendar has.
    """
    replace_table(raw_frame(spark, paths, spec), delivery_raw, fmt=spec.table_format)
    of_delivery = append_delivery(spark, spec, delivery_raw)
    day = spec.report_keys[0]
    touched = of_delivery(scan_table(spark, spec.names.curated)).select(day).distinct().collect()
    return replace_report_days(spark, spec, of_days(day, sorted(row[0] for row in touched)))


def rebuild_days(spark: SparkSession, spec: LayerSpec, first: date, last: date) -> int:
    """Build curated and the report anew from base for the days from `first` to `last`; returns the report rows written.

    All other days keep their rows in both tables, so a rule that changed in
    `spec` holds from the chosen days on only. Stopped and repeated, it ends the same.
    """
    day = spec.report_keys[0]
    condition = f"{quote_identifier(day)} BETWEEN DATE '{first.isoformat()}' AND DATE '{last.isoformat()}'"
    curated = curated_frame(scan_table(spark, spec.names.base).where(condition), spec)

    def inspect(version: TableName) -> None:
        raise_on_failures(run_checks([CheckSuite("curated", scan_table(spark, version), spec.source_checks)]))

    replace_where(curated, spec.names.curated, condition, fmt=spec.table_format, partition_by=spec.curated_partitions, inspect=inspect)
    return replace_report_days(spark, spec, condition)


def publish_report_view(spark: SparkSession, spec: LayerSpec) -> None:
    """Publish the report as a stored view over curated: every read recomputes it."""
    create_view(spark, spec.names.enriched, spec.model_sql, {"curated": spec.names.curated})


__all__ = ["DeliveryChanged", "append_delivery", "incremental_update", "key_filter", "of_days", "publish_report_view", "rebuild_days", "replace_report_days"]
