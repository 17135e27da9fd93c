"""Files that land again and again: every layer shows the latest copy of each file.

A file keeps its id when it is delivered again, and its later copy replaces all
rows of the earlier one. The rows of every load are stored once, in tables that
are only ever added to. A small ledger says which load holds each file's copy in
force, and the names of the layers are views that show just those rows. So one
change, publishing the next ledger, switches all four layers at the same moment:

* a load stopped before that moment has changed nothing, and is repeated whole;
* taking a file back out is a ledger without its copy, and copies no rows;
* a load that finds no new copy leaves everything as it was.

The report is kept up to date from partial totals per file: only the days of new
or replaced trips are added up again, from those totals and not from trips, and
all other days keep their rows. Totals are added anew, never subtracted, so a
NaN goes when its file goes.

One load or withdrawal runs at a time. Readers need not wait. The ledger has one
row per file, so joins with it are broadcast as long as it is small (some hundred
thousand files under Spark's default limit of 10 MB).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.columns import stamp_time
from terrace.operators.quality import CheckSuite, raise_on_failures, run_checks
from terrace.operators.summarize import COUNT_MARK, SUM_MARK, merge_totals, partial_totals
from terrace.plans.layers import base_frame, curated_frame
from terrace.plans.spec import STAMPS, LayerSpec
from terrace.sources.tables import (
    TableName,
    drop_table,
    ensure_schema,
    publish_query,
    published_query,
    quote_identifier,
    scan_table,
    select_columns,
    table_exists,
    write_version,
)

#: The load that stored a row.
LOAD = "_load"
#: In the ledger: the load whose copy of the file was in force before, and the load whose report is in force.
REPLACED, REPORT = "_replaced", "_report"


@dataclass(frozen=True)
class FileLayers:
    """The four layers of `spec`, fed by files with an id column and a column that tells when each copy landed."""

    spec: LayerSpec
    file: str
    delivered: str

    @property
    def ledger(self) -> TableName:
        return self.spec.names.raw.sibling("__ledger")

    @property
    def totals(self) -> TableName:
        return self.spec.names.enriched.sibling("__file_totals")

    @property
    def reports(self) -> TableName:
        return self.spec.names.enriched.sibling("__reports")

    @property
    def by_file(self) -> TableName:
        """The published report per day, label and file."""
        return self.spec.names.enriched.sibling("_by_file")

    def rows(self, layer: str) -> TableName:
        return getattr(self.spec.names, layer).sibling("__rows")

    def stored(self) -> list[TableName]:
        return [*(self.rows(layer) for layer in ("raw", "base", "curated")), self.totals, self.reports]


def load_files(spark: SparkSession, landed: DataFrame, layers: FileLayers) -> int:
    """Carry every copy that is newer than the one in force through all layers; return how many there were.

    `landed` holds all rows landed so far, as `raw_frame` gives them. Files that
    it no longer holds stay as they are. Raises `ChecksFailed`, changing
    nothing, when a row names no file or time, or a not-null test fails.
    """
    raise_on_failures(run_checks([CheckSuite("landed", landed, (layers.file, layers.delivered))]))
    load = uuid.uuid4().hex
    latest = landed.groupBy(layers.file).agg(F.max(layers.delivered).alias(layers.delivered))
    held = _ledger(spark, layers, latest).withColumnsRenamed({layers.delivered: "held_at", LOAD: "held_load"})
    is_new = F.col(layers.delivered).isNotNull() & (F.col("held_at").isNull() | (F.col(layers.delivered) > F.col("held_at")))
    ledger = latest.join(held, layers.file, "full_outer").select(
        layers.file,
        F.when(is_new, F.col(layers.delivered)).otherwise(F.col("held_at")).alias(layers.delivered),
        F.when(is_new, F.lit(load)).otherwise(F.col("held_load")).alias(LOAD),
        F.when(is_new, F.col("held_load")).alias(REPLACED),
        F.lit(load).alias(REPORT),
    )
    return _switch(spark, layers, ledger, load, landed)


def withdraw_file(spark: SparkSession, layers: FileLayers, file: object) -> int:
    """Take a file out of every layer; return 1, or 0 if none of its copies is in force.

    No earlier copy comes back. The ledger remembers the withdrawn copy, so that
    later loads pass it over; only a newer copy of the file is loaded again.
    """
    if not table_exists(spark, layers.ledger):
        return 0
    load = uuid.uuid4().hex
    is_file = F.col(layers.file) == F.lit(file)
    ledger = scan_table(spark, layers.ledger).select(
        layers.file,
        layers.delivered,
        F.when(~is_file, F.col(LOAD)).alias(LOAD),
        F.when(is_file, F.col(LOAD)).alias(REPLACED),
        F.lit(load).alias(REPORT),
    )
    return _switch(spark, layers, ledger, load)


def _ledger(spark: SparkSession, layers: FileLayers, like: DataFrame) -> DataFrame:
    """The ledger in force; empty, with the file and time columns of `like`, before the first load."""
    columns = [layers.file, layers.delivered, LOAD]
    if table_exists(spark, layers.ledger):
        return scan_table(spark, layers.ledger).select(columns)
    return like.where("false").select(layers.file, layers.delivered, F.lit(None).cast("string").alias(LOAD))


def _switch(spark: SparkSession, layers: FileLayers, ledger: DataFrame, load: str, landed: DataFrame | None = None) -> int:
    """Store what the next ledger needs and publish it; return the number of files it changes.

    The ledger is written first, so that all steps agree on which copies are
    new even while more files land.
    """
    ensure_schema(spark, layers.ledger)
    version, _ = write_version(ledger.coalesce(1), layers.ledger, layers.spec.table_format)
    try:
        planned = scan_table(spark, version)
        changed = planned.where((F.col(LOAD) == load) | F.col(REPLACED).isNotNull())
        files = changed.count()
        if files:
            if landed is not None:
                _store_rows(spark, layers, landed, changed, load)
            _store_report(spark, layers, planned, changed, load)
    except BaseException:
        _forget(spark, layers, version, load)
        raise
    if files:
        publish_query(spark, layers.ledger, select_columns(planned.columns, version))
    else:
        drop_table(spark, version)
    _publish_layers(spark, layers)
    return files


def _append(df: DataFrame, table: TableName, fmt: str) -> None:
    ensure_schema(df.sparkSession, table)
    df.write.format(fmt).mode("append").partitionBy(LOAD).saveAsTable(table.qualified)


def _store_rows(spark: SparkSession, layers: FileLayers, landed: DataFrame, changed: DataFrame, load: str) -> None:
    """Store the raw, base and curated rows and the partial totals of the copies that the load brings."""
    spec = replace(layers.spec, lineage=(*layers.spec.lineage, layers.file, LOAD))
    of_load = lambda table: scan_table(spark, table).where(F.col(LOAD) == load)
    copies = changed.select(layers.file, layers.delivered)
    raw = landed.join(copies, [layers.file, layers.delivered], "left_semi").select(*landed.columns, F.lit(load).alias(LOAD))
    _append(raw, layers.rows("raw"), spec.table_format)
    _append(base_frame(of_load(layers.rows("raw")), spec), layers.rows("base"), spec.table_format)
    _append(curated_frame(of_load(layers.rows("base")), spec), layers.rows("curated"), spec.table_format)
    curated = of_load(layers.rows("curated"))
    raise_on_failures(run_checks([CheckSuite("curated", curated, spec.source_checks)]))
    totals = partial_totals(curated, [*spec.report_keys, layers.file, LOAD], spec.measures)
    _append(totals, layers.totals, spec.table_format)


def _store_report(spark: SparkSession, layers: FileLayers, planned: DataFrame, changed: DataFrame, load: str) -> None:
    """Store the next report: days that a new or replaced copy has trips on are added up again, others carried over."""
    spec = layers.spec
    day = spec.report_keys[0]
    totals = scan_table(spark, layers.totals)
    loads = F.array_compact(F.array(F.when(F.col(LOAD) == load, F.col(LOAD)), F.col(REPLACED)))
    copies = changed.select(layers.file, F.explode(loads).alias(LOAD))
    days = totals.join(copies, [layers.file, LOAD], "left_semi").select(F.col(day).alias("changed_day")).distinct()
    on_day = F.col(day).eqNullSafe(F.col("changed_day"))
    in_force = totals.join(planned.select(layers.file, LOAD), [layers.file, LOAD], "left_semi")
    report = stamp_time(merge_totals(in_force.join(days, on_day, "left_semi"), spec.report_keys, spec.measures), STAMPS["enriched"])
    if table_exists(spark, layers.ledger):
        before = spark.sql(_report_query(spark, layers))
        report = before.join(days, on_day, "left_anti").unionByName(report)
    _append(report.withColumn(LOAD, F.lit(load)), layers.reports, spec.table_format)
    stored = scan_table(spark, layers.reports).where(F.col(LOAD) == load)
    raise_on_failures(run_checks([CheckSuite("enriched", stored, spec.model_checks)]))


def _forget(spark: SparkSession, layers: FileLayers, version: TableName, load: str) -> None:
    """Remove what a failed load has stored."""
    for table in layers.stored():
        if table_exists(spark, table):
            spark.sql(f"ALTER TABLE {table.qualified} DROP IF EXISTS PARTITION ({LOAD} = '{load}')")
    drop_table(spark, version)


# --- what readers see --------------------------------------------------------------------


def _in_force(spark: SparkSession, layers: FileLayers, table: TableName, hidden: Sequence[str]) -> str:
    """A query for the rows of a stored table that belong to a copy in force, without the hidden columns."""
    columns = [c for c in scan_table(spark, table).columns if c not in hidden]
    file = quote_identifier(layers.file)
    return (
        f"{select_columns(columns, table)} stored LEFT SEMI JOIN {layers.ledger.qualified} ledger"
        f" ON stored.{file} = ledger.{file} AND stored.{LOAD} = ledger.{LOAD}"
    )


def _report_query(spark: SparkSession, layers: FileLayers) -> str:
    columns = [c for c in scan_table(spark, layers.reports).columns if c != LOAD]
    return f"{select_columns(columns, layers.reports)} WHERE {LOAD} = (SELECT max({REPORT}) FROM {layers.ledger.qualified})"


def _publish_layers(spark: SparkSession, layers: FileLayers) -> None:
    """Let the names of the layers show the rows in force, unless they do so already."""
    if not table_exists(spark, layers.ledger):
        return
    names, means = layers.spec.names, [c for c in scan_table(spark, layers.totals).columns if c.endswith((SUM_MARK, COUNT_MARK))]
    queries = {
        names.raw: _in_force(spark, layers, layers.rows("raw"), [LOAD]),
        names.base: _in_force(spark, layers, layers.rows("base"), [layers.file, LOAD]),
        names.curated: _in_force(spark, layers, layers.rows("curated"), [layers.file, LOAD]),
        names.enriched: _report_query(spark, layers),
        layers.by_file: _in_force(spark, layers, layers.totals, [LOAD, *means]),
    }
    for name, query in queries.items():
        if published_query(spark, name) != query:
            publish_query(spark, name, query)
