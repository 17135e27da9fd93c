"""Loads that can be read again and brought back.

Tables are published by pointing their names at versions (`sources.tables`), so an
earlier load is still there; what it takes to find it again is what each name
showed. That is kept in a small table beside the report: one row per load and
layer. Nothing is copied, neither to keep a load nor to restore one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.plans.spec import LayerSpec
from terrace.sources.tables import TableName, publish_query, published_query, replace_table, scan_table, table_exists

SCHEMA = "load int, layer string, query string"


def loads_table(spec: LayerSpec) -> TableName:
    return spec.names.enriched.sibling("__loads")


def kept_loads(spark: SparkSession, spec: LayerSpec) -> DataFrame:
    """(load, layer, query) of every load that was kept."""
    if not table_exists(spark, loads_table(spec)):
        return spark.createDataFrame([], SCHEMA)
    return scan_table(spark, loads_table(spec))


def keep_load(spark: SparkSession, spec: LayerSpec) -> int:
    """Remember what the four layers show at present; return the load's number, counted from 1."""
    kept = kept_loads(spark, spec)
    number = (kept.agg(F.max("load")).first()[0] or 0) + 1
    shown = [(number, layer, published_query(spark, name)) for layer, name in spec.names.items()]
    missing = [layer for _, layer, query in shown if query is None]
    if missing:
        raise ValueError(f"these layers are not published yet: {', '.join(missing)}")
    replace_table(kept.unionByName(spark.createDataFrame(shown, SCHEMA)).coalesce(1), loads_table(spec), fmt=spec.table_format)
    return number


def _queries(spark: SparkSession, spec: LayerSpec, load: int) -> dict[str, str]:
    found = {row["layer"]: row["query"] for row in kept_loads(spark, spec).where(F.col("load") == load).collect()}
    if not found:
        raise ValueError(f"load {load} was not kept")
    return found


def read_load(spark: SparkSession, spec: LayerSpec, load: int, layer: str) -> DataFrame:
    """A layer as it was in a kept load, whatever its name shows now."""
    return spark.sql(_queries(spark, spec, load)[layer])


def restore_load(spark: SparkSession, spec: LayerSpec, load: int) -> None:
    """Let all four layers show a kept load again, each by one catalog change.

    Also undoes a refresh that stopped half way. Stopped and repeated, it ends the same.
    """
    for layer, query in _queries(spark, spec, load).items():
        publish_query(spark, getattr(spec.names, layer), query)
