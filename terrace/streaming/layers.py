"""Streaming raw, base and curated: append-only layers fed by new files and rows.

The sinks are file tables written through Spark's file sink, which records
every committed batch in the table's own log; together with the source
offsets in the checkpoint this gives exactly-once appends across restarts.
Every row is judged on its own, so late rows are treated like any other.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from terrace.functions.columns import stamp_time
from terrace.plans.layers import base_frame, curated_frame
from terrace.plans.spec import STAMPS, LayerSpec
from terrace.sources.files import with_file_provenance
from terrace.sources.tables import TableName, ensure_schema
from terrace.streaming.triggers import with_trigger


def _to_table(df, target: TableName, spec: LayerSpec, checkpoint: str, processing_time: str | None) -> StreamingQuery:
    ensure_schema(df.sparkSession, target)
    writer = df.writeStream.format(spec.table_format).outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, processing_time).toTable(target.qualified)


def stream_ingest_raw(
    spark: SparkSession,
    landing: str,
    spec: LayerSpec,
    checkpoint: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each file that lands in `landing` to the raw table, with per-row provenance.

    `_source_file` is the row's own file and `_ingested_at` the time of the
    batch that took it. Without `schema`, the layout is read from the files
    already landed (footers only).
    """
    if schema is None:
        try:
            schema = spark.read.format(spec.source_format).load(landing).schema
        except AnalysisException as error:
            raise ValueError(f"no layout can be read from {landing!r} yet; pass schema= for an empty landing folder") from error
    reader = spark.readStream.schema(schema).format(spec.source_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = stamp_time(with_file_provenance(reader.load(landing), spec.source_system), STAMPS["raw"])
    return _to_table(rows, spec.names.raw, spec, checkpoint, processing_time)


def stream_base(spark: SparkSession, spec: LayerSpec, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Carry rows appended to raw through the base mapping and rules into base."""
    rows = base_frame(spark.readStream.table(spec.names.raw.qualified), spec)
    return _to_table(rows, spec.names.base, spec, checkpoint, processing_time)


def stream_curated(spark: SparkSession, spec: LayerSpec, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Carry rows appended to base through the business rules and labels into curated."""
    rows = curated_frame(spark.readStream.table(spec.names.base.qualified), spec)
    return _to_table(rows, spec.names.curated, spec, checkpoint, processing_time)
