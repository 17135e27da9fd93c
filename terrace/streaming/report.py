"""The daily report kept current while curated rows stream in.

A streaming aggregation holds one running total per report key in its state
store. There is no watermark on purpose: a trip is never dropped for being
late, however late, and simply updates its own day's totals. The state is
bounded by the number of report keys (days times labels), not by the number
of trips.

Each batch emits only the keys whose totals changed (update output mode).
They are written to a small changes table first, which cuts the batch's
lineage so the stateful plan runs once, and then merged into the report by
key through the same replacement as the batch build. Rows of other keys are
carried over unchanged, and a replayed batch merges the same totals again.

Every batch publishes a new version of the report. The stream drops those that
it has made itself since it was started, except the last ones, which readers
may still be reading.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from terrace.functions.columns import stamp_time
from terrace.operators.merge import replace_keys
from terrace.operators.summarize import summarize
from terrace.plans.spec import STAMPS, LayerSpec
from terrace.sources.tables import TableName, drop_table, replace_table, scan_table, table_exists, versions
from terrace.streaming.triggers import with_trigger

#: Versions of the report that a stream leaves for readers.
KEPT_VERSIONS = 3


def _version_cleaner(spark: SparkSession, name: TableName, keep: int) -> Callable[[SparkSession], None]:
    """A function that drops all but the last versions made after this call; `spark` is the session to look in."""
    earlier = set(versions(spark, name)) if spark.catalog.databaseExists(name.qualified_schema) else set()

    def clean(session: SparkSession) -> None:
        for version in [v for v in versions(session, name) if v not in earlier][:-keep]:
            drop_table(session, version)

    return clean


def stream_daily_report(
    spark: SparkSession,
    spec: LayerSpec,
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain the enriched table from the curated table's stream of appended rows."""
    curated = spark.readStream.table(spec.names.curated.qualified)
    totals = summarize(curated, spec.report_keys, spec.measures)
    target = spec.names.enriched
    changes = target.sibling("__changes")
    cleaners = [_version_cleaner(spark, target, KEPT_VERSIONS), _version_cleaner(spark, changes, 1)]

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The batch arrives in the stream's own session; reading through it
        # sees the table versions that session has just swapped in.
        session = batch.sparkSession
        replace_table(stamp_time(batch, STAMPS["enriched"]), changes, fmt=spec.table_format)
        changed = scan_table(session, changes)
        if table_exists(session, target):
            changed = replace_keys(scan_table(session, target), changed, spec.report_keys)
        replace_table(changed, target, fmt=spec.table_format)
        for clean in cleaners:
            clean(session)

    writer = totals.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return with_trigger(writer, processing_time).start()
