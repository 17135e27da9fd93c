"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The ASCII blanks: space and \t \n \v \f \r.
BLANKS = " \t\n\x0b\f\r"
#: Bytes of rows that Spark hands to a Python worker at once. Both hold them, some of them twice.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def whole_text(text: str) -> Column:
    """The text column, with NULL read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def shared_folder(spark: SparkSession) -> str:
    """A folder that the driver and all executors reach.

    It lies in the session's `spark.checkpoint.dir`. Where that is not set, as
    in a local test session, it lies in the warehouse.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """`df` computed once and read from the shared folder from then on."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """`df.mapInArrow`, after which a worker gives free memory back.

    Spark keeps its Python workers for later tasks, and Arrow keeps freed memory
    in the worker, which would add up over the stages of a job. Unless the session
    sets a limit for Arrow batches, they are limited to BATCH_BYTES: by default
    they hold up to 64 MB, in every running task.
    """
    settings = df.sparkSession.conf
    if _BATCH_SETTING not in settings.getAll:
        settings.set(_BATCH_SETTING, str(BATCH_BYTES))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(mapped, schema)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts hold about `max_bytes`; a longer text is a run of its own.

    Memory that working on a run has freed is given back before the next one.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for row, size in enumerate(sizes):
        if row > start and held + size > max_bytes:
            yield batch.slice(start, row - start)
            pa.default_memory_pool().release_unused()
            start, held = row, 0
        held += size
    if batch.num_rows > start:
        yield batch.slice(start)
