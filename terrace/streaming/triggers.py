"""Trigger choice shared by the streaming builds."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def with_trigger(writer: DataStreamWriter, processing_time: str | None) -> DataStreamWriter:
    """Run continuously every `processing_time`, or, when None, process what is available and stop."""
    if processing_time is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time)
