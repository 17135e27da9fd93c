"""Structured Streaming versions of the layer builds.

* `stream_ingest_raw`: files landing in a folder are appended to raw.
* `stream_base` and `stream_curated`: appended raw rows flow through the base
  and curated rules into their tables.
* `stream_daily_report`: the report is kept current as curated rows arrive.

Each query keeps its progress in a checkpoint folder, so a restart resumes
where it stopped: no file or row is lost or taken twice. The streamed raw,
base and curated tables are append-only; they are not to be full-refreshed
by batch jobs while streams read them.
"""

from terrace.streaming.layers import stream_base, stream_curated, stream_ingest_raw
from terrace.streaming.report import stream_daily_report

__all__ = ["stream_base", "stream_curated", "stream_daily_report", "stream_ingest_raw"]
