"""Removal of lines that many documents share, kept reversible.

An exact table counts in how many documents each line occurs. Sharded cuckoo
filters hold the lines that reach the limit, so a narrow pass over the texts
can test every line without a shuffle. Inserting and deleting documents changes
the counts, and lines that cross the limit enter or leave their shard's filter.

A line's key is the line without ASCII blanks at its ends and with A-Z in lower
case. Lines with an empty key always stay. A NULL or empty text is one empty
line. Every row counts as a document, also one that repeats another.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace.functions.columns import free_name
from terrace.llm.cuckoo import CuckooFilter, FilterFull, halves
from terrace.llm.frames import map_arrow, slices, stored, whole_text

#: Keys for which one shard's filter is built.
SHARD_KEYS = 500_000
#: Filters up to this many bytes are sent to every executor; beyond it, lines are matched by a join.
FILTER_BYTES = 64 << 20

_BLANKS = b" \t\n\x0b\x0c\r"


def _key(line: bytes) -> bytes | None:
    key = line.strip(_BLANKS).lower()
    return xxhash.xxh3_128_digest(key) if key else None


def _lines(batch: pa.RecordBatch, column: str) -> Iterator[list[bytes]]:
    for text in batch.column(column).cast(pa.large_binary()).to_pylist():
        yield (text or b"").split(b"\n")


def line_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The reference counts: (line, documents), with each line as its 128-bit key."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 8 << 20):
                found = Counter(key for lines in _lines(part, text) for key in {_key(line) for line in lines} if key)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found.keys()), pa.binary()), pa.array(list(found.values()), pa.int64())], ["line", "documents"]
                )

    counted = map_arrow(docs.select(text), count, "line binary, documents long")
    return counted.groupBy("line").agg(F.sum("documents").alias("documents"))


def changed_counts(counts: DataFrame, inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """The counts after documents with the counts `inserted` came and those with `deleted` went."""
    changes = counts
    if inserted is not None:
        changes = changes.unionByName(inserted)
    if deleted is not None:
        changes = changes.unionByName(deleted.withColumn("documents", -F.col("documents")))
    return changes.groupBy("line").agg(F.sum("documents").alias("documents")).where("documents > 0")


_FILTER_SCHEMA = "shard int, filter binary"


def _shard(shards: int) -> Column:
    """A line's shard: the number in the last two bytes of its key, modulo `shards`."""
    return (F.conv(F.hex(F.substring("line", 15, 2)), 16, 10).cast("int") % shards).cast("int")


def _shards_of(keys: np.ndarray, shards: int) -> np.ndarray:
    high = keys[:, 1] >> np.uint64(48)
    return ((high & np.uint64(255)) * np.uint64(256) + (high >> np.uint64(8))).astype(np.int64) % shards


def _in_filters(filters: dict[int, CuckooFilter], keys: list[bytes], shards: int) -> list[bytes]:
    """The keys that their shard's filter seems to hold."""
    numbers = halves(keys)
    shard = _shards_of(numbers, shards)
    found = np.zeros(len(keys), bool)
    for number in set(shard.tolist()) & filters.keys():
        own = shard == number
        found[own] = filters[number].contains(numbers[own])
    return [keys[place] for place in np.flatnonzero(found)]


def _built(keys: np.ndarray, room: int) -> bytes:
    while True:
        held = CuckooFilter.for_keys(room)
        try:
            held.add(keys)
            return held.table.tobytes()
        except FilterFull:
            room *= 2


def _loaded(table: bytes) -> CuckooFilter:
    return CuckooFilter(np.frombuffer(table, np.uint32).reshape(-1, 4).copy())


def build_filters(counts: DataFrame, min_documents: int, shards: int) -> DataFrame:
    """One filter per shard, (shard, filter), with the lines found in at least `min_documents` documents."""

    def build(key: tuple, group: pa.Table) -> pa.Table:
        keys = halves(group.column("line").to_pylist())
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "filter": pa.array([_built(keys, len(keys))], pa.binary())})

    frequent = counts.where(F.col("documents") >= min_documents).select("line", _shard(shards).alias("shard"))
    return frequent.groupBy("shard").applyInArrow(build, _FILTER_SCHEMA)


def changed_filters(filters: DataFrame, before: DataFrame, after: DataFrame, min_documents: int, shards: int) -> DataFrame:
    """The filters brought from the counts `before` to the counts `after`, touching only lines that crossed the limit.

    Raises FilterFull once a shard has outgrown its filter; build the filters anew then.
    """
    was = before.where(F.col("documents") >= min_documents).select("line", F.lit(-1).alias("step"))
    now = after.where(F.col("documents") >= min_documents).select("line", F.lit(1).alias("step"))
    steps = was.unionByName(now).groupBy("line").agg(F.sum("step").alias("step")).where("step <> 0").withColumn("shard", _shard(shards))

    def change(key: tuple, held: pa.Table, steps: pa.Table) -> pa.Table:
        shard = (key[0] if len(held) or len(steps) else pa.scalar(0)).as_py()
        into, out = ([line for line, step in zip(*(steps.column(c).to_pylist() for c in ("line", "step")), strict=True) if step == way] for way in (1, -1))
        current = _loaded(held.column("filter")[0].as_py()) if len(held) else CuckooFilter.for_keys(len(into))
        current.remove(halves(out))
        current.add(halves(into))
        return pa.table({"shard": pa.array([shard], pa.int32()), "filter": pa.array([current.table.tobytes()], pa.binary())})

    return filters.groupBy("shard").cogroup(steps.groupBy("shard")).applyInArrow(change, _FILTER_SCHEMA)


def _without_lines(docs: DataFrame, text: str, dropped: Callable[[pa.RecordBatch], Callable[[int, bytes], bool]]) -> DataFrame:
    """Rewrites the text column; `dropped` tells for a batch whether the document in a row loses the line with a key."""
    names = docs.columns
    added = [free_name(names, "n_lines"), free_name(names, "n_dropped")]
    fields = [T.StructField(f.name, T.StringType()) if f.name == text else f for f in docs.schema.fields]
    schema = T.StructType(fields + [T.StructField(name, T.LongType()) for name in added])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 8 << 20):
                goes = dropped(part)
                kept, counts, drops = [], [], []
                for row, lines in enumerate(_lines(part, text)):
                    left = [line for line in lines if not ((key := _key(line)) and goes(row, key))]
                    kept.append(b"\n".join(left))
                    counts.append(len(lines))
                    drops.append(len(lines) - len(left))
                columns = [pa.array(kept, pa.binary()).cast(pa.string()) if name == text else part.column(name) for name in names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(counts, pa.int64()), pa.array(drops, pa.int64())], [*names, *added]
                )

    return map_arrow(docs, rewrite, schema)


def _by_filters(docs: DataFrame, text: str, counts: DataFrame, min_documents: int, shards: int) -> DataFrame:
    """Tests lines against the filters. The few rarer lines that a filter wrongly holds are known from the counts."""
    context = docs.sparkSession.sparkContext
    held = context.broadcast({row["shard"]: bytes(row["filter"]) for row in build_filters(counts, min_documents, shards).collect()})

    def wrongly_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {shard: _loaded(table) for shard, table in held.value.items()}
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_in_filters(filters, batch.column("line").to_pylist(), shards), pa.binary())], ["line"])

    rare = counts.where(F.col("documents") < min_documents).select("line")
    mistaken = context.broadcast({bytes(row["line"]) for row in map_arrow(rare, wrongly_held, "line binary").collect()})
    filters: dict[int, CuckooFilter] = {}

    def dropped(batch: pa.RecordBatch) -> Callable[[int, bytes], bool]:
        if not filters:
            filters.update({shard: _loaded(table) for shard, table in held.value.items()})
        keys = list({key for lines in _lines(batch, text) for line in lines if (key := _key(line))})
        frequent = set(_in_filters(filters, keys, shards)) - mistaken.value
        return lambda _, key: key in frequent

    return _without_lines(docs, text, dropped)


def _by_join(docs: DataFrame, text: str, counts: DataFrame, min_documents: int) -> DataFrame:
    """Joins each text's lines with the frequent ones; equal texts share their result."""
    digest, lines = free_name(docs.columns, "text_digest"), free_name(docs.columns, "frequent_lines")
    keyed = docs.withColumn(digest, F.md5(whole_text(text).cast("binary")))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 8 << 20):
                found = [(name, key) for name, held in zip(part.column(digest).to_pylist(), _lines(part, text), strict=True) for key in {_key(line) for line in held} if key]
                yield pa.RecordBatch.from_arrays([pa.array([name for name, _ in found], pa.string()), pa.array([key for _, key in found], pa.binary())], [digest, "line"])

    frequent = counts.where(F.col("documents") >= min_documents).select("line")
    found = map_arrow(keyed.select(digest, text), split, f"{digest} string, line binary").join(frequent, "line", "left_semi")
    marked = keyed.join(found.groupBy(digest).agg(F.collect_set("line").alias(lines)), digest, "left")

    def dropped(batch: pa.RecordBatch) -> Callable[[int, bytes], bool]:
        frequent = [set(held or ()) for held in batch.column(lines).to_pylist()]
        return lambda row, key: key in frequent[row]

    return _without_lines(marked, text, dropped).drop(digest, lines)


def drop_shared_lines(docs: DataFrame, min_documents: int, text: str = "text", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """`docs` without the lines found in at least `min_documents` documents, with n_lines (before) and n_dropped.

    If `docs` has columns of these names, the new ones get underscores appended.
    """
    counts = stored(line_counts(docs, text))
    frequent = counts.where(F.col("documents") >= min_documents).count()
    if frequent * 10 > filter_bytes:
        return _by_join(docs, text, counts, min_documents)
    return _by_filters(docs, text, counts, min_documents, 1 + frequent // SHARD_KEYS)
