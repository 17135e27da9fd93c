"""Sharding by virtual slots.

Records hash into a fixed number of slots, bytes are summed per slot, and a
small versioned map says which shard holds which slot. Growing or rebalancing
edits the map: only the records of moved slots change place. The map has one
row per slot, so the driver can hold it at any corpus size.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from terrace.llm.frames import stored, whole_text

#: Virtual slots; also the most rows that the driver ever holds.
SLOTS = 4096
#: Bytes that a record takes besides its text.
RECORD_OVERHEAD = 8


def balanced_map(slot_bytes: Mapping[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """The first map: each slot, largest first, goes to the shard with the fewest bytes so far."""
    load = [(0, shard) for shard in range(shards)]
    shard_of = {}
    for slot in sorted(range(slots), key=lambda slot: (-slot_bytes.get(slot, 0), slot)):
        held, shard = heapq.heappop(load)
        shard_of[slot] = shard
        heapq.heappush(load, (held + slot_bytes.get(slot, 0), shard))
    return shard_of


def rebalanced_map(shard_of: Mapping[int, int], slot_bytes: Mapping[int, int], shards: int, tolerance: float = 0.02) -> dict[int, int]:
    """The next map for `shards` shards: slots leave the fullest shard until none lies under its fair share by more than `tolerance`.

    All other slots stay where they are, so adding a shard to even ones moves
    about its fair share of the bytes, and only into itself.
    """
    edited = dict(shard_of)
    load = dict.fromkeys(range(shards), 0)
    held: dict[int, list[int]] = {shard: [] for shard in range(shards)}
    for slot, shard in edited.items():
        if shard >= shards:
            raise ValueError(f"slot {slot} lies in shard {shard}; empty a shard before removing it")
        load[shard] += slot_bytes.get(slot, 0)
        held[shard].append(slot)
    share = sum(load.values()) / shards
    while True:
        full, empty = max(load, key=lambda s: (load[s], -s)), min(load, key=lambda s: (load[s], s))
        room = share - load[empty]
        fitting = [slot for slot in held[full] if 0 < slot_bytes.get(slot, 0) <= room]
        if room <= tolerance * share or not fitting:
            return edited
        moved = max(fitting, key=lambda slot: (slot_bytes[slot], -slot))
        held[full].remove(moved)
        held[empty].append(moved)
        load[full] -= slot_bytes[moved]
        load[empty] += slot_bytes[moved]
        edited[moved] = empty


def map_frame(spark: SparkSession, shard_of: Mapping[int, int], version: int) -> DataFrame:
    """A map as a table (version, virtual_slot, shard)."""
    rows = json.dumps([{"virtual_slot": slot, "shard": shard} for slot, shard in sorted(shard_of.items())])
    parsed = F.from_json(F.lit(rows), "array<struct<virtual_slot: int, shard: int>>")
    return spark.range(1).select(F.inline(parsed)).select(F.lit(version).alias("version"), "virtual_slot", "shard")


def save_map(spark: SparkSession, shard_of: Mapping[int, int], path: str, version: int) -> None:
    """Stores one version of the map under `path`; a version that exists is an error, never overwritten."""
    map_frame(spark, shard_of, version).drop("version").coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    """A stored version of the map; it has one row per slot."""
    return {row.virtual_slot: row.shard for row in spark.read.parquet(f"{path}/version={version}").collect()}


def records(docs: DataFrame, id_column: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Each document's size, text checksum and virtual slot. A NULL text has no bytes; a NULL id is an id like any other."""
    checksum: Column = F.crc32(whole_text(text).cast("binary"))
    return docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(whole_text(text)) + RECORD_OVERHEAD).cast("long").alias("size"),
        checksum.alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(id_column), checksum), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows per slot; at most one entry per virtual slot comes to the driver."""
    sums = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    return {row["virtual_slot"]: (row["bytes"], row["rows"]) for row in sums.collect()}


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Places every document in a shard so that the shards hold nearly the same bytes.

    Returns (id, size, text_crc32, shard, slot, virtual_slot), where `slot` is
    the document's place in its shard, counted from 0 without gaps. Places are
    numbered within each virtual slot and shifted by the rows of the shard's
    earlier slots, so no task sorts a whole shard.
    """
    rows = stored(records(docs, id_column, text, slots))
    sizes = slot_sizes(rows)
    shard_of = balanced_map({slot: total for slot, (total, _) in sizes.items()}, shards, slots)
    before = dict.fromkeys(range(shards), 0)
    places = []
    for slot, shard in sorted(shard_of.items()):
        places.append({"virtual_slot": slot, "shard": shard, "before": before[shard]})
        before[shard] += sizes.get(slot, (0, 0))[1]
    parsed = F.from_json(F.lit(json.dumps(places)), "array<struct<virtual_slot: int, shard: int, before: bigint>>")
    placed = docs.sparkSession.range(1).select(F.inline(parsed))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (
        rows.withColumn("place", within)
        .join(F.broadcast(placed), "virtual_slot")
        .select(F.col("doc_id").alias(id_column), "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"), "virtual_slot")
    )
