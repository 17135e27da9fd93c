import zlib
from collections import defaultdict

import pytest

from terrace.llm.slots import balanced_map, load_map, rebalanced_map, save_map, shard_documents

SCHEMA = "doc_id long, text string, shard string, virtual_slot string"


def placed(spark, rows, shards=5, slots=64):
    return shard_documents(spark.createDataFrame(rows, SCHEMA), shards, slots=slots).collect()


def test_every_document_has_one_gapless_place(spark):
    rows = [(i, "ü" * (i % 37) if i % 11 else None, "x", None) for i in range(1000)] + [(None, "no id", None, None), (3, "again", None, None)]
    found = placed(spark, rows)
    assert len(found) == len(rows)
    by_shard = defaultdict(list)
    for row in found:
        by_shard[row.shard].append(row.slot)
    assert set(by_shard) == set(range(5))
    assert all(sorted(places) == list(range(len(places))) for places in by_shard.values())
    expected = sorted((len((text or "").encode()) + 8, zlib.crc32((text or "").encode())) for _, text, _, _ in rows)
    assert sorted((r.size, r.text_crc32) for r in found) == expected


def test_shards_hold_nearly_the_same_bytes(spark):
    found = placed(spark, [(i, "x" * (i * 7919 % 500), None, None) for i in range(4000)], slots=512)
    load = defaultdict(int)
    for row in found:
        load[row.shard] += row.size
    assert max(load.values()) / min(load.values()) < 1.01


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(7, "same", None, None)] * 300])
def test_small_tables_and_repeated_rows(spark, rows):
    assert len(placed(spark, rows)) == len(rows)


def test_a_new_shard_takes_slots_only_into_itself():
    sizes = {slot: 50 + slot * 31 % 100 for slot in range(1024)}
    first = balanced_map(sizes, 8, 1024)
    second = rebalanced_map(first, sizes, 9)
    moved = [slot for slot in first if first[slot] != second[slot]]
    assert {second[slot] for slot in moved} == {8}
    load = [sum(sizes[s] for s in second if second[s] == shard) for shard in range(9)]
    assert max(load) / min(load) < 1.05


def test_map_versions_are_stored_side_by_side(spark, scratch):
    first = balanced_map({1: 5, 2: 9}, 2, 16)
    second = rebalanced_map(first, {1: 5, 2: 9}, 3)
    save_map(spark, first, scratch, 1)
    save_map(spark, second, scratch, 2)
    assert load_map(spark, scratch, 1) == first
    assert load_map(spark, scratch, 2) == second
    with pytest.raises(Exception, match="already exists"):
        save_map(spark, second, scratch, 1)
