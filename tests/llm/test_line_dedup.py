from collections import Counter

import numpy as np
import pytest

from terrace.llm.cuckoo import CuckooFilter, FilterFull
from terrace.llm.line_dedup import build_filters, changed_counts, changed_filters, drop_shared_lines, line_counts

SCHEMA = "doc_id long, text string, n_lines string, line string"

# Texts made up for these tests.
ROWS = [(i, f"Shared line\nown {i}\n  SHARED LINE\t\n\nÄ shared\n" + ("rare\n" if i < 3 else ""), "x", None) for i in range(12)]
ROWS += [(20, None, None, None), (21, "", "x", "x"), (22, "shared line", None, None), (22, "shared line", None, None), (23, "ä shared", None, None), (None, "\n\n", None, None), (24, "long " * 50000 + "\nshared line\n", None, None)]


def expected(rows, least):
    split = [(doc_id, (text or "").split("\n")) for doc_id, text, *_ in rows]
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    found = Counter(k for _, lines in split for k in {key(line) for line in lines})
    out = []
    for doc_id, lines in split:
        kept = [line for line in lines if not key(line) or found[key(line)] < least]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("filter_bytes", [1 << 20, 0])
@pytest.mark.parametrize("least", [3, 4, 13])
def test_matches_brute_force(spark, filter_bytes, least):
    result = drop_shared_lines(spark.createDataFrame(ROWS, SCHEMA), least, filter_bytes=filter_bytes)
    assert result.columns == ["doc_id", "text", "n_lines", "line", "n_lines_", "n_dropped"]
    assert sorted(((r.doc_id, r.text, r.n_lines_, r.n_dropped) for r in result.collect()), key=repr) == expected(ROWS, least)


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA), 2).count() == 0


def test_insertions_and_deletions_are_reversible(spark):
    first, second = (line_counts(spark.createDataFrame(rows, SCHEMA)) for rows in (ROWS[:8], ROWS[8:]))
    both = changed_counts(first, inserted=second)
    back = changed_counts(both, deleted=second)
    rows = lambda counts: sorted((bytes(r.line), r.documents) for r in counts.collect())
    assert rows(both) == rows(line_counts(spark.createDataFrame(ROWS, SCHEMA)))
    assert rows(back) == rows(first)
    filters = build_filters(first, 4, 3)
    grown = changed_filters(filters, first, both, 4, 3)
    shrunk = changed_filters(grown, both, back, 4, 3)
    held = lambda df: {r.shard: sorted(set(np.frombuffer(r.filter, np.uint32).tolist()) - {0}) for r in df.collect() if any(r.filter)}
    assert held(grown) == held(build_filters(both, 4, 3))
    assert held(shrunk) == held(filters)


def test_filter_holds_what_was_added_and_forgets_what_was_removed():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (20000, 2), np.uint64)
    filter_ = CuckooFilter.for_keys(10000)
    filter_.add(keys[:10000])
    assert filter_.contains(keys[:10000]).all()
    assert filter_.contains(keys[10000:]).sum() <= 1
    filter_.remove(keys[:5000])
    assert filter_.contains(keys[5000:10000]).all()
    assert filter_.contains(keys[:5000]).sum() <= 1


def test_full_filter_is_an_error():
    with pytest.raises(FilterFull):
        CuckooFilter(np.zeros((16, 4), np.uint32)).add(np.random.default_rng(2).integers(0, 1 << 63, (80, 2), np.uint64))
