import hashlib
from collections import defaultdict

import pytest

from terrace.llm.exact_dedup import drop_duplicates, duplicate_report

SCHEMA = "doc_id long, text string, lang string, digest string, maybe_repeated int"

# Texts made up for these tests.
ROWS = [
    (1, "one two", "en", "x", 1),
    (2, "one  two\n", None, "x", 2),
    (3, "onetwo", "en", None, 3),
    (4, "One two", "en", "x", 4),
    (5, None, "en", "x", 5),
    (6, "", None, None, None),
    (7, " \t\x0b\x0c\r\n", "en", "x", 7),
    (8, "ä" * 5000 + " ", "de", "x", 8),
    (9, "ä" * 5000, "de", "x", 9),
    (10, "tie here", "en", "x", 10),
    (11, "tie here", "en", "x", 11),
    (12, "same row", "en", "x", 12),
    (12, "same row", "en", "x", 12),
    (None, "tie here", "en", "x", 13),
    (None, None, None, None, None),
]


def brute_force(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[(row[1] or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"})].append(row)
    found = []
    for text, members in groups.items():
        members.sort(key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(r[0], members[0][0], len(members), i == 0, digest) for i, r in enumerate(members)]
    return sorted(found, key=repr)


def test_report_matches_brute_force(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert sorted(map(tuple, duplicate_report(docs).collect()), key=repr) == brute_force(ROWS)


def test_rows_that_stay_keep_all_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_duplicates(docs)
    assert kept.schema == docs.schema
    expected = [(doc_id, digest) for doc_id, _, _, first, digest in brute_force(ROWS) if first]
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted((d for d, _ in expected), key=repr)
    assert {tuple(r) for r in kept.collect()} <= set(ROWS)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_empty_and_single(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert duplicate_report(docs).count() == drop_duplicates(docs).count() == len(rows)


def test_large_group_of_copies(spark):
    rows = [(i, "copy" if i % 3 else f"text {i}", None, None, None) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, duplicate_report(docs).collect()), key=repr) == brute_force(rows)
