"""Collocations against SQL that counts every phrase length on its own."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from terrace.llm import queries
from terrace.llm.collocations import SLICE, _parts, collocations, top_collocations, windows, without_rare
from tests.conftest import assert_same_bag, data_dir

EXPECTED = (Path(queries.__file__).parent / "collocations.sql").read_text(encoding="utf-8")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    source = data_dir(folder)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(source, 'documents.parquet')}'")
    expected = con.sql(EXPECTED)
    found = queries.phrase_collocations(spark, source)
    assert found.columns == expected.columns
    assert_same_bag(found.collect(), expected.fetchall())


def test_made_up_phrases(spark):
    """Ends of pieces part words, a NULL language is one of its own, and a phrase that nearly always stands in a longer one goes."""
    texts = ["New York City! new york"] * 10 + ["York. City", None, "", " \t", "new york"] * 10
    docs = spark.createDataFrame([(text, None, "x") for text in texts], "text string, lang string, phrase string")
    found = top_collocations(collocations(docs), 5).collect()
    assert [tuple(row) for row in found] == [
        ("und", 1, "new york", 30, 30, 40, 90, 750_000),
        ("und", 2, "new york city", 10, 30, 20, 90, 166_666),
    ]
    docs = spark.createDataFrame([("a b c", "x")] * 10 + [("a b c d", "x")] * 9, "text string, lang string")
    assert [row.phrase for row in collocations(docs).collect()] == ["a b c"]


def test_all_texts_of_a_large_batch_count(spark):
    texts = ["One two. " * 600_000, "Three four. " * 500_000, "Five six. " * 600_000]
    docs = spark.createDataFrame([(text, "x") for text in texts], "text string, lang string").coalesce(1)
    found = {row.phrase: (row.a, row.l, row.r, row.n, row.score) for row in collocations(docs).collect()}
    assert found == {phrase: (count, count, count, 3_400_000, 1_000_000) for phrase, count in (("one two", 600_000), ("three four", 500_000), ("five six", 600_000))}


def test_rare_windows_are_added_up_by_their_first_words(spark):
    texts = [f"common {number}a {number}b" for number in range(2_000)] + ["often seen here"] * 10 + [f"often seen {number}c" for number in range(100)]
    docs = spark.createDataFrame([(text, "x") for text in texts], "text string, lang string")
    kept = {(row.word0, row.word1, row.word2): row["count"] for row in without_rare(windows(docs)).collect()}
    assert kept["common", "", ""] == 2_000
    assert kept["often", "seen", "here"] == 10
    assert kept["often", "seen", ""] == 100
    assert all(second == "" for first, second, _ in kept if first not in ("often", "seen"))


def test_small_batches_are_counted_together():
    batch = lambda *texts: pa.record_batch({"lang": ["x"] * len(texts), "text": pa.array(texts, pa.string())})
    small = [batch(f"text {number}", None) for number in range(50)]
    assert [part.num_rows for part in _parts(iter(small))] == [100]
    parts = list(_parts(iter([small[0], batch("a" * (SLICE - 5)), batch("b", "c")])))
    assert [part.num_rows for part in parts] == [2, 3]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
