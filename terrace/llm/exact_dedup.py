"""Exact deduplication of texts by two passes over their hashes.

Texts are equal when they are identical without ASCII blanks. The first pass
puts the hashes that may occur twice into a Bloom filter of bounded size. The
second pass tests every row against it: only rows whose hash may repeat are
shuffled and grouped, and all others pass straight through.

Of equal texts the one with the most code points in its original form stays,
then the one with the smallest id. A NULL text counts as empty; a NULL id comes
after all others. Rows that repeat an id are rows of their own, and exactly one
row of a group stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.columns import free_name
from terrace.llm.frames import BLANKS, stored, whole_text
from terrace.operators.bit_filter import filter_of_repeated, with_maybe


def text_digest(text: str) -> Column:
    """SHA-256 of the text without ASCII blanks, in lower-case hexadecimal digits.

    It is never NULL, and is declared so: else Spark hashes every text once more to test for NULL.
    """
    return F.coalesce(F.sha2(F.translate(whole_text(text), BLANKS, "").cast("binary"), 256), F.lit(""))


def _rank(length: Column, doc_id: Column) -> Column:
    return F.struct((-length).alias("shorter"), doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"))


def _hashed(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """(doc_id, text_sha256, length) of every row, stored, so that later passes don't hash the texts again."""
    length = F.length(whole_text(text)).alias("length")
    return stored(docs.select(F.col(id_column).alias("doc_id"), text_digest(text).alias("text_sha256"), length))


def duplicate_report(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (id, keep_id, group_size, kept, text_sha256)."""
    rows = _hashed(docs, id_column, text)
    digest = F.col("text_sha256")
    tested = with_maybe(rows, digest, filter_of_repeated(rows, digest), "maybe_repeated")
    single = tested.where("not maybe_repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    copies = tested.where("maybe_repeated").groupBy("text_sha256", "length", "doc_id").agg(F.count("*").alias("copies"))
    first = F.min(_rank(F.col("length"), F.col("doc_id"))).alias("first")
    groups = stored(copies.groupBy("text_sha256").agg(first, F.sum("copies").alias("group_size")))
    repeated = copies.join(groups, "text_sha256").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (_rank(F.col("length"), F.col("doc_id")).eqNullSafe(F.col("first"))).alias("is_first"),
        "text_sha256",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"),
    )
    repeated = repeated.select("doc_id", "keep_id", "group_size", (F.col("is_first") & (F.col("copy") == 1)).alias("kept"), "text_sha256")
    return single.unionByName(repeated).withColumnRenamed("doc_id", id_column)


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with all their columns. Texts that surely occur once are not shuffled."""
    digest, length, maybe = (free_name(docs.columns, name) for name in ("digest", "length", "maybe_repeated"))
    rows = _hashed(docs, id_column, text)
    repeated = stored(filter_of_repeated(rows, F.col("text_sha256")))
    copies = with_maybe(rows, F.col("text_sha256"), repeated, "maybe_repeated").where("maybe_repeated")
    firsts = copies.groupBy("text_sha256").agg(F.min(_rank(F.col("length"), F.col("doc_id"))).alias("first"))
    hashed = docs.withColumns({digest: text_digest(text), length: F.length(whole_text(text))})
    tested = with_maybe(hashed, F.col(digest), repeated, maybe)
    group = tested.where(F.col(maybe))
    is_first = (group[digest] == firsts["text_sha256"]) & _rank(group[length], group[id_column]).eqNullSafe(firsts["first"])
    kept = group.join(firsts, is_first, "left_semi").dropDuplicates([digest])
    return tested.where(~F.col(maybe)).select(*docs.columns).unionByName(kept.select(*docs.columns))
