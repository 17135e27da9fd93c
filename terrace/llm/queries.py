"""The corpus operators applied to the tables of a folder, with the parameters for production runs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm import byte_pairs, collocations, decontaminate, disclosure, exact_dedup, language, line_dedup, near_dedup, packing, slots, warc
from terrace.llm.frames import shared_folder

#: Shards of the training corpus.
SHARDS = 24
#: Documents in which a line may occur before it goes.
SHARED_LINE_DOCUMENTS = 10
#: Phrases reported for each language.
REPORTED_PHRASES = 2000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stays of those with the same text apart from blanks."""
    return exact_dedup.duplicate_report(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it; shards hold nearly the same bytes."""
    placed = slots.shard_documents(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many documents share: its lines, those dropped, and the rest's digest."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_shared_lines(documents, SHARED_LINE_DOCUMENTS)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie in windows of benchmark items, and which items those are."""
    report = decontaminate.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model fitted on the labelled documents that are not held out."""
    documents = _table(spark, data_dir, "documents")
    model = language.train(documents)
    found = language.with_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of every tokenized document lies in the training sequences."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.pieces(_table(spark, data_dir, "documents"), vocabulary))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All web pages written to WARC archives and read back: sizes, digests, and which pages repeat another's payload."""
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(warc.page_records(_table(spark, data_dir, "pages")), folder)
    read = warc.read_archives(spark, folder, ["record_id", "type", "refers_to", "payload_digest", "payload_bytes"])
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(.*)>$", 1).cast("long")
    return read.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The identifiers in every document, and the words that would disclose them, as spans of code points."""
    found = disclosure.personal_spans(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda span: span["kind"] < len(disclosure.PATTERNS))
    kinds = F.array(*map(F.lit, disclosure.KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(kinds, span["kind"]), span["start"], span["end"])), ",")
    count = lambda number: F.size(F.filter("spans", lambda span: span["kind"] == number)).cast("long")
    return found.select(
        "doc_id",
        *(count(number).alias(f"n_{kind}") for number, kind in enumerate(disclosure.PATTERNS)),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its group of near-duplicates: the document that stays, and the group's size."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents")).select("doc_id", "keep_id", "group_size", "text_no")


def encoded_documents(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Every document's number of byte-pair tokens, and digests of their ids and of the text decoded from them."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_pairs.encoding_report(_table(spark, data_dir, "documents"), ranks_file)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two and three words that belong together most, by language."""
    return collocations.top_collocations(collocations.collocations(_table(spark, data_dir, "documents")), REPORTED_PHRASES)
