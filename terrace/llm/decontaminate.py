"""Benchmark decontamination by winnowed fingerprints.

A benchmark item has a window for every ten consecutive words; an item with
fewer words is one window. Documents are searched for these windows in steps:

1. Of every six consecutive runs of five words, the smallest hash is a
   fingerprint. Two texts that share ten consecutive words share at least one.
   Items shorter than a window have their whole text as the fingerprint, and
   documents are searched for all runs of such a length.
2. Every document's fingerprints are tested against a bitmap of fixed size with
   those of the benchmark, then joined with them exactly.
3. The few documents left are compared with their items window by window.

NULL texts have no words. Equal texts are compared once. An item id that
repeats counts once, and a NULL item id counts as the empty id.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.columns import free_name
from terrace.llm.frames import map_arrow, slices, stored, whole_text
from terrace.llm.words import Words, words_of
from terrace.operators.bit_filter import filter_of, with_maybe

#: Consecutive words that count as contamination.
WINDOW = 10
#: Words in a hashed run. With WINDOW - RUN + 1 runs in a window, every shared window has a common fingerprint.
RUN = 5
#: Bits of the bitmap that holds the benchmark's fingerprints.
BITS = 1 << 24


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest value in every window of `width` values."""
    count = len(values) - width + 1
    best = values[:count].copy()
    for shift in range(1, width):
        pick(best, values[shift : shift + count], out=best)
    return best


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The winnowed hashes and the place of each in the words: those smallest in some window of runs."""
    hashes, places = words.runs(RUN)
    width = WINDOW - RUN + 1
    if len(hashes) < width:
        return hashes, places
    smallest = _extreme(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = hashes == _extreme(np.concatenate([edge, smallest, edge]), width, np.maximum)
    return hashes[chosen], places[chosen]


def _words(text: str | None) -> list[str]:
    """The words of a text as such; only A-Z are lowered."""
    return [word.decode() for word in re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())]


def _item_fingerprints(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """(fingerprint, item_id, words), where `words` is the length of a short item and 0 for others."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                lengths = np.diff(words.bounds)
                hashes, places = fingerprints(words)
                owner = np.searchsorted(words.bounds, places, side="right") - 1
                long = lengths[owner] >= WINDOW
                found = [(hashes[long], owner[long], np.zeros(long.sum(), np.int64))]
                for length in range(1, WINDOW):
                    runs, starts = words.runs(length)
                    rows = np.searchsorted(words.bounds, starts, side="right") - 1
                    whole = lengths[rows] == length
                    found.append((runs[whole], rows[whole], np.full(whole.sum(), length)))
                prints, rows, short = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints.view(np.int64)), part.column("item_id").take(pa.array(rows)), pa.array(short)], ["fingerprint", "item_id", "words"]
                )

    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item_id"), F.col(text).alias("text"))
    return map_arrow(items, take, "fingerprint long, item_id string, words long").distinct()


def _bitmap(prints: DataFrame) -> np.ndarray:
    """The fingerprints' low bits as a bitmap; the driver receives at most BITS / 64 words."""
    low = F.col("fingerprint").bitwiseAND(F.lit(BITS - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), low.bitwiseAND(F.lit(63)).cast("int"))
    held = prints.groupBy(F.shiftright(low, 6).alias("place")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(BITS // 64, np.uint64)
    bitmap[np.array(held.column("place"), np.int64)] = np.array(held.column("bits"), np.int64).view(np.uint64)
    return bitmap


def _scan(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """Every document's word count and possible benchmark fingerprints; documents with some keep their text."""
    context = docs.sparkSession.sparkContext
    lengths = sorted(row.words for row in prints.where("words > 0").select("words").distinct().collect())
    held = context.broadcast(_bitmap(prints))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                hashes, places = map(np.concatenate, zip(fingerprints(words), *(words.runs(length) for length in lengths), strict=True))
                low = hashes & np.uint64(BITS - 1)
                hit = (held.value[(low >> np.uint64(6)).astype(np.int64)] >> (low & np.uint64(63))) & np.uint64(1) == 1
                found = defaultdict(set)
                for row, value in zip((np.searchsorted(words.bounds, places[hit], side="right") - 1).tolist(), hashes[hit].view(np.int64).tolist(), strict=True):
                    found[row].add(value)
                texts = part.column("text")
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("digest"),
                        pa.array(np.diff(words.bounds)),
                        pa.array([sorted(found.get(row, ())) for row in range(part.num_rows)], pa.list_(pa.int64())),
                        pa.array([texts[row].as_py() if row in found else None for row in range(part.num_rows)], pa.string()),
                    ],
                    ["doc_id", "digest", "n_words", "fingerprints", "text"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs, search, f"doc_id {kind}, digest string, n_words long, fingerprints array<bigint>, text string")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks the words of each text that lie in a window of its items."""
    for batch in batches:
        hits, found = [], []
        for text, items in zip(batch.column("text").to_pylist(), batch.column("items").to_pylist(), strict=True):
            windows = defaultdict(set)
            for item in items:
                words = _words(item["text"])
                length = min(WINDOW, len(words))
                for start in range(len(words) - length + 1):
                    windows[tuple(words[start : start + length])].add(item["item_id"])
            words, occurring, hit = _words(text), set(), bytearray()
            hit.extend(bytes(len(words)))
            for length in {len(window) for window in windows}:
                for start in range(len(words) - length + 1):
                    if owners := windows.get(tuple(words[start : start + length])):
                        hit[start : start + length] = b"\x01" * length
                        occurring |= owners
            hits.append(sum(hit))
            found.append(sorted(occurring))
        yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(hits, pa.int64()), pa.array(found, pa.list_(pa.string()))], ["digest", "n_hit", "items"])


def _search(docs: DataFrame, benchmark: DataFrame, id_column: str, text: str, item: str, item_text: str) -> tuple[DataFrame, DataFrame]:
    """All documents as scanned, and (digest, n_hit, items) of the texts that hold a window."""
    digest = F.md5(whole_text(text).cast("binary"))
    prints = stored(_item_fingerprints(benchmark, item, item_text))
    scanned = stored(_scan(docs.select(F.col(id_column).alias("doc_id"), digest.alias("digest"), F.col(text).alias("text")), prints))
    texts = scanned.where("text is not null").dropDuplicates(["digest"])
    pairs = texts.select("digest", F.explode("fingerprints").alias("fingerprint")).join(prints, "fingerprint").select("digest", "item_id").distinct()
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item_id"), F.col(item_text).alias("text"))
    suspected = pairs.join(items, "item_id").groupBy("digest").agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    compared = map_arrow(texts.select("digest", "text").join(suspected, "digest"), _compare, "digest string, n_hit long, items array<string>")
    return scanned, stored(compared.where("n_hit > 0"))


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document: (id, n_words, n_hit, items), the words that lie in a benchmark window and the ids of the items found."""
    scanned, found = _search(docs, benchmark, id_column, text, item, item_text)
    clean = scanned.where("text is null").select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    suspected = scanned.where("text is not null").join(found, "digest", "left")
    suspected = suspected.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return clean.unionByName(suspected).withColumnRenamed("doc_id", id_column)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The rows of `docs` without any benchmark window, with all their columns. Texts that are surely clean are not shuffled."""
    _, found = _search(docs, benchmark, id_column, text, item, item_text)
    digest, maybe = free_name(docs.columns, "digest"), free_name(docs.columns, "maybe_contaminated")
    tested = with_maybe(docs.withColumn(digest, F.md5(whole_text(text).cast("binary"))), F.col(digest), filter_of(found, F.col("digest")), maybe)
    unclear = tested.where(F.col(maybe)).join(found.select(F.col("digest").alias(digest)), digest, "left_anti")
    return tested.where(~F.col(maybe)).select(*docs.columns).unionByName(unclear.select(*docs.columns))
