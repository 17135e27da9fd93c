"""Near-duplicate documents by BagMinHash signatures.

A text is the multiset of its runs of five words. Every run owns a Poisson
process of points, each with a time and a component of the signature, over its
weight: blocks of weight double in length (0 to 1, 1 to 2, 2 to 4, ...), each
with its own process, and a text takes the points below the run's count. The
first time in each component is the signature; two texts agree in a component
with the probability of their weighted Jaccard similarity.

Signatures are cut into bands. Texts that share a band are compared with the
first and the last text of that band, exactly, and similar ones are linked.
Linked texts, and all their copies, form a group. So a large group costs as many
comparisons as it has members, not their square.

Where a band still holds several groups, as with texts that share a long notice,
its first and last text may be like none of the others. Its texts are looked at
again with keys of more components, which only very similar texts share.

A text of fewer than five words is one run. Texts without words, and NULL as the
empty text, are alike only if identical.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.columns import free_name
from terrace.llm.frames import map_arrow, slices, stored, whole_text
from terrace.llm.words import Words, mixed, words_of
from terrace.operators.bit_filter import filter_of, with_maybe

#: Words in a run, and the similarity from which texts are near-duplicates.
RUN, SIMILARITY = 5, 0.8
#: At similarity 0.8, two texts share no band in about 1 of 150,000 cases.
BANDS, ROWS = 30, 5

#: Keys of the second look, and components in each. At similarity 0.8 two texts share about ten, at 0.6 one in seven pairs shares any.
NARROW_KEYS, NARROW_ROWS = 300, 15

_COMPONENTS = BANDS * ROWS
_BANDS = np.arange(_COMPONENTS).reshape(BANDS, ROWS)
_NARROW = np.random.default_rng(5).permuted(np.tile(np.arange(_COMPONENTS), (NARROW_KEYS, 1)), axis=1)[:, :NARROW_ROWS]


def weighted_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of all texts: (text, hash, count), ordered by text and hash."""
    lengths = np.diff(words.bounds)
    found = [words.runs(RUN)]
    for length in range(1, RUN):
        hashes, places = words.runs(length)
        short = lengths[np.searchsorted(words.bounds, places, side="right") - 1] == length
        found.append((hashes[short], places[short]))
    hashes, places = map(np.concatenate, zip(*found, strict=True))
    texts = np.searchsorted(words.bounds, places, side="right") - 1
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])])[: len(hashes)])
    return texts[first], hashes[first], np.diff(np.append(first, len(hashes)))


def _uniform(keys: np.ndarray, draw: int) -> np.ndarray:
    return mixed(keys + np.uint64(draw * 0x9E3779B97F4A7C15 % 2**64))


def _first_times(texts: np.ndarray, hashes: np.ndarray, counts: np.ndarray, until: np.ndarray) -> np.ndarray:
    """For each text and component the time of the first point before `until`, or infinity."""
    times = np.full(len(until) * _COMPONENTS, np.inf)
    streams = []
    block, start, length = 0, 0, 1
    while (within := np.flatnonzero(counts > start)).size:
        streams.append((texts[within], _uniform(hashes[within], 1000 + block), counts[within], np.full(len(within), start), np.full(len(within), length)))
        block, start, length = block + 1, start + length, max(1, start + length)
    text, key, count, low, size = map(np.concatenate, zip(*streams, strict=True))
    time, draw = np.zeros(len(text)), 0
    while len(text):
        time = time - np.log1p(-((_uniform(key, 2 * draw) >> np.uint64(11)) / 2.0**53)) / size
        going = time < until[text]
        text, key, count, low, size, time = (values[going] for values in (text, key, count, low, size, time))
        value = _uniform(key, 2 * draw + 1)
        held = low + ((value >> np.uint64(40)) * size.astype(np.uint64) >> np.uint64(24)).astype(np.int64) < count
        component = ((value & np.uint64(0xFFFFFFFF)) * np.uint64(_COMPONENTS) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(times, (text * _COMPONENTS + component)[held], time[held])
        draw += 1
    return times.reshape(-1, _COMPONENTS)


def signatures(words: Words) -> np.ndarray:
    """Each text's first times; infinity throughout for texts without words."""
    texts, hashes, counts = weighted_runs(words)
    total = np.bincount(texts, counts, len(words.bounds) - 1)
    times = np.full((len(total), _COMPONENTS), np.inf)
    open_texts, factor = np.flatnonzero(total), np.log(_COMPONENTS) + 2
    while len(open_texts):
        number = np.full(len(total), -1)
        number[open_texts] = np.arange(len(open_texts))
        own = number[texts] >= 0
        times[open_texts] = _first_times(number[texts[own]], hashes[own], counts[own], factor * _COMPONENTS / total[open_texts])
        open_texts, factor = open_texts[np.isinf(times[open_texts]).any(axis=1)], 2 * factor
    return times


def _keys(times: np.ndarray, components: np.ndarray) -> np.ndarray:
    """One hash for each text and each row of component numbers."""
    parts = times.view(np.uint64)
    total = np.broadcast_to(np.arange(len(components), dtype=np.uint64), (len(times), len(components)))
    for column in components.T:
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + parts[:, column])
    return total.view(np.int64)


def _signed(texts: DataFrame, components: np.ndarray) -> DataFrame:
    """(text_no, band): the keys of all texts that have words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                worded = np.flatnonzero(np.diff(words.bounds))
                keys = _keys(signatures(words)[worded], components)
                yield pa.RecordBatch.from_arrays([part.column("text_no").take(pa.array(np.repeat(worded, len(components)))), pa.array(keys.ravel())], ["text_no", "band"])

    return map_arrow(texts, sign, "text_no long, band long")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose multisets of runs are similar enough."""
    for batch in batches:
        for part in slices(batch, "text"):
            runs = []
            for column in ("text", "other_text"):
                texts, hashes, counts = weighted_runs(words_of(part.column(column)))
                bounds = np.searchsorted(texts, np.arange(part.num_rows + 1))
                runs.append([(hashes[a:b], counts[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)])
            alike = []
            for (own, own_counts), (other, other_counts) in zip(*runs, strict=True):
                _, a, b = np.intersect1d(own, other, assume_unique=True, return_indices=True)
                shared = np.minimum(own_counts[a], other_counts[b]).sum()
                alike.append(bool(shared and shared >= SIMILARITY * (own_counts.sum() + other_counts.sum() - shared)))
            yield part.select(["text_no", "other"]).filter(pa.array(alike, pa.bool_()))


def _candidates(bands: DataFrame) -> DataFrame:
    """(text_no, other): every text with the first and the last text of each of its bands."""
    ends = stored(bands.groupBy("band").agg(F.min("text_no").alias("first"), F.max("text_no").alias("last")).where("first < last"))
    pairs = bands.join(ends, "band").select("text_no", F.explode(F.array("first", "last")).alias("other")).where("text_no <> other")
    return pairs.select(F.least("text_no", "other").alias("text_no"), F.greatest("text_no", "other").alias("other")).distinct()


def _chosen(texts: DataFrame, numbers: DataFrame) -> DataFrame:
    """One row of each text whose number is in `numbers`, and of a few others."""
    tested = with_maybe(texts, F.col("text_no"), filter_of(numbers, F.col("text_no")), "maybe")
    return stored(tested.where("maybe").select("text_no", "text").dropDuplicates(["text_no"]))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are near-duplicates."""
    compared = _chosen(texts, pairs.select(F.explode(F.array("text_no", "other")).alias("text_no")).distinct())
    others = compared.select(F.col("text_no").alias("other"), F.col("text").alias("other_text"))
    return stored(map_arrow(pairs.join(compared, "text_no").join(others, "other"), _compare, "text_no long, other long"))


def _groups(texts: DataFrame) -> DataFrame:
    """(text_no, group) of all texts that are similar to another."""
    bands = stored(_signed(texts, _BANDS).distinct())
    links = _similar(stored(_candidates(bands)), texts)
    groups = groups_of(links)

    own = F.coalesce("group", "text_no")
    placed = stored(bands.join(groups, "text_no", "left").select("band", "text_no", own.alias("group")))
    mixed_bands = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    unsettled = stored(placed.join(mixed_bands, "band").select("text_no", "group").distinct())
    again = _chosen(texts, unsettled.select("text_no")).join(unsettled, "text_no")
    pairs = _candidates(stored(_signed(again.select("text_no", "text"), _NARROW)))
    others = unsettled.select(F.col("text_no").alias("other"), F.col("group").alias("other_group"))
    apart = pairs.join(unsettled, "text_no").join(others, "other").where("group <> other_group").select("text_no", "other")
    more = _similar(stored(apart), texts)
    return groups if more.isEmpty() else groups_of(links.unionByName(more))


def groups_of(links: DataFrame) -> DataFrame:
    """(text_no, group): the smallest text number that each linked text reaches over links."""
    both = stored(links.unionByName(links.select(F.col("other").alias("text_no"), F.col("text_no").alias("other"))).distinct())
    labels = stored(both.groupBy("text_no").agg(F.min("other").alias("group")).select("text_no", F.least("text_no", "group").alias("group")))
    while True:
        near = both.join(labels.select(F.col("text_no").alias("other"), "group"), "other").groupBy("text_no").agg(F.min("group").alias("near"))
        lower = labels.join(near, "text_no").select("text_no", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        beyond = labels.select(F.col("text_no").alias("group"), F.col("group").alias("beyond"))
        new = stored(lower.join(beyond, "group").select("text_no", "old", F.least("group", "beyond").alias("group")))
        if new.where(F.col("group") < F.col("old")).isEmpty():
            return labels
        labels = new.drop("old")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (id, keep_id, group_size, text_no). `keep_id` is the smallest id in the group, which stays."""
    keyed = docs.select(F.col(id_column).alias("doc_id"), whole_text(text).alias("text")).withColumn("text_no", F.xxhash64("text"))
    groups = _groups(keyed.select("text_no", "text"))
    rows = keyed.select("doc_id", "text_no").join(groups, "text_no", "left").withColumn("group", F.coalesce("group", "text_no"))
    rows = stored(rows)
    sizes = stored(rows.groupBy("group").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return rows.join(sizes, "group").select(F.col("doc_id").alias(id_column), "keep_id", "group_size", "text_no", "group")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, with all its columns. Documents that are surely alone are not shuffled."""
    number, maybe, group, keep = (free_name(docs.columns, name) for name in ("text_no", "maybe_grouped", "group", "keep_id"))
    found = stored(near_duplicates(docs, id_column, text).where("group_size > 1").select("text_no", "group", "keep_id").distinct())
    found = found.toDF(number, group, keep)
    tested = with_maybe(docs.withColumn(number, F.xxhash64(whole_text(text))), F.col(number), filter_of(found, F.col(number)), maybe)
    grouped = tested.where(F.col(maybe)).join(found, number, "left")
    alone = grouped.where(F.col(group).isNull())
    stays = grouped.where(F.col(group).isNotNull() & F.col(id_column).eqNullSafe(F.col(keep))).dropDuplicates([group])
    return tested.where(~F.col(maybe)).select(*docs.columns).unionByName(alone.select(*docs.columns)).unionByName(stays.select(*docs.columns))
