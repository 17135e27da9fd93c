"""Language identification with string kernels.

Two texts are alike by the character runs of one to four characters that both
contain, counted once each: k(x, y) = |runs of x and y| / sqrt(|runs of x| * |runs of y|).
Landmark texts give every text a Nystroem feature vector of its kernel values,
and one ridge regression per language separates that language from the rest.
As the kernel is a dot product of presence vectors, landmarks and regressions
fold into one matrix of (runs, languages), and a block of texts is scored by one
matrix product.

The model is fitted on at most SAMPLE texts per language, chosen by a hash of the
document id. A text that is NULL or has no letter has the language "und" and the
score 0, as has every text when there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from terrace.functions.columns import free_name
from terrace.llm.frames import map_arrow, slices

UNDETERMINED = "und"
#: Labelled texts per language from which the model is fitted, and those of them that are landmarks.
SAMPLE, LANDMARKS = 400, 60
#: Longest character runs, and the places of a presence vector that runs hash into.
LONGEST_RUN, PLACES = 4, 1 << 16
#: Characters of the extracts that, beside each whole sample text, teach the model short texts.
EXTRACTS = (60, 250)
RIDGE = 0.01
#: Texts per matrix product.
BLOCK = 64


def presence(text: str) -> np.ndarray:
    """Which character runs occur in the text."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    found = np.zeros(PLACES, bool)
    runs = np.zeros(len(points), np.uint64)
    for length in range(1, min(LONGEST_RUN, len(points)) + 1):
        runs = runs[: len(points) - length + 1] * np.uint64(0x9E3779B97F4A7C15) + points[length - 1 :] + np.uint64(length)
        found[(runs * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)] = True
    return found


def _unit(present: np.ndarray) -> np.ndarray:
    """Presence vectors scaled so that their dot products are kernel values."""
    return present.astype(np.float32) / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Each text's language and how sure it is, from 0 to 1."""
        found = [(UNDETERMINED, 0.0)] * len(texts)
        rows = [row for row, text in enumerate(texts) if self.languages and text and any(map(str.isalpha, text))]
        for start in range(0, len(rows), BLOCK):
            block = rows[start : start + BLOCK]
            scores = _unit(np.stack([presence(texts[row]) for row in block])) @ self.weights
            scores = 4 * scores / np.maximum(np.linalg.norm(scores, axis=1, keepdims=True), 1e-9)
            sure = np.exp(scores - scores.max(axis=1, keepdims=True))
            sure /= sure.sum(axis=1, keepdims=True)
            for row, best, share in zip(block, sure.argmax(axis=1), sure.max(axis=1), strict=True):
                found[row] = (self.languages[best], float(share))
        return found


def _unpacked(packed: np.ndarray) -> np.ndarray:
    return _unit(np.unpackbits(packed, axis=1))


def fitted(packed: np.ndarray, labels: list[str], landmarks: np.ndarray) -> LanguageModel:
    """Kernel ridge regression on Nystroem features; every language weighs the same. Presence vectors come packed in bits."""
    languages = sorted(set(labels))
    marks = _unpacked(packed[landmarks])
    kernel = np.concatenate([_unpacked(packed[start : start + BLOCK]) @ marks.T for start in range(0, len(packed), BLOCK)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel.astype(np.float64) @ root
    own = np.array(labels)[:, None] == np.array(languages)[None, :]
    weight = (own / own.sum(axis=0)).sum(axis=1, keepdims=True)
    target = np.where(own, 1.0, -1.0 / max(1, len(languages) - 1))
    solved = np.linalg.solve(features.T @ (features * weight) + RIDGE * np.eye(features.shape[1]), features.T @ (target * weight))
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in five, by the checksum of its id. A NULL id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train(docs: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fits the model on documents with a label that are not held out."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & ~held_out(F.col(id_column)))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select(F.col(id_column).alias("doc_id"), F.col(lang).alias("lang")).withColumn("place", F.row_number().over(order))
    chosen = chosen.where(F.col("place") <= SAMPLE).select("doc_id").distinct()
    sample = labelled.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = sample.join(F.broadcast(chosen), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids, langs, packed = [], [], []
                for doc_id, text, lang in zip(*(part.column(name).to_pylist() for name in ("doc_id", "text", "lang")), strict=True):
                    for size in (len(text), *(size for size in EXTRACTS if size < len(text))):
                        start = (len(text) - size) // 2
                        extract = text[start : start + size]
                        if any(map(str.isalpha, extract)):
                            ids.append(f"{size == len(text):d}{doc_id}")
                            langs.append(lang)
                            packed.append(np.packbits(presence(extract)).tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(langs, pa.string()), pa.array(packed, pa.binary())], ["id", "lang", "present"])

    rows = map_arrow(sample, extract, "id string, lang string, present binary").toArrow().sort_by([("lang", "ascending"), ("id", "descending")])
    labels = rows.column("lang").to_pylist()
    if not labels:
        return LanguageModel([], np.zeros((PLACES, 0), np.float32))
    packed = np.frombuffer(b"".join(rows.column("present").to_pylist()), np.uint8).reshape(len(labels), -1)
    landmarks = np.concatenate([np.flatnonzero(np.array(labels) == language)[:LANDMARKS] for language in sorted(set(labels))])
    return fitted(packed, labels, landmarks)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Adds the language and its score to every row; if `docs` has columns of these names, the new ones get underscores appended."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    columns = docs.columns
    added = [free_name(columns, name) for name in names]
    schema = T.StructType(docs.schema.fields + [T.StructField(added[0], T.StringType()), T.StructField(added[1], T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 4 << 20):
                found = held.value.predict(part.column(text).to_pylist())
                new = [pa.array([name for name, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*columns, *added])

    return map_arrow(docs, predict, schema)


def in_a_language(docs: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents whose text is as surely in a learned language as labelled ones are.

    The least score that passes is the lowest of the labelled documents that were kept from learning. A document
    whose label the model confirms passes with any score. With nothing to learn from, every text with a letter passes.
    """
    model = train(docs, id_column, text, lang)
    if not model.languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    found = with_language(docs, model, text)
    predicted, score = (F.col(name) for name in found.columns[-2:])
    tested = with_language(docs.where(F.col(lang).isNotNull() & held_out(F.col(id_column))), model, text)
    least = tested.where(predicted != UNDETERMINED).agg(F.min(score)).first()[0] or 0.0
    return found.where((predicted != UNDETERMINED) & ((score >= least) | (predicted == F.col(lang)))).select(*docs.columns)
