"""Byte-level BPE: texts to token ids and back, with the ids that merging pairs by rank gives.

Merging looks at a word again after every merge. Here a word is read once: an
Aho-Corasick automaton finds the longest token that starts at each byte, and
tokens are laid end to end, longest first. Two neighbours are compatible if
merging their bytes gives just these two. Where no token fits its left
neighbour, that neighbour is taken back and a shorter one tried. A sequence whose
neighbours are all compatible is the one that merging gives, and no place is left
twice, so the time grows with the length of the word only.

The automaton works on characters, so each byte stands as the character of the
same number (Latin-1).
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace.llm.frames import map_arrow, slices
from terrace.llm.text_parts import SPLIT_PATTERN, PartEncoder

#: Bytes of text that are cut and encoded together.
SLICE = 4 << 20
#: Words that a worker remembers, the longest among them, and pairs of neighbours that it remembers.
_WORDS, _WORD_LENGTH, _PAIRS = 200_000, 40, 500_000


def _ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a line for each, with its bytes in base64 and its rank, which is its id."""
    with open(path, "rb") as file:
        return _ranks(file.read())


class BytePairs:
    """Encodes and decodes by the ranks of a vocabulary that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = [b""] * (max(ranks.values()) + 1)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        for token, rank in ranks.items():
            self._tokens[rank] = token
            self._automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self._automaton.make_automaton()
        self._bytes = pa.array(self._tokens, pa.large_binary())
        self._beginnings: dict[int, int | None] = {}
        self._words: dict[str, bytes] = {}
        self._parts = PartEncoder(lambda parts: list(map(self.encode, parts)), self.encode)
        self._compatible: dict[int, bool] = {}

    def merged(self, word: bytes) -> list[int]:
        """The ids of a word by merging: of all neighbours, those whose union ranks lowest are joined first."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            ranks = [self._ranks.get(left + right, len(self._tokens)) for left, right in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == len(self._tokens):
                break
            place = ranks.index(lowest)
            parts[place : place + 2] = [parts[place] + parts[place + 1]]
        return [self._ranks[part] for part in parts]

    def _fit(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        known = self._compatible.get(pair)
        if known is None:
            if len(self._compatible) >= _PAIRS:
                self._compatible.clear()
            known = self._compatible[pair] = self.merged(self._tokens[left] + self._tokens[right]) == [left, right]
        return known

    def _shorter(self, token: int) -> int | None:
        """The longest token that begins this one."""
        if token not in self._beginnings:
            held = self._tokens[token]
            shorter = (self._ranks[held[:end]] for end in range(len(held) - 1, 0, -1) if held[:end] in self._ranks)
            self._beginnings[token] = next(shorter, None)
        return self._beginnings[token]

    def word_ids(self, word: bytes) -> list[int]:
        """The ids of one word."""
        if word in self._ranks:
            return [self._ranks[word]]
        longest = [0] * len(word)
        for end, (before, rank) in self._automaton.iter(word.decode("latin-1")):
            longest[end - before] = rank  # matches come by their ends, so the longest comes last
        is_open = bytearray(b"\x01") * (len(word) + 1)
        ids: list[int] = []
        place, token = 0, longest[0]
        while place < len(word):
            left = ids[-1] if ids else None
            while token is not None:
                end = place + len(self._tokens[token])
                if is_open[end] and (left is None or self._fit(left, token)):
                    break
                token = self._shorter(token)
            if token is None:
                is_open[place] = 0
                token = ids.pop()
                place -= len(self._tokens[token])
            else:
                ids.append(token)
                place = end
                token = longest[place] if place < len(word) else None
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        found = []
        for word in _SPLIT.findall(text):
            ids = self._words.get(word)
            if ids is None:
                ids = np.array(self.word_ids(word.encode()), "<u4").tobytes()
                if len(word) <= _WORD_LENGTH:
                    if len(self._words) >= _WORDS:
                        self._words.clear()
                    self._words[word] = ids
            found.append(ids)
        return b"".join(found)

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text; NULL has none."""
        return self._parts.encode(texts)

    def decode(self, ids: bytes) -> bytes:
        """The bytes behind little-endian unsigned 32-bit ids."""
        return self.decode_all(pa.array([ids], pa.binary()))[0]

    def decode_all(self, ids: pa.Array) -> list[bytes]:
        """The bytes behind the ids of every row; NULL stands for none."""
        rows = ids.cast(pa.large_binary()).fill_null(b"").to_pylist()
        found = self._bytes.take(pa.array(np.frombuffer(b"".join(rows), "<u4")))
        _, offsets, data = found.buffers()
        starts = np.frombuffer(offsets, np.int64)[np.cumsum([0] + [len(row) // 4 for row in rows])].tolist() if len(found) else [0] * (len(rows) + 1)
        held = memoryview(data or b"")
        return [bytes(held[start:end]) for start, end in zip(starts, starts[1:])]


_SPLIT = regex.compile(SPLIT_PATTERN)


def _with_columns(df: DataFrame, source: str, ranks_file: str, steps: Mapping[str, Callable[[BytePairs, pa.Array], list[bytes]]]) -> DataFrame:
    """Adds a column for each step, which converts the values of the column before it, beginning with `source`."""
    taken = {name.lower() for name in df.columns} & {name.lower() for name in steps}
    if taken:
        raise ValueError(f"the table already has the columns {sorted(taken)}; name others for the result")
    with open(ranks_file, "rb") as file:
        held = df.sparkSession.sparkContext.broadcast(file.read())
    names = df.columns
    place = names.index(source)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairs(_ranks(held.value))
        for batch in batches:
            batch = batch.rename_columns([str(number) for number in range(len(names))])
            for part in slices(batch, str(place), SLICE):
                columns, values = list(part.columns), part.column(place)
                for convert in steps.values():
                    values = pa.array(convert(encoder, values), pa.binary())
                    columns.append(values)
                yield pa.RecordBatch.from_arrays(columns, [*names, *steps])

    return map_arrow(df, added, T.StructType([*df.schema.fields, *(T.StructField(name, T.BinaryType()) for name in steps)]))


def with_ids(docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the token ids of every text, as little-endian unsigned 32-bit numbers; NULL, like the empty text, has none.

    `ranks_file` is read here and its content sent to the executors. Other
    columns stay as they are, whatever their names; a column that is already
    named like `ids` raises an error.
    """
    return _with_columns(docs, text, ranks_file, {ids: BytePairs.encode_all})


def with_decoded(encoded: DataFrame, ranks_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds the bytes that every row's token ids stand for; NULL stands for none."""
    return _with_columns(encoded, ids, ranks_file, {decoded: BytePairs.decode_all})


def encoding_report(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text that decoding them gives back."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    there_and_back = {"ids": BytePairs.encode_all, "decoded": BytePairs.decode_all}
    return _with_columns(texts, "text", ranks_file, there_and_back).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
