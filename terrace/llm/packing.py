"""Packing of tokenized documents into sequences of a fixed length.

Documents are tokenized and cut into pieces that fit a sequence. The pieces are
dealt at random into groups of bounded size, and every group is packed on its
own by first-fit decreasing: each piece, longest first, goes to the first
sequence with room for it, found in a tournament tree of free places.

A NULL or empty text has only its end token. Every row is a document of its
own, also one that repeats another.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from terrace.llm.frames import map_arrow, slices, stored
from terrace.llm.text_parts import SPLIT_PATTERN, PartEncoder

#: Tokens in a sequence.
SEQUENCE = 2048
#: The token after every document.
END_TOKEN = 1
#: Pieces that one task packs together, on average.
GROUP_PIECES = 20_000
#: Bytes of text that are encoded together, and bytes of parts that are remembered.
SLICE, REMEMBERED = 2 << 20, 32 << 20
#: Parts that are encoded as one text, which bounds the memory for their tokens.
_TOGETHER = 50_000


def _byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in byte-level vocabularies: its own if it is visible, else one beyond 255."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + number): byte for number, byte in enumerate(hidden)}


class Encoder:
    """Encodes texts as little-endian 32-bit token ids, as `tokenizers` does without adding special tokens.

    Texts that hold a special token's string are left to that library. All others
    are encoded by parts with `tiktoken`, which merges the same pairs in the same
    order and is several times faster on words that it has not met.
    """

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary)
        model = json.loads(vocabulary)["model"]
        signs = _byte_signs()
        as_bytes = lambda token: bytes(signs[sign] for sign in token)
        merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        tokens = list(dict.fromkeys([*signs, *merged]))
        ranks = {as_bytes(token): rank for rank, token in enumerate(tokens)}
        self._pairs = tiktoken.Encoding("parts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._numbers = np.array([model["vocab"][token] for token in tokens], "<u4")
        self._lengths = np.array([len(token) for token in tokens])
        special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._parts = PartEncoder(self._part_ids, self._whole_ids, special, REMEMBERED)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text; NULL has none."""
        return self._parts.encode(texts)

    def _whole_ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part_ids(self, parts: list[str]) -> list[bytes]:
        joined = [part for part in parts if part[:1] == " " and part[1:2] > " " and part[1].isprintable()]
        found: dict[str, bytes] = {}
        for first in range(0, len(joined), _TOGETHER):
            found.update(self._joined_ids(joined[first : first + _TOGETHER]))
        return [found[part] if part in found else self._numbers[self._pairs.encode_to_numpy(part)].tobytes() for part in parts]

    def _joined_ids(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of parts that begin with a space and a visible sign: encoded as one text, and told apart by their lengths."""
        ranks = self._pairs.encode_to_numpy("".join(parts))
        ends = np.cumsum([len(part.encode()) for part in parts], dtype=np.int64)
        cuts = [0, *np.searchsorted(np.cumsum(self._lengths[ranks]), ends, "right").tolist()]
        held = self._numbers[ranks].tobytes()
        return ((part, held[4 * start : 4 * end]) for part, start, end in zip(parts, cuts, cuts[1:]))


def pieces(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenizes and cuts every document: (id, start, length, ids_crc32, doc_tokens, draw), and the token ids if asked for.

    `vocabulary` is the path of a tokenizer file; its content is sent to the
    executors. `draw` is a number that deals out the pieces evenly, also the copies of one text.
    """
    with open(vocabulary, encoding="utf-8") as file:
        held = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[id_column].dataType
    fields = [("start", T.LongType()), ("length", T.LongType()), ("ids_crc32", T.LongType()), ("doc_tokens", T.LongType()), ("draw", T.LongType())]
    fields += [("ids", T.BinaryType())] * with_ids
    schema = T.StructType([T.StructField("doc_id", kind), *(T.StructField(name, own) for name, own in fields)])
    end = np.array([END_TOKEN], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(held.value)
        partition, pieces_before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                rows, found = [], []
                for row, ids in enumerate(encoder.encode(part.column("text"))):
                    ids += end
                    for start in range(0, len(ids), 4 * SEQUENCE):
                        piece = ids[start : start + 4 * SEQUENCE]
                        rows.append(row)
                        draw = zlib.crc32(b"%d:%d" % (partition, pieces_before + len(found)))
                        found.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, draw, piece)[: len(fields)])
                pieces_before += len(found)
                columns = [pa.array(values, pa.binary() if name == "ids" else pa.int64()) for (name, _), values in zip(fields, zip(*found, strict=True), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows)), *columns], [field.name for field in schema.fields])

    return map_arrow(docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")), cut, schema)


def first_fit(lengths: list[int], room: int = SEQUENCE) -> list[int]:
    """The sequence of each length, when every length goes to the first sequence with room for it."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    most = [room] * (2 * leaves)
    found = []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if most[node] < length:
                node += 1
        found.append(node - leaves)
        most[node] -= length
        while node > 1:
            node //= 2
            best = max(most[2 * node], most[2 * node + 1])
            if most[node] == best:
                break
            most[node] = best
    return found


def pack(cut: DataFrame, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds to every piece its sequence_id and its offset there; offsets in a sequence have no gaps."""
    cut = stored(cut)
    groups = 1 + cut.count() // group_pieces
    names = [name for name in cut.columns if name != "draw"]
    schema = T.StructType([cut.schema[name] for name in names] + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def fill(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("draw", "ascending")])
        lengths = group.column("length").to_pylist()
        places, used, offsets = first_fit(lengths), {}, []
        for place, length in zip(places, lengths, strict=True):
            offsets.append(used.get(place, 0))
            used[place] = offsets[-1] + length
        first = key[0].as_py() << 32
        new = [pa.array([first + place for place in places], pa.int64()), pa.array(offsets, pa.int64())]
        return pa.table([*(group.column(name) for name in names), *new], [*names, "sequence_id", "offset"])

    return cut.withColumn("group", F.pmod("draw", F.lit(groups))).groupBy("group").applyInArrow(fill, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids: (sequence_id, tokens, ids), with ids as little-endian 32-bit numbers. Needs pieces with ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    joined = F.unhex(F.array_join(F.transform(parts, lambda part: part["ids"]), ""))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), joined.alias("ids"))
