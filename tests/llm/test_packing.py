import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from terrace.llm.packing import SEQUENCE, Encoder, first_fit, pack, pieces, sequences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, start string, ids string"


def texts():
    rng = random.Random(5)
    parts = ["word", " ", "  ", "\n", "\n\n", "\t", "it's", "we'll", "Ärger", "12", "%", " ", " ", "\x1c", "日本", " the", ".", "<|endoftext|>", "\r\n", "\x85"]
    return ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000)]


def test_encoding_in_parts_equals_encoding_whole():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts()))]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts()]


def test_first_fit_matches_a_plain_search():
    rng = random.Random(6)
    lengths = sorted((rng.randrange(1, 101) for _ in range(700)), reverse=True)
    free, expected = [100] * len(lengths), []
    for length in lengths:
        place = next(i for i, room in enumerate(free) if room >= length)
        free[place] -= length
        expected.append(place)
    assert first_fit(lengths, 100) == expected


def test_every_token_has_one_place(spark):
    rows = [(i, text * (1 + i % 40), None, None) for i, text in enumerate(texts()[:400])] + [(1000, None, "x", None), (1001, "", None, None), (1001, "", None, None), (None, "no id", None, None), (1002, "word " * 90_000, None, None)]
    packed = pack(pieces(spark.createDataFrame(rows, SCHEMA), VOCABULARY, with_ids=True), group_pieces=200)
    found = packed.collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = sorted(((doc_id, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids + [1])) for doc_id, text, *_ in rows), key=repr)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in found:
        by_doc[row.doc_id].append((row.start, np.frombuffer(row.ids, "<u4").tolist(), row.doc_tokens))
        by_sequence[row.sequence_id].append((row.offset, row.length, bytes(row.ids)))
        assert len(row.ids) == 4 * row.length
    single = {doc_id: ids for doc_id, ids in expected if doc_id != 1001}
    for doc_id, ids in single.items():
        cut = sorted(by_doc[doc_id])
        assert tuple(t for _, part, _ in cut for t in part) == ids
        assert {total for *_, total in cut} == {len(ids)}
    assert len(by_doc[1001]) == 2
    for parts in by_sequence.values():
        parts.sort()
        assert [offset for offset, *_ in parts] == np.cumsum([0] + [length for _, length, _ in parts])[:-1].tolist()
        assert sum(length for _, length, _ in parts) <= SEQUENCE
    made = {row.sequence_id: bytes(row.ids) for row in sequences(packed).collect()}
    assert made == {number: b"".join(ids for *_, ids in parts) for number, parts in by_sequence.items()}


def test_special_tokens_are_one_token_each():
    with open(VOCABULARY, encoding="utf-8") as file:
        ids = Encoder(file.read()).encode(pa.array(["a  <|endoftext|> b", "a b"]))
    assert [np.frombuffer(found, "<u4").tolist() for found in ids] == [[64, 220, 220, 50256, 275], [64, 275]]


def test_copies_of_a_long_text_are_dealt_apart(spark):
    rows = [(i, "word " * 20_000, None, None) for i in range(12)]
    draws = [row.draw for row in pieces(spark.createDataFrame(rows, SCHEMA), VOCABULARY).collect()]
    assert len(set(draws)) == len(draws)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_small_tables(spark, rows):
    assert pack(pieces(spark.createDataFrame(rows, SCHEMA), VOCABULARY)).count() == len(rows)
