"""Ids by laying tokens end to end against those of a library that merges pairs, and back to the same text."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from terrace.llm.byte_pairs import BytePairs, encoding_report, read_ranks, with_decoded, with_ids
from terrace.llm.text_parts import SPLIT_PATTERN

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PARTS = ["word", " ", "  ", "\n", "\t", "it's", " '", "s", "Ärger", "12", "½", "\x1c", "\x00", "　", "\xa0", "日本", " the", ".", "<|endoftext|>", "\r\n", "\x85"]


@pytest.fixture(scope="module")
def merging():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


def made_up_texts():
    rng = random.Random(7)
    mixed = ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(3000)]
    letters = ["".join(rng.choices(alphabet, k=rng.randrange(1, 80))) for alphabet in ("ab", "aehinrst", "0123456789", "日本é") for _ in range(500)]
    return mixed + letters + ["ab" * 50_000, " " * 5000, ""]


def test_ids_are_those_of_merging(merging):
    texts = made_up_texts()
    found = BytePairs(read_ranks(RANKS)).encode_all(pa.array(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [merging.encode_ordinary(text) for text in texts]


def test_small_vocabulary_takes_tokens_back():
    """With these made-up ranks the longest first token fits no neighbour, so it is given up again."""
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"bc": 256, b"ab": 257, b"bcd": 258}
    pairs = BytePairs(ranks)
    for text in ("abcd", "abc", "ab", "aabcdab", "abab", "bcabcd"):
        assert pairs.word_ids(text.encode()) == pairs.merged(text.encode())
    assert pairs.word_ids(b"abcd") == [ord("a"), 258]


def test_report_and_round_trip(spark, merging):
    texts = [*made_up_texts()[:200], None, "", "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in encoding_report(docs, RANKS).collect():
        text = texts[row.doc_id] or ""
        ids = merging.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([("x", "a text", 5), (None, None, None)], "decoded string, text string, `0` int")
    encoded = with_ids(docs, RANKS)
    assert encoded.columns == ["decoded", "text", "0", "ids"]
    assert {(row["decoded"], bytes(row["back"])) for row in with_decoded(encoded, RANKS, decoded="back").collect()} == {("x", b"a text"), (None, b"")}
    with pytest.raises(ValueError, match="already has the columns"):
        with_decoded(encoded, RANKS)
    assert encoding_report(docs.select("text", docs["0"].alias("doc_id")).where("false"), RANKS).count() == 0
