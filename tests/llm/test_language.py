import random
import zlib

import pytest

from terrace.llm.language import in_a_language, train, with_language

SCHEMA = "doc_id long, text string, lang string, score string"
# Syllables of languages made up for these tests.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schw", "ein", "öt", "zug"], "cc": ["ção", "lh", "ei", "ra"]}


def documents(count=600):
    rng = random.Random(3)
    rows = []
    for i in range(count):
        lang = rng.choice(list(SYLLABLES))
        word = lambda: "".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4)))
        rows.append((i, " ".join(word() for _ in range(rng.randrange(3, 80))), lang, None))
    return rows


ODD = [(9001, None, "aa", None), (9002, "", "aa", "x"), (9003, "12 34 ² !?", None, None), (9004, "ka" * 100_000, None, None), (None, "mi to ka ru", "aa", None), (9001, "katomi", None, None)]


def test_held_out_documents_are_recognised(spark):
    rows = documents()
    docs = spark.createDataFrame([*rows, *ODD], SCHEMA)
    found = with_language(docs, train(docs)).collect()
    assert len(found) == len(rows) + len(ODD)
    assert all(0 <= row.score_ <= 1 for row in found)
    by_text = {row.text: row.lang_pred for row in found}
    tested = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5 == 0]
    assert len(tested) > 80
    assert sum(by_text[text] == lang for _, text, lang, _ in tested) / len(tested) > 0.97
    assert [by_text[text] for text in (None, "", "12 34 ² !?")] == ["und"] * 3
    assert by_text["ka" * 100_000] == "aa"


def test_labels_of_held_out_documents_are_not_learned(spark):
    rows = [(i, text, "wrong" if zlib.crc32(str(i).encode()) % 5 == 0 else lang, x) for i, text, lang, x in documents(200)]
    assert train(spark.createDataFrame(rows, SCHEMA)).languages == sorted(SYLLABLES)


@pytest.mark.parametrize("rows", [[], [(1, "text without a label", None, None)]])
def test_nothing_to_learn_from(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [row.lang_pred for row in with_language(docs, train(docs)).collect()] == ["und"] * len(rows)


def test_texts_with_letters_stay_when_there_is_nothing_to_learn_from(spark):
    rows = [(i, text, None, None) for i, text in enumerate(["a text without a label", "ж", "12 34 ² !?", "", None])]
    assert {row.doc_id for row in in_a_language(spark.createDataFrame(rows, SCHEMA)).collect()} == {0, 1}


def test_texts_in_no_learned_language_go_and_labelled_ones_stay(spark):
    rows = [row for row in documents() if len(row[1]) > 100]
    # Made up: as much of each language, so that the text is in none of them.
    mixed = " ".join(syllable for group in zip(*SYLLABLES.values(), strict=True) for syllable in group)
    strange = [(9001, " ".join([mixed] * 5), None, None), (9002, "12 34", None, None)]
    kept = {row.doc_id for row in in_a_language(spark.createDataFrame([*rows, *strange], SCHEMA)).collect()}
    assert kept == {row[0] for row in rows}
