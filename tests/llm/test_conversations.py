"""Conversation repair against a search through all edits. All chat turns here are made up."""

import itertools
import random
from collections import defaultdict

import pytest

from terrace.llm import conversations
from terrace.llm.conversations import repair_report, repaired_turns, repairs
from terrace.llm.turn_alignment import align, best_path
from tests.llm.plain_repair import cheapest_edits, repaired

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place int"


def as_turns(letters):
    return [("user", "b") if letter == "-" else (letter.lower(), "t" if letter.isupper() else "-") for letter in letters]


def test_all_short_conversations():
    for length in range(5):
        for letters in map("".join, itertools.product("suax-SUA", repeat=length)):
            expected = cheapest_edits(as_turns(letters))
            assert best_path([align(letters)] if letters else []) == expected
            if length > 1:
                assert best_path([align(letters[:1]), align(letters[1:])]) == expected


def made_up_turns(seed=3):
    rng = random.Random(seed)
    rows = []
    for conv_id in [None, *range(60), 1000]:
        for turn in range(400 if conv_id == 1000 else rng.randrange(1, 12)):
            for _ in range(1 + (rng.random() < 0.1)):
                role = "user" if turn % 2 == 0 else "assistant"
                role = rng.choice([role] * 8 + ["system", None, "", "User"])
                text = rng.choice([f"Made up {turn}."] * 6 + ["Hello!", "breaks off", " \t\n", None, "", "Is it?\n"])
                rows.append((conv_id, rng.choice([turn] * 15 + [None, turn + 3, 5000]), role, text, "x", 7))
    return rows


@pytest.mark.parametrize("run", [4, 128])
def test_report_matches_plain_search(spark, monkeypatch, run):
    monkeypatch.setattr(conversations, "RUN", run)
    monkeypatch.setattr(conversations, "STRETCH", 100)
    rows = made_up_turns()
    by_conversation = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        by_conversation[conv_id].append((turn, role, text))
    found = {row.conv_id: tuple(row)[1:] for row in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {conv_id: repaired(turns) for conv_id, turns in by_conversation.items()}


def test_repaired_turns_alternate(spark):
    rows = spark.createDataFrame([(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 4, "assistant", "Yes?"), (1, 5, "user", "So.")], "conv_id int, turn int, role string, text string")
    turns = repaired_turns(rows, repairs(rows)).orderBy("place").collect()
    assert [(row.role, row.text) for row in turns] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Yes?"), ("user", "So."), ("assistant", "")]
    assert repair_report(rows.where("false")).count() == 0
