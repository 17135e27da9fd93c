import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from terrace.llm.near_dedup import drop_near_duplicates, groups_of, near_duplicates, signatures
from terrace.llm.words import words_of

SCHEMA = "doc_id long, text string, text_no string, keep_id int"


def bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    return (a & b).total() / max(1, (a | b).total())


def made_up():
    """Texts of words made up for these tests: families of near copies, some with repeated words."""
    rng = random.Random(8)
    some = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    rows = []
    for family in range(40):
        base = some(rng.randrange(30, 300)) + ["again"] * rng.randrange(0, 60)
        for _ in range(rng.randrange(1, 6)):
            text = list(base)
            for _ in range(rng.randrange(0, 4)):
                text[rng.randrange(len(text))] = some(1)[0]
            rows.append((len(rows), " ".join(text), "x", None))
    odd = [None, "", "...", "?", "one two", "One, two!", "a", "word " * 60000, "word " * 59000, rows[0][1], rows[0][1]]
    return rows + [(1000 + i, text, None, None) for i, text in enumerate(odd)] + [(1000, None, None, None), (None, rows[3][1], None, None)]


def test_groups_match_brute_force(spark):
    rows = made_up()
    bags = [bag((text or "").replace(",", "").replace("!", "").replace(".", "").replace("?", "")) for _, text, *_ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if similarity(bags[i], bags[j]) >= 0.8 or (rows[i][1] or "") == (rows[j][1] or ""):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    members = defaultdict(list)
    for row, number in zip(rows, group, strict=True):
        members[number].append(row[0])
    expected = sorted(((i, min(x for x in ids if x is not None), len(ids)) for ids in members.values() for i in ids), key=repr)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in near_duplicates(docs).collect()), key=repr) == expected
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted({keep for _, keep, _ in expected})


def test_near_copies_are_found_among_many_texts_with_one_long_notice(spark):
    rng = random.Random(11)
    # Texts of words made up for this test; any two of different pairs are less than 0.7 alike.
    notice, rows = [f"n{i}" for i in range(120)], []
    for pair in range(300):
        text = notice + [f"w{rng.randrange(50_000)}" for _ in range(40)]
        rows += [(2 * pair, " ".join(text), None, None), (2 * pair + 1, " ".join([*text, "more"]), None, None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {i: (i - i % 2, 2) for i in range(600)}


def test_signatures_estimate_the_weighted_similarity():
    rng = random.Random(9)
    shared, errors = [f"s{i}" for i in range(200)], []
    for trial in range(30):
        texts = [" ".join(shared[: rng.randrange(50, 200)] + [f"again{trial}"] * rng.randrange(5, 90)) for _ in range(2)]
        times = signatures(words_of(pa.array(texts)))
        errors.append((times[0] == times[1]).mean() - similarity(*map(bag, texts)))
    assert abs(np.mean(errors)) < 0.03 and np.abs(errors).max() < 0.2


def test_long_chains_of_links_are_one_group(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 200)]
    found = groups_of(spark.createDataFrame(links, "text_no long, other long")).collect()
    assert {r.text_no: r.group for r in found} == {**dict.fromkeys(range(61), 0), 100: 100, 200: 100}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_small_tables(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert near_duplicates(docs).count() == drop_near_duplicates(docs).count() == len(rows)
