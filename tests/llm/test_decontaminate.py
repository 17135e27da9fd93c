import random
import re

import pyarrow as pa
import pytest

from terrace.llm.decontaminate import contamination_report, drop_contaminated
from terrace.llm.words import WORD, words_of

SCHEMA = "doc_id long, text string, digest int, items string"


def words(text):
    return re.findall(WORD, "".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items):
    out = []
    for doc_id, text, *_ in docs:
        held, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            n = min(10, len(item))
            for window in ({tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else ()):
                for start in range(len(held) - n + 1):
                    if tuple(held[start : start + n]) == window:
                        hit |= set(range(start, start + n))
                        found.add(str(item_id) if item_id is not None else "")
        out.append((doc_id, len(held), len(hit), sorted(found)))
    return sorted(out, key=repr)


def made_up(seed=1):
    """Texts of a small vocabulary made up for these tests, some with passages of the items."""
    rng = random.Random(seed)
    vocabulary = ["Über", "a", "b", "cat", "Dog", "42", "naïve", "x-ray", "it's", "Z"]
    some = lambda n: [rng.choice(vocabulary) + str(rng.randrange(30)) for _ in range(n)]
    items = [(i, " ".join(some(n))) for i, n in enumerate([25, 12, 10, 9, 5, 1, 40])] + [(7, None), (8, "..."), (None, " ".join(some(15))), (0, " ".join(some(11)))]
    docs = []
    for i in range(120):
        text = some(rng.randrange(60))
        if i % 2:
            source = (rng.choice(items)[1] or "").split()
            start = rng.randrange(len(source) + 1)
            text[5:5] = source[start : start + rng.randrange(4, 30)]
        docs.append((i, rng.choice([" ", "\n", " -- "]).join(text).upper() if i % 5 == 0 else ", ".join(text), i, None))
    return docs + [(200, None, None, None), (201, "", 1, "x"), (5, docs[5][1], None, None), (None, items[0][1], None, None), (202, "word " * 60000 + items[6][1], 1, None)], items


def test_matches_brute_force(spark):
    docs, items = made_up()
    corpus, benchmark = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    expected = brute_force(docs, items)
    found = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination_report(corpus, benchmark).collect()]
    assert sorted(found, key=repr) == expected
    clean = drop_contaminated(corpus, benchmark)
    assert clean.schema == corpus.schema
    assert sorted((r.doc_id for r in clean.collect()), key=repr) == sorted((d for d, _, hit, _ in expected if not hit), key=repr)


@pytest.mark.parametrize("docs, items", [([], [(1, "a b c")]), ([(1, "a b c", None, None)], []), ([], [])])
def test_empty_tables(spark, docs, items):
    corpus, benchmark = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    assert contamination_report(corpus, benchmark).count() == drop_contaminated(corpus, benchmark).count() == len(docs)


def test_equal_words_have_equal_hashes():
    texts = ["One, two!\nthree", "ONE two-three", None, "", "Ärger ärger  ", "z"]
    hashed = words_of(pa.array(["skipped", *texts]).slice(1))
    own = [hashed.hashes[a:b].tolist() for a, b in zip(hashed.bounds, hashed.bounds[1:])]
    assert own[0] == own[1] and len(set(own[0])) == 3
    assert [len(o) for o in own] == [len(words(t)) for t in texts]
    assert own[4][0] != own[4][1]
