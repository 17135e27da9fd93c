import random
import re

import pytest

from terrace.llm.disclosure import KINDS, personal_spans, without_personal_data

SCHEMA = "doc_id long, text string, spans string, digest int"

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            holds = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else None,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if holds:
                found.append((match.start(), KINDS.index(kind), match.end()))
    return sorted(found)


def marked(spark, rows):
    result = personal_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    return sorted(((r.doc_id, [(s.start, s.kind, s.end) for s in r.spans]) for r in result), key=repr)


def test_identifiers_match_the_plain_patterns(spark):
    rng = random.Random(4)
    # Made-up pieces of identifiers, joined at random.
    parts = ["a@b.c", "_x@d.e", "@", ".", "1.2.3.4", "255", "0300.1.1.1", ".5", "4111 1111 1111 1111", "4111-1111", "+1 (555) 010-9999", "+", " ", "-", "é", "7", "(", "😀", "\n", "00000000000000", "x"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(12))), None, None) for i in range(3000)]
    rows += [(5000, None, "x", 1), (5001, "9" * 60_000, None, None), (5002, "a" * 60_000 + " a@b.c", None, None), (5003, "1 " * 30_000, None, None), (None, "a@b.c", None, None), (1, "a@b.c", None, None), (5004, "a@b.c" + ".d" * 20_000, None, None)]
    expected = sorted(((doc_id, plain_spans(text)) for doc_id, text, *_ in rows), key=repr)
    found = marked(spark, rows)
    assert [(doc_id, [span for span in spans if span[1] < 4]) for doc_id, spans in found] == expected


def test_disclosing_words_go_and_others_stay(spark):
    rng = random.Random(5)
    # People, addresses and words made up for this test.
    common = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    rows = []
    for i in range(2000):
        text = " ".join(rng.choices(common, k=40))
        if i % 200 == 0:
            text += f" Write to Zebulon, zeb@example.org, of the Quagga{'' if i % 400 else ' club'}."
        elif i % 333 == 0:
            text += " A quagga."
        rows.append((i, text, None, None))
    found = dict(marked(spark, rows))
    names = lambda i: [(rows[i][1][start:end], KINDS[kind]) for start, kind, end in found[i]]
    assert ("Zebulon", "removed") in names(200) and ("zeb@example.org", "email") in names(200) and ("Quagga", "general") in names(200)
    assert not any(found[i] for i in range(2000) if i % 200)
    clean = {row.doc_id: row.text for row in without_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(clean) == len(rows)
    assert clean[1] == rows[1][1]
    assert " , [email], " in clean[200] and "[word]" in clean[200]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_small_tables(spark, rows):
    assert marked(spark, rows) == [(doc_id, []) for doc_id, *_ in rows]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert without_personal_data(docs).collect() == docs.collect()
