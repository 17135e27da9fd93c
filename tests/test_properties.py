"""Property tests: operators against plain-Python statements of the same rules."""

import re
from datetime import date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrace.functions.text import convert_text
from terrace.operators.rules import require_non_negative, require_not_null
from terrace.operators.summarize import Measure, summarize

INT_SHAPE = re.compile(r"[+-]?[0-9]+")
DOUBLE_SHAPE = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
TS_SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}")
YEAR_ZERO = "0000"


def expected_int(text):
    if text is None:
        return None
    body = text.strip(" \t")
    if not INT_SHAPE.fullmatch(body):
        return None
    value = int(body)
    return value if -(2**31) <= value < 2**31 else None


def expected_double(text):
    if text is None:
        return None
    body = text.strip(" \t")
    return float(body) if DOUBLE_SHAPE.fullmatch(body) else None


def expected_timestamp(text):
    if text is None:
        return None
    body = text.strip(" \t")
    if not TS_SHAPE.fullmatch(body) or body.startswith(YEAR_ZERO):
        return None
    try:
        return datetime.strptime(body.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


# Made-up delivered values: digits, signs, separators, padding and look-alike characters.
pieces = st.sampled_from(["0", "1", "7", "12", "2024", "-", "+", ".", ",", " ", "\t", "T", ":", "x", "１", "\n", "01", "31"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=8).map("".join))
stamps = st.one_of(
    texts,
    st.builds(
        lambda y, mo, d, h, mi, s, sep, pad: f"{pad}{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{pad}",
        st.integers(0, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 60), st.integers(0, 60), st.sampled_from([" ", "T", "/"]), st.sampled_from(["", " ", "\t"]),
    ),
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=30))
def test_int_and_double_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        convert_text(F.col("s"), "int").value.alias("i"), convert_text(F.col("s"), "double").value.alias("d")
    ).collect()
    assert [r.i for r in rows] == [expected_int(v) for v in values]
    assert [r.d for r in rows] == [expected_double(v) for v in values]


@SETTINGS
@given(st.lists(stamps, min_size=1, max_size=30))
def test_timestamp_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(convert_text(F.col("s"), "timestamp_ntz").value.alias("t")).collect()
    assert [r.t for r in rows] == [expected_timestamp(v) for v in values]


amounts = st.one_of(st.none(), st.sampled_from([0.0, -0.01, 1.5, float("nan"), -3.0, 12.25]))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([date(2024, 1, 1), date(2024, 1, 2), None]), st.sampled_from(["a", "b"]), amounts, amounts), max_size=25))
def test_rules_and_summary_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "day date, label string, total double, distance double")
    kept = require_non_negative(require_not_null(df, ["day"]), ["total", "distance"])

    def passes(v):
        return v is not None and (v != v or v >= 0)

    expected_rows = [r for r in rows if r[0] is not None and passes(r[2]) and passes(r[3])]
    assert kept.count() == len(expected_rows)
    report = summarize(kept, ["day", "label"], [Measure("n", "count"), Measure("revenue", "sum", "total")]).collect()
    groups = {}
    for day, label, total, _ in expected_rows:
        groups.setdefault((day, label), []).append(total)
    assert {(r.day, r.label): r.n for r in report} == {k: len(v) for k, v in groups.items()}
    for r in report:
        want = sum(groups[(r.day, r.label)])
        assert (r.revenue != r.revenue and want != want) or abs(r.revenue - want) < 1e-9
