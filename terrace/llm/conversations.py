"""Finds and repairs conversations whose turns don't alternate, or are missing, blank, repeated or broken off.

Turns follow each other by number; those without one come first, and those with
the same number follow by role and text. A NULL role or text counts as one space.
Rows with a NULL id are one conversation.

Faults and order are found without moving whole texts: texts take part with their
first characters and a digest. A conversation is cut into stretches by turn number
and those into runs of bounded length, which are aligned each on its own. From then
on a conversation needs a few bytes for each turn. Its texts pass through a task
one after another, so a very long conversation takes time there but no memory.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace.llm.frames import BLANKS, map_arrow, stored
from terrace.llm.turn_alignment import align, best_path

#: Turn numbers in a stretch, and turns in a run.
STRETCH, RUN = 1024, 128
#: Characters by which texts are ordered before their digests are.
_FIRST = 32
_BLANK_CLASS = r"[^\x20\x09-\x0D]"
#: What decides the order of a conversation's turns.
_ORDER = ("turn", "role", "first", "digest")


def _turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) with what decides the order."""
    spoken = rows.select("conv_id", "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    return spoken.withColumns({"first": F.left("text", F.lit(_FIRST)), "digest": F.md5(F.col("text").cast("binary"))})


def _in_order(df: DataFrame) -> list[Column]:
    return [F.col(name).asc_nulls_first() for name in _ORDER]


def _runs(rows: DataFrame) -> DataFrame:
    """Runs of turns as strings with one letter a turn: `roles`, `faults` (b, d, t or -) and `turns` as `align` takes them."""
    turns = _turns(rows)
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    marked = turns.select("conv_id", *_ORDER, (~F.col("text").rlike(_BLANK_CLASS)).alias("blank"), (~last.isin(".", "!", "?")).alias("broken_off"))
    same = Window.partitionBy("conv_id", "role", "first", "digest").orderBy(F.col("turn").asc_nulls_first())
    marked = marked.withColumn("repeated", F.row_number().over(same) > 1)
    marked = marked.withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    order = Window.partitionBy("conv_id", "stretch").orderBy(*_in_order(marked), "repeated")
    role = F.left("role", F.lit(1))
    role = F.when(role.isin("s", "u", "a"), role).otherwise("x")
    fault = F.when(F.col("blank"), "b").when(F.col("repeated"), "d").when(F.col("broken_off"), "t").otherwise("-")
    placed = marked.select(
        "conv_id",
        "stretch",
        "turn",
        F.row_number().over(order).alias("place"),
        (~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
        role.alias("role"),
        fault.alias("fault"),
    )
    letter = F.when(F.col("fault").isin("b", "d"), "-").when(F.col("fault") == "t", F.upper("role")).otherwise(F.col("role"))
    runs = placed.groupBy("conv_id", "stretch", F.floor((F.col("place") - 1) / RUN).alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "fault", letter.alias("letter")))).alias("held"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        F.count_if(F.col("new_turn") & F.col("turn").isNotNull()).alias("numbers"),
    )
    joined = lambda name: F.array_join(F.transform("held", lambda turn: turn[name]), "")
    return runs.select("conv_id", "stretch", "run", "first_turn", "last_turn", "numbers", joined("role").alias("roles"), joined("fault").alias("faults"), joined("letter").alias("turns"))


@F.pandas_udf(T.StringType())
def _alignments(turns: pd.Series) -> pd.Series:
    return turns.map(lambda run: json.dumps([[*places, *found] for places, found in align(run).items()]))


@F.pandas_udf(T.StructType([T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())]))
def _repair(alignments: pd.Series) -> pd.DataFrame:
    def path(runs: list[str]) -> tuple[int, str]:
        return best_path([{(begin, end): (cost, edits) for begin, end, cost, edits in json.loads(run)} for run in runs])

    return pd.DataFrame([path(runs) for runs in alignments], columns=["cost", "audit"])


def repairs(rows: DataFrame) -> DataFrame:
    """Per conversation its faults and cheapest repair: (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit).

    `rows` has the columns conv_id, turn, role and text; others are ignored.
    `gaps` counts the numbers missing between the first and last turn, and
    `illegal` the neighbours whose roles may not follow each other. `audit` has a
    letter for each edit, as `turn_alignment` describes them.
    """
    runs = _runs(rows).withColumn("alignments", _alignments("turns"))
    whole = runs.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("stretch", "run", "roles", "faults", "alignments"))).alias("runs"),
        (F.max("last_turn") - F.min("first_turn") + 1 - F.sum("numbers")).alias("gaps"),
    )
    joined = lambda name: F.array_join(F.transform("runs", lambda run: run[name]), "")
    found = whole.select("conv_id", "gaps", joined("roles").alias("roles"), joined("faults").alias("faults"), _repair(F.col("runs.alignments")).alias("repair"))
    count = lambda fault: F.regexp_count("faults", F.lit(fault)).cast("long")
    return found.select(
        "conv_id",
        F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        count("b").alias("blank"),
        count("d").alias("duplicate"),
        count("t").alias("truncated"),
        F.regexp_count("roles", F.lit("(?=..)(?!su|ua|au)")).cast("long").alias("illegal"),
        "repair.cost",
        "repair.audit",
    )


def repaired_turns(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits of its audit: (conv_id, place, role, text).

    A conversation's turns lie in one partition, one after another. Inserted
    turns have an empty text.
    """
    kind = rows.schema["conv_id"].dataType
    schema = T.StructType([T.StructField("conv_id", kind), T.StructField("place", T.LongType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    audits = found.select("conv_id", "audit")
    together = audits.unionByName(_turns(rows), allowMissingColumns=True).repartition("conv_id")
    in_order = together.sortWithinPartitions("conv_id", F.col("audit").isNull(), *_in_order(together)).select("conv_id", "audit", "role", "text")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, conversation, place, before = iter(""), None, 0, ""
        made: list[tuple] = []

        def add(role: str, text: str) -> None:
            nonlocal place, before
            made.append((conversation, place, role, text))
            place, before = place + 1, role[:1]

        def next_edit() -> str:
            """The edit of the next turn, after adding the turns to be inserted before it."""
            for edit in edits:
                if edit != "I":
                    return edit
                add("assistant" if before == "u" else "user", "")
            return ""

        for batch in batches:
            for conv_id, audit, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if audit is not None:
                    next_edit()
                    edits, conversation, place, before = iter(audit), conv_id, 0, ""
                    continue
                edit = next_edit()
                if edit == "K":
                    add(role, text)
                elif edit == "R":
                    add("assistant" if before == "u" else "user", text)
            yield _batch(made, schema)
            made.clear()
        next_edit()
        yield _batch(made, schema)

    return map_arrow(in_order, edited, schema)


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(arrow)], schema=arrow)


def text_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation the SHA-256 of its turns, written `role:text` on lines of their own: (conv_id, sha256).

    Takes turns as `repaired_turns` gives them; a conversation without turns has no row.
    """
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("sha256", T.StringType())])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place == 0:
                    if digest is not None:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield _batch(done, schema)
        if digest is not None:
            yield _batch([(conversation, digest.hexdigest())], schema)

    return map_arrow(repaired.select("conv_id", "place", "role", "text"), digested, schema)


def repair_report(rows: DataFrame) -> DataFrame:
    """`repairs`, with the digest of every repaired conversation as `repaired_sha256`."""
    found = stored(repairs(rows))
    digests = text_digests(repaired_turns(rows, found)).select(F.col("conv_id").alias("digested"), "sha256")
    joined = found.join(digests, F.col("conv_id").eqNullSafe(F.col("digested")), "left")
    return joined.select(*found.columns, F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
