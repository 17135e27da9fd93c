"""Table replacement: rows and schema replaced, readers always see a whole version, failures keep the old one."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from terrace.sources.tables import (
    TableName,
    append_table,
    create_view,
    publish_query,
    published_query,
    replace_table,
    scan_table,
    versions,
)
from tests.conftest import namespace


def name(table="t"):
    return TableName(namespace("tables"), table)


def test_replace_changes_rows_and_schema(spark):
    target = name()
    assert replace_table(spark.createDataFrame([(1,), (2,)], "id bigint"), target) == 2
    assert replace_table(spark.createDataFrame([("a",)], "k string"), target) == 1
    out = scan_table(spark, target)
    assert out.columns == ["k"]
    assert [r.k for r in out.collect()] == ["a"]


def test_failed_write_keeps_previous_table(spark):
    target = name()
    replace_table(spark.createDataFrame([(1,), (2,), (3,)], "id bigint"), target)
    failing = spark.range(100).select(F.when(F.col("id") == 57, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException):
        replace_table(failing, target)
    assert sorted(r.id for r in scan_table(spark, target).collect()) == [1, 2, 3]
    assert len(versions(spark, target)) == 1


def test_refused_inspection_keeps_previous_table(spark):
    target = name()
    replace_table(spark.createDataFrame([(1,)], "id bigint"), target)

    def refuse(stage):
        assert scan_table(spark, stage).count() == 2
        raise RuntimeError("refused")

    with pytest.raises(RuntimeError):
        replace_table(spark.createDataFrame([(5,), (6,)], "id bigint"), target, inspect=refuse)
    assert [r.id for r in scan_table(spark, target).collect()] == [1]


def test_readers_always_get_a_whole_version(spark, monkeypatch):
    """Reads at every catalog command and Spark job of a replacement see the old rows or the new ones."""
    target = name()
    replace_table(spark.range(3), target)
    early = scan_table(spark, target)
    seen, sql = [], type(spark).sql

    def reading(session, text, *args, **kwargs):
        seen.append(session.table(target.qualified).count())
        done = sql(session, text, *args, **kwargs)
        seen.append(session.table(target.qualified).count())
        return done

    monkeypatch.setattr(type(spark), "sql", reading)
    replace_table(spark.range(7), target, inspect=lambda version: seen.append(scan_table(spark, target).count()))
    monkeypatch.undo()
    assert set(seen) == {3, 7} and seen == sorted(seen)
    assert early.count() == 3


def test_publishing_an_earlier_query_brings_back_rows_and_columns(spark):
    target = name()
    replace_table(spark.createDataFrame([(1, "a")], "id int, k string"), target)
    first = published_query(spark, target)
    replace_table(spark.range(4), target)
    second = published_query(spark, target)
    for query, columns, rows in ((first, ["id", "k"], 1), (second, ["id"], 4), (first, ["id", "k"], 1), (first, ["id", "k"], 1)):
        publish_query(spark, target, query)
        assert scan_table(spark, target).columns == columns
        assert scan_table(spark, target).count() == rows


def test_plain_tables_are_replaced_too(spark):
    """Tables made by streams or other tools, also partitioned ones, stay readable as a version."""
    for partition in ([], ["day"]):
        target = name()
        spark.sql(f"CREATE SCHEMA {target.qualified_schema}")
        plain = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, day string")
        plain.write.partitionBy(*partition).saveAsTable(target.qualified)
        with pytest.raises(PySparkException):
            create_view(spark, target, "SELECT missing FROM {t}", {"t": target})
        assert scan_table(spark, target).count() == 2
        replace_table(spark.range(5), target)
        assert scan_table(spark, target).count() == 5
        assert sorted(scan_table(spark, version).count() for version in versions(spark, target)) == [2, 5]


def test_append_adds_rows(spark):
    target = name()
    assert append_table(spark.createDataFrame([(1,)], "id bigint"), target) == 1
    assert append_table(spark.createDataFrame([(2,), (3,)], "id bigint"), target) == 2
    assert scan_table(spark, target).count() == 3
    before = scan_table(spark, target)
    append_table(spark.createDataFrame([(4, 9)], "other int, id int").drop("other"), target)
    assert sorted(r.id for r in scan_table(spark, target).collect()) == [1, 2, 3, 9]
    assert before.count() == 3


def test_append_to_a_plain_table(spark):
    target = name()
    spark.sql(f"CREATE SCHEMA {target.qualified_schema}")
    spark.range(2).write.saveAsTable(target.qualified)
    assert append_table(spark.range(3), target) == 3
    assert scan_table(spark, target).count() == 5


def test_view_and_table_replace_each_other(spark):
    source = name("source")
    target = TableName(source.schema, "report")
    replace_table(spark.createDataFrame([(1,), (2,)], "id bigint"), source)
    replace_table(spark.createDataFrame([(9,)], "id bigint"), target)
    create_view(spark, target, "SELECT count(*) AS n FROM {src}", {"src": source})
    assert scan_table(spark, target).first().n == 2
    replace_table(spark.createDataFrame([(3,), (4,), (5,)], "id bigint"), source)
    assert scan_table(spark, target).first().n == 3
    replace_table(spark.createDataFrame([(7,)], "id bigint"), target)
    assert [r.id for r in scan_table(spark, target).collect()] == [7]


def test_names_that_need_quoting(spark):
    target = TableName(namespace("tables"), "order")
    replace_table(spark.createDataFrame([(1,)], "id bigint"), target)
    assert scan_table(spark, target).count() == 1


def test_partitioned_replace(spark):
    target = name()
    rows = [(1, "2024-01-01"), (2, "2024-01-01"), (3, "2024-01-02")]
    assert replace_table(spark.createDataFrame(rows, "id bigint, day string"), target, partition_by=["day"]) == 3
    out = scan_table(spark, target)
    assert sorted((r.id, r.day) for r in out.collect()) == sorted(rows)
    assert out.where("day = '2024-01-02'").count() == 1


def test_partitioned_replace_twice_keeps_column_order(spark):
    target = name()
    replace_table(spark.createDataFrame([("a", 1), ("b", 2)], "day string, id bigint"), target, partition_by=["day"])
    replace_table(spark.createDataFrame([("b", 3), ("c", 4)], "day string, id bigint"), target, partition_by=["day"])
    assert scan_table(spark, target).columns == ["day", "id"]
    assert sorted(map(tuple, scan_table(spark, target).collect())) == [("b", 3), ("c", 4)]


def test_materialize_sql_over_frames_and_tables(spark):
    from terrace.sources.tables import materialize_sql

    source = name("trips")
    replace_table(spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 5.0)], "k string, x double"), source)
    frame = spark.createDataFrame([("a",)], "k string")
    report = TableName(source.schema, "report")
    sql = "SELECT t.k, sum(t.x) AS total FROM {trips} t JOIN {wanted} w ON t.k = w.k GROUP BY t.k"
    assert materialize_sql(spark, sql, {"trips": source.qualified, "wanted": frame}, report) == 1
    assert [tuple(r) for r in scan_table(spark, report).collect()] == [("a", 3.0)]


def test_table_names_parse_and_quote():
    assert TableName.parse("raw.trips") == TableName("raw", "trips")
    assert TableName.parse("cat.raw.trips") == TableName("raw", "trips", "cat")
    assert TableName.parse("`raw`.`order`") == TableName("raw", "order")
    assert TableName("raw", "order").qualified == "`raw`.`order`"
    assert TableName("raw", "t", "cat").qualified_schema == "`cat`.`raw`"
    with pytest.raises(ValueError):
        TableName.parse("trips")
