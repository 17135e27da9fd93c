"""Shared fixtures: one local Spark session, the landed test tables, and DuckDB comparisons."""

from __future__ import annotations

import math
import os
import uuid
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("terrace-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", str(warehouse))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture
def scratch(spark) -> str:
    """A fresh folder under the session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") + "/tests-" + uuid.uuid4().hex[:10]


def namespace(prefix: str = "t") -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def duckdb_rows(sql: str, folder: str, tables=("yellow_trips", "trip_feed_text", "lineitem", "green_trips", "trip_deliveries")):
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        elif isinstance(v, (list, tuple)):
            key.append((2, repr(v)))
        else:
            key.append((3, repr(v)))
    return key


def _same_value(a, b, rel_tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9)
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return list(a) == list(b)
    return a == b


def assert_same_bag(actual_rows, expected_rows, rel_tol=1e-9):
    """Rows equal as bags; floats within a relative tolerance, NaN equal to NaN."""
    actual = sorted((tuple(r) for r in actual_rows), key=_sort_key)
    expected = sorted((tuple(r) for r in expected_rows), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        assert all(_same_value(x, y, rel_tol) for x, y in zip(a, e)), f"{a} != {e}"


__all__ = ["assert_same_bag", "data_dir", "date", "duckdb_rows", "namespace"]
