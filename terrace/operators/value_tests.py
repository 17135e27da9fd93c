"""Data tests on values: unique keys, accepted values, and links to another table.

Each test is a DataFrame of the rows that fail it, unchanged. A NULL never fails,
also as part of a key. `run_value_tests` stores the failing rows and reports their
number.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.sources.tables import TableName, quote_identifier, replace_table

REPORT_SCHEMA = "table_name string, column_name string, check string, failures bigint, passed boolean"


@dataclass(frozen=True)
class ValueTest:
    """A test of a table's columns, and the rows that fail it."""

    table: str
    columns: tuple[str, ...]
    check: str
    failing: DataFrame

    @property
    def name(self) -> str:
        return "_".join([self.table, *self.columns, self.check]).lower()


def _all_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.dropna(subset=[quote_identifier(c) for c in columns])


def unique(table: str, df: DataFrame, *columns: str) -> ValueTest:
    """Every row whose key occurs more than once fails. Only the repeated keys are joined with the rows."""
    keys = [quote_identifier(c) for c in columns]
    repeated = _all_present(df, columns).groupBy(*keys).count().where("count > 1").select(*keys)
    return ValueTest(table, columns, "unique", df.join(repeated, list(columns), "left_semi").select(*map(quote_identifier, df.columns)))


def accepted_values(table: str, df: DataFrame, column: str, values: Iterable[object]) -> ValueTest:
    """Rows with any other value fail; case and spaces matter."""
    return ValueTest(table, (column,), "accepted_values", df.where(~F.col(quote_identifier(column)).isin(list(values))))


def relationships(table: str, df: DataFrame, column: str, to: DataFrame, to_column: str) -> ValueTest:
    """Rows whose value does not occur in the other table's column fail."""
    held = to.select(F.col(quote_identifier(to_column)).alias("held_value"))
    linked = F.col(quote_identifier(column)) == F.col("held_value")
    return ValueTest(table, (column,), "relationships", _all_present(df, [column]).join(held, linked, "left_anti"))


def run_value_tests(spark: SparkSession, tests: Sequence[ValueTest], schema: str) -> DataFrame:
    """Store each test's failing rows as a table of its name in `schema`; one report row per test.

    A later run replaces the rows. The tested tables are only read.
    """
    report = []
    for test in tests:
        failures = replace_table(test.failing, TableName(schema, test.name))
        report.append((test.table, ", ".join(test.columns), test.check, failures, failures == 0))
    return spark.createDataFrame(report, REPORT_SCHEMA)
