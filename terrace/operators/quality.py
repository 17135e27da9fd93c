"""Data-quality checks that report violations and remove no rows.

All columns of one table are tested in a single aggregate over the table, so
a check suite costs one column-pruned scan whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "table_name string, column_name string, check string, failures bigint, passed boolean"


def not_null_report(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: NULL count (`failures`) and `passed` (no NULLs).

    NaN and empty strings are not NULL. An empty table passes every test.
    """
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], REPORT_SCHEMA)
    counts = df.agg(
        *(F.count_if(F.col("`" + c + "`").isNull()).alias(f"failures_{i}") for i, c in enumerate(columns))
    )
    entries = F.array(
        *(
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(f"failures_{i}").alias("failures"))
            for i, c in enumerate(columns)
        )
    )
    return counts.select(F.inline(entries)).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.lit("not_null").alias("check"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


@dataclass(frozen=True)
class CheckSuite:
    """Not-null tests on some columns of one table."""

    table_name: str
    df: DataFrame
    not_null: tuple[str, ...]

    def report(self) -> DataFrame:
        return not_null_report(self.df, self.table_name, self.not_null)


class ChecksFailed(RuntimeError):
    """Raised when a test fails; `report` holds every test's result."""

    def __init__(self, report: Sequence[Row]):
        self.report = list(report)
        failed = [f"{r.table_name}.{r.column_name} {r.check}: {r.failures} failures" for r in self.report if not r.passed]
        super().__init__("data tests failed: " + "; ".join(failed))

    def report_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([tuple(r) for r in self.report], REPORT_SCHEMA)


def run_checks(suites: Sequence[CheckSuite]) -> list[Row]:
    """Evaluate the suites (one aggregate per table) and return the report rows."""
    rows: list[Row] = []
    for suite in suites:
        rows.extend(suite.report().collect())
    return rows


def raise_on_failures(report: Sequence[Row]) -> None:
    if any(not r.passed for r in report):
        raise ChecksFailed(report)
