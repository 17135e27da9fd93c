"""Landed Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.columns import add_provenance


def scan_parquet(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read one or more landed Parquet files or folders with the file's own schema.

    The read is lazy: column pruning and filters of later steps reach the scan.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.parquet(*paths)


def source_file_column() -> Column:
    """Full path of the file each row was read from.

    Taken from the scan's hidden metadata, so it is right per row whether the
    reader was given one file, many files or a folder. Spark percent-encodes
    that path; it is decoded here, with a literal `+` kept.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def with_file_provenance(df: DataFrame, source_system: str) -> DataFrame:
    """Append `_source_file` (the row's own file) and `_source_system` (a constant)."""
    return add_provenance(df, source_file_column(), source_system)
