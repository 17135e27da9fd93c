"""Catalog tables: names, reads, and replacement that readers never notice half done.

A published name is a view over one version of its table, and every version is
a table of its own that is never changed once written. Replacing a table writes
a new version, lets the caller inspect it, and then points the view at it: one
catalog change, no data file moves, and every reader gets the old or the new
version whole. Earlier versions stay readable: publishing what `published_query`
returned earlier brings that version back.

Versions are ordinary tables named `<table>__v<time>_<random>`. The library
never drops one that an earlier run left; `DROP TABLE` does, once nobody needs it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

VERSION_MARK = "__v"


def quote_identifier(part: str) -> str:
    """Back-quote one identifier part, escaping back-quotes inside it."""
    return "`" + part.replace("`", "``") + "`"


def _unquote(part: str) -> str:
    if len(part) >= 2 and part.startswith("`") and part.endswith("`"):
        return part[1:-1].replace("``", "`")
    return part


@dataclass(frozen=True)
class TableName:
    """A table in `schema.table` form, or `catalog.schema.table` when a catalog is set."""

    schema: str
    table: str
    catalog: str | None = None

    @classmethod
    def parse(cls, text: str) -> TableName:
        """Read `schema.table` or `catalog.schema.table`; parts may be back-quoted."""
        parts = [_unquote(p) for p in text.split(".")]
        if len(parts) == 2:
            return cls(parts[0], parts[1])
        if len(parts) == 3:
            return cls(parts[1], parts[2], parts[0])
        raise ValueError(f"expected schema.table or catalog.schema.table, got {text!r}")

    @property
    def qualified(self) -> str:
        parts = [self.schema, self.table] if not self.catalog else [self.catalog, self.schema, self.table]
        return ".".join(quote_identifier(p) for p in parts)

    @property
    def qualified_schema(self) -> str:
        parts = [self.schema] if not self.catalog else [self.catalog, self.schema]
        return ".".join(quote_identifier(p) for p in parts)

    def sibling(self, suffix: str) -> TableName:
        return TableName(self.schema, self.table + suffix, self.catalog)

    def __str__(self) -> str:
        return self.qualified


def as_table_name(name: TableName | str) -> TableName:
    return name if isinstance(name, TableName) else TableName.parse(name)


def ensure_schema(spark: SparkSession, name: TableName) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.qualified_schema}")


def table_exists(spark: SparkSession, name: TableName | str) -> bool:
    return spark.catalog.tableExists(as_table_name(name).qualified)


def _is_view(spark: SparkSession, name: TableName) -> bool:
    return spark.catalog.getTable(name.qualified).tableType.upper() == "VIEW"


def scan_table(spark: SparkSession, name: TableName | str) -> DataFrame:
    """Read a layer table or declared source by name (lazy; pruning reaches the files).

    The version is settled by this call: a later replacement does not change what the DataFrame reads.
    """
    return spark.table(as_table_name(name).qualified)


def drop_table(spark: SparkSession, name: TableName) -> None:
    """Drop a table that the calling run has made itself."""
    spark.sql(f"DROP TABLE IF EXISTS {name.qualified}")


# --- versions ----------------------------------------------------------------------------


def _new_version(name: TableName) -> TableName:
    """A free name for a version; names sort in the order in which versions were begun."""
    now = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return name.sibling(f"{VERSION_MARK}{now}_{uuid.uuid4().hex[:8]}")


def select_columns(columns: Sequence[str], source: TableName) -> str:
    return f"SELECT {', '.join(map(quote_identifier, columns))} FROM {source.qualified}"


def published_query(spark: SparkSession, name: TableName | str) -> str | None:
    """What a published name shows at present, as the query of its view; None if there is no such view.

    The query names the version, so publishing it again later brings that version back.
    """
    name = as_table_name(name)
    if not table_exists(spark, name) or not _is_view(spark, name):
        return None
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name.qualified}")
    return described.where("col_name = 'View Text'").first()["data_type"]


def publish_query(spark: SparkSession, name: TableName | str, query: str) -> None:
    """Let the name show `query` from now on, by one catalog change.

    A plain table of that name, as a stream or another tool leaves it, first
    becomes a version. Only this first time is the name missing for a moment.
    """
    name = as_table_name(name)
    if table_exists(spark, name):
        if _is_view(spark, name):
            spark.sql(f"ALTER VIEW {name.qualified} AS {query}")
            return
        spark.sql(query).schema  # raises for an invalid query while the table still has its name
        _set_aside(spark, name)
    spark.sql(f"CREATE VIEW {name.qualified} AS {query}")


def _set_aside(spark: SparkSession, name: TableName) -> TableName:
    """Make a plain table a version, and return it. The partitions of a renamed table still name its old folder, so they are synced."""
    version = _new_version(name)
    spark.sql(f"ALTER TABLE {name.qualified} RENAME TO {version.qualified}")
    described = spark.sql(f"DESCRIBE TABLE {version.qualified}")
    if not described.where("col_name = '# Partition Information'").isEmpty():
        spark.sql(f"MSCK REPAIR TABLE {version.qualified} SYNC PARTITIONS")
    return version


def versions(spark: SparkSession, name: TableName | str) -> list[TableName]:
    """All versions of a table that still exist, also parts that were appended, oldest first."""
    name = as_table_name(name)
    listed = spark.sql(f"SHOW TABLES IN {name.qualified_schema} LIKE '{name.table}{VERSION_MARK}*'").collect()
    pattern = re.compile(re.escape(name.table.lower() + VERSION_MARK) + r"\d{20}_[0-9a-f]{8}")
    found = sorted(row.tableName for row in listed if pattern.fullmatch(row.tableName.lower()))
    return [TableName(name.schema, table, name.catalog) for table in found]


def write_version(df: DataFrame, name: TableName, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> tuple[TableName, int]:
    """Write `df` as a new version that nobody sees yet; return it and its rows, counted during the write.

    Rows are shuffled so that a partition has few files. Spark deals large
    partitions out to several tasks.
    """
    version = _new_version(name)
    observation = Observation()
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if partition_by:
        counted = counted.hint("rebalance", *partition_by)
    writer = counted.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(version.qualified)
    except BaseException:
        drop_table(df.sparkSession, version)
        raise
    return version, int(observation.get["rows"])


# --- writes ------------------------------------------------------------------------------


def replace_table(
    df: DataFrame,
    name: TableName | str,
    *,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    inspect: Callable[[TableName], None] | None = None,
) -> int:
    """Replace a table's rows and columns with `df`; return the number of rows written.

    `inspect`, if given, is called with the new version before it is
    published; raising from it refuses publication and keeps the old version.
    """
    spark = df.sparkSession
    target = as_table_name(name)
    ensure_schema(spark, target)
    version, rows = write_version(df, target, fmt, partition_by)
    if inspect is not None:
        try:
            inspect(version)
        except BaseException:
            drop_table(spark, version)
            raise
    publish_query(spark, target, select_columns(df.columns, version))
    return rows


def replace_where(
    df: DataFrame,
    name: TableName | str,
    condition: str,
    *,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    inspect: Callable[[TableName], None] | None = None,
) -> int:
    """Replace only the rows for which a SQL condition holds with `df`; return the number of rows written.

    All other rows stay where they are and are not read. If the table is
    partitioned by the condition's columns, reads skip the partitions that were
    replaced. `inspect` works as in `replace_table`. Raises `ValueError`, changing
    nothing, when the condition does not hold for a row of `df`. Every call adds a
    part to the view; replacing the whole table makes it one again.
    """
    spark = df.sparkSession
    target = as_table_name(name)
    layout = scan_table(spark, target).schema
    version, rows = write_version(df.to(layout), target, fmt, partition_by)
    others = f"({condition}) IS NOT TRUE"
    try:
        if not scan_table(spark, version).where(others).isEmpty():
            raise ValueError(f"rows to be written to {target} don't meet the condition {condition}")
        if inspect is not None:
            inspect(version)
    except BaseException:
        drop_table(spark, version)
        raise
    columns = ", ".join(map(quote_identifier, layout.names))
    shown = published_query(spark, target)
    if shown is None:
        shown = select_columns(layout.names, _set_aside(spark, target))
    publish_query(spark, target, f"SELECT {columns} FROM ({shown}) WHERE {others} UNION ALL {select_columns(layout.names, version)}")
    return rows


def append_table(df: DataFrame, name: TableName | str, *, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> int:
    """Append `df` to a table, creating it when absent; return the rows appended.

    The rows become a table of their own, which the published name then shows
    together with what it showed before, so readers get all of them or none.
    Every append adds a part to the view; the next replacement makes it one again.
    A plain table, as streams keep it, is appended to in place.
    """
    spark = df.sparkSession
    target = as_table_name(name)
    shown = published_query(spark, target)
    if shown is None and not table_exists(spark, target):
        return replace_table(df, target, fmt=fmt, partition_by=partition_by)
    if shown is None:
        observation = Observation()
        counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        counted.write.format(fmt).mode("append").saveAsTable(target.qualified)
        return int(observation.get["rows"])
    layout = scan_table(spark, target).schema
    part, rows = write_version(df.to(layout), target, fmt, partition_by)
    publish_query(spark, target, f"{shown} UNION ALL {select_columns(layout.names, part)}")
    return rows


def materialize_sql(
    spark: SparkSession,
    sql: str,
    sources: Mapping[str, DataFrame | TableName | str],
    name: TableName | str,
    **kwargs,
) -> int:
    """Run a `SELECT` over named sources and replace the table `name` with its result.

    `sources` maps each `{placeholder}` in `sql` to a DataFrame or a table
    name. Table names are written into the text as quoted identifiers;
    DataFrames are passed to `spark.sql`, which plans them in place.
    """
    frames = {k: v for k, v in sources.items() if isinstance(v, DataFrame)}
    tables = {k: as_table_name(v).qualified for k, v in sources.items() if not isinstance(v, DataFrame)}
    text = sql.format(**tables, **{k: "{" + k + "}" for k in frames})
    return replace_table(spark.sql(text, **frames), name, **kwargs)


def create_view(spark: SparkSession, name: TableName | str, sql: str, sources: Mapping[str, TableName]) -> None:
    """Publish a query over catalog tables under a name: every read computes it anew.

    It takes the place of whatever the name showed before, and an invalid query changes nothing.
    """
    target = as_table_name(name)
    ensure_schema(spark, target)
    publish_query(spark, target, sql.format(**{k: as_table_name(v).qualified for k, v in sources.items()}))
