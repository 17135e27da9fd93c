"""The four layer builds and the full refresh.

Each build is a lazy DataFrame plan (`*_frame`) plus a write (`build_*`) that
replaces its table through `replace_table`, counting rows as they are
written. The plans hold no I/O of their own, so a caller that wants only the
report (`daily_report_frame`) gets one scan and one shuffle.

Scale notes: raw, base and curated are narrow (scan, project, filter, write
in one stage; no shuffle). The report aggregates partially in each task
before its only shuffle, so skewed keys cost nothing extra. Tests read only
the columns they test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from terrace.functions.columns import decode_codes, stamp_time
from terrace.operators.quality import CheckSuite, ChecksFailed, raise_on_failures, run_checks
from terrace.operators.rules import apply_rules
from terrace.operators.standardize import Field, standardize
from terrace.operators.summarize import Measure, summarize
from terrace.plans.spec import LAYERS, STAMPS, LayerSpec
from terrace.sources.files import scan_parquet, with_file_provenance
from terrace.sources.tables import TableName, replace_table, scan_table

REFRESH_SCHEMA = "layer string, table_name string, rows_written bigint"


def dotted(name: TableName) -> str:
    return ".".join(p for p in (name.catalog, name.schema, name.table) if p)


# --- raw ---------------------------------------------------------------------------------


def raw_frame(spark: SparkSession, paths: str | Sequence[str], spec: LayerSpec) -> DataFrame:
    """Landed rows unchanged, then `_source_file`, `_source_system` and `_ingested_at`."""
    df = with_file_provenance(scan_parquet(spark, paths), spec.source_system)
    return stamp_time(df, STAMPS["raw"])


def ingest_raw(spark: SparkSession, paths: str | Sequence[str], spec: LayerSpec) -> int:
    """Replace the raw table (rows and schema) with the landed files; return rows written."""
    return replace_table(raw_frame(spark, paths, spec), spec.names.raw, fmt=spec.table_format)


# --- base --------------------------------------------------------------------------------


def standardized_frame(raw: DataFrame, spec: LayerSpec, on_error: str = "fail", keep_lineage: bool = True) -> DataFrame:
    """Raw rows projected to the base mapping (no rows removed)."""
    keep = [c for c in spec.lineage if keep_lineage]
    if spec.base_fields is None:
        fields = [Field(c, c) for c in raw.columns if c not in spec.lineage] + list(spec.base_added)
    else:
        fields = list(spec.base_fields)
    return standardize(raw, fields, keep=keep, on_error=on_error)


def base_frame(raws: DataFrame | Sequence[DataFrame], spec: LayerSpec, on_error: str = "fail") -> DataFrame:
    """Standardized rows that pass the base rules, stamped with `_base_processed_at`.

    Several raw inputs (deliveries with drifted layouts) are standardized one
    by one and then combined, so each keeps its own name and type mapping.
    """
    if isinstance(raws, DataFrame):
        raws = [raws]
    parts = [standardized_frame(r, spec, on_error) for r in raws]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return stamp_time(apply_rules(combined, spec.base_rules), STAMPS["base"])


def build_base(
    spark: SparkSession,
    spec: LayerSpec,
    raw_tables: Sequence[TableName] | None = None,
    on_error: str = "fail",
) -> int:
    raws = [scan_table(spark, t) for t in (raw_tables or [spec.names.raw])]
    return replace_table(base_frame(raws, spec, on_error), spec.names.base, fmt=spec.table_format)


# --- curated -----------------------------------------------------------------------------


def label_codes(df: DataFrame, spec: LayerSpec) -> DataFrame:
    """Append the configured code label (no-op when the spec has none)."""
    if spec.labels is None:
        return df
    lab = spec.labels
    return df.withColumn(lab.target, decode_codes(F.col(lab.source), dict(lab.labels), lab.default))


def curated_frame(base: DataFrame, spec: LayerSpec) -> DataFrame:
    """Base rows that pass the business rules, with the code label and `_curated_processed_at`."""
    return stamp_time(label_codes(apply_rules(base, spec.curated_rules), spec), STAMPS["curated"])


def build_curated(spark: SparkSession, spec: LayerSpec) -> int:
    curated = curated_frame(scan_table(spark, spec.names.base), spec)
    return replace_table(curated, spec.names.curated, fmt=spec.table_format, partition_by=spec.curated_partitions)


# --- enriched ----------------------------------------------------------------------------


def model_frame(curated: DataFrame, spec: LayerSpec, route: str = "sql") -> DataFrame:
    """The report over curated rows: the SQL model, or the same report through the DataFrame API."""
    if route == "sql":
        return curated.sparkSession.sql(spec.model_sql, curated=curated)
    if route == "dataframe":
        return stamp_time(summarize(curated, spec.report_keys, spec.measures), STAMPS["enriched"])
    raise ValueError(f"unknown model route {route!r}")


def daily_report_frame(
    spark: SparkSession,
    paths: str | Sequence[str],
    spec: LayerSpec,
    keys: Sequence[str] | None = None,
    measures: Sequence[Measure] | None = None,
) -> DataFrame:
    """The report straight from landed files, writing nothing: one scan, one shuffle.

    `keys` and `measures` default to the spec's report.
    """
    standardized = standardized_frame(scan_parquet(spark, paths), spec, keep_lineage=False)
    return report_from_standardized(standardized, spec, keys, measures)


def report_from_standardized(
    standardized: DataFrame,
    spec: LayerSpec,
    keys: Sequence[str] | None = None,
    measures: Sequence[Measure] | None = None,
) -> DataFrame:
    """The report over rows already in the base layout: base and curated rules, labels, summary."""
    base = apply_rules(standardized, spec.base_rules)
    curated = label_codes(apply_rules(base, spec.curated_rules), spec)
    return summarize(curated, keys or spec.report_keys, measures or spec.measures)


def build_checked(
    spark: SparkSession,
    model: DataFrame,
    target: TableName,
    model_checks: Sequence[str],
    source_suites: Sequence[CheckSuite] = (),
    model_label: str = "enriched",
    fmt: str = "parquet",
) -> tuple[list[Row], int]:
    """Test the sources, build `model` into staging, test it, and publish only if all pass.

    Returns the check report and the rows published. On any failing test
    raises `ChecksFailed` carrying the full report; the published table is
    then left as it was.
    """
    source_report = run_checks(source_suites)
    raise_on_failures(source_report)
    report: list[Row] = list(source_report)

    def inspect(stage: TableName) -> None:
        model_report = run_checks([CheckSuite(model_label, scan_table(spark, stage), tuple(model_checks))])
        report.extend(model_report)
        raise_on_failures(report)

    rows = replace_table(model, target, fmt=fmt, inspect=inspect)
    return report, rows


def build_enriched(spark: SparkSession, spec: LayerSpec, route: str = "sql", run_tests: bool = True) -> tuple[list[Row], int]:
    """Build the enriched table from curated; with `run_tests` the build is checked (see `build_checked`)."""
    curated = scan_table(spark, spec.names.curated)
    model = model_frame(curated, spec, route)
    if not run_tests:
        return [], replace_table(model, spec.names.enriched, fmt=spec.table_format)
    return build_checked(
        spark,
        model,
        spec.names.enriched,
        spec.model_checks,
        source_suites=[CheckSuite("curated", curated, spec.source_checks)],
        fmt=spec.table_format,
    )


def data_tests(spark: SparkSession, spec: LayerSpec) -> DataFrame:
    """The source and model not-null tests on the published tables, without rebuilding them."""
    curated = CheckSuite("curated", scan_table(spark, spec.names.curated), spec.source_checks)
    enriched = CheckSuite("enriched", scan_table(spark, spec.names.enriched), spec.model_checks)
    return curated.report().unionByName(enriched.report())


# --- full refresh ------------------------------------------------------------------------


def refresh_all(
    spark: SparkSession,
    paths: str | Sequence[str],
    spec: LayerSpec,
    start_at: str = "raw",
    stop_after: str = "enriched",
) -> DataFrame:
    """Rebuild raw, base, curated and enriched in order; one row per layer built.

    The first failing layer stops the refresh: later layers do not run, and
    every table keeps its previous content. `start_at` resumes a stopped
    refresh from that layer, reusing the tables already written;
    `stop_after` ends the refresh early.
    """
    if start_at not in LAYERS or stop_after not in LAYERS:
        raise ValueError(f"start_at and stop_after must be among {LAYERS}")
    steps = {
        "raw": lambda: ingest_raw(spark, paths, spec),
        "base": lambda: build_base(spark, spec),
        "curated": lambda: build_curated(spark, spec),
        "enriched": lambda: build_enriched(spark, spec)[1],
    }
    results = []
    for layer in LAYERS[LAYERS.index(start_at) : LAYERS.index(stop_after) + 1]:
        rows = steps[layer]()
        results.append((layer, dotted(getattr(spec.names, layer)), rows))
    return spark.createDataFrame(results, REFRESH_SCHEMA)


__all__ = [
    "ChecksFailed",
    "base_frame",
    "build_base",
    "build_checked",
    "build_curated",
    "build_enriched",
    "curated_frame",
    "daily_report_frame",
    "data_tests",
    "ingest_raw",
    "label_codes",
    "model_frame",
    "raw_frame",
    "refresh_all",
    "report_from_standardized",
    "standardized_frame",
]
