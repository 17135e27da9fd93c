"""Configuration of a four-layer build: names, mapping, rules, labels and report.

The operators are generic; a `LayerSpec` is all that differs between the
yellow-cab, green-cab and lineitem builds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

from terrace.operators.rules import Rule
from terrace.operators.standardize import DayOf, Field
from terrace.operators.summarize import Measure
from terrace.sources.tables import TableName

LAYERS = ("raw", "base", "curated", "enriched")
LINEAGE = ("_source_file", "_source_system", "_ingested_at")
STAMPS = {
    "raw": "_ingested_at",
    "base": "_base_processed_at",
    "curated": "_curated_processed_at",
    "enriched": "_enriched_processed_at",
}


@dataclass(frozen=True)
class LayerNames:
    raw: TableName
    base: TableName
    curated: TableName
    enriched: TableName

    @classmethod
    def of(cls, raw: str, base: str, curated: str, enriched: str) -> LayerNames:
        return cls(TableName.parse(raw), TableName.parse(base), TableName.parse(curated), TableName.parse(enriched))

    def in_namespace(self, prefix: str) -> LayerNames:
        """The same tables with every schema name prefixed, to keep runs apart."""
        return LayerNames(
            *(TableName(f"{prefix}_{t.schema}", t.table, t.catalog) for t in (self.raw, self.base, self.curated, self.enriched))
        )

    def with_tables(self, **tables: TableName) -> LayerNames:
        return replace(self, **tables)

    def items(self) -> Iterator[tuple[str, TableName]]:
        for layer in LAYERS:
            yield layer, getattr(self, layer)


@dataclass(frozen=True)
class CodeLabels:
    """Add `target` with a label for each code of `source`; other codes get `default`."""

    source: str
    target: str
    labels: tuple[tuple[int, str], ...]
    default: str


@dataclass(frozen=True)
class LayerSpec:
    """Everything that configures one source's four layers.

    * `base_fields`: the base mapping in output order; None keeps every raw
      column, followed by `base_added`.
    * `base_rules` and `curated_rules` filter their layer; their names also
      label the rows they drop.
    * `labels` decodes a code column in curated.
    * `model_sql` is the enriched model as a `SELECT` over `{curated}`;
      `report_keys` and `measures` give the same report through the DataFrame API.
    * `source_checks` are not-null tests on curated, `model_checks` on enriched.
    * `curated_partitions` lays the files of curated out by these columns, so
      that days can be read and replaced one by one; its columns keep their order.
    """

    source_system: str
    names: LayerNames
    base_fields: tuple[Field | DayOf, ...] | None
    base_rules: tuple[Rule, ...]
    curated_rules: tuple[Rule, ...]
    report_keys: tuple[str, ...]
    measures: tuple[Measure, ...]
    model_sql: str
    model_checks: tuple[str, ...]
    source_checks: tuple[str, ...] = ()
    base_added: tuple[DayOf, ...] = ()
    labels: CodeLabels | None = None
    lineage: tuple[str, ...] = LINEAGE
    curated_partitions: tuple[str, ...] = ()
    source_format: str = "parquet"
    table_format: str = "parquet"

    def with_names(self, names: LayerNames) -> LayerSpec:
        return replace(self, names=names)

    def in_namespace(self, prefix: str) -> LayerSpec:
        return replace(self, names=self.names.in_namespace(prefix))
