"""Reading landed files and catalog tables; writing tables safely."""

from terrace.sources.files import scan_parquet, with_file_provenance
from terrace.sources.tables import (
    TableName,
    append_table,
    create_view,
    materialize_sql,
    publish_query,
    published_query,
    replace_table,
    scan_table,
    table_exists,
    versions,
)

__all__ = [
    "TableName",
    "append_table",
    "create_view",
    "materialize_sql",
    "publish_query",
    "published_query",
    "replace_table",
    "scan_parquet",
    "scan_table",
    "table_exists",
    "versions",
    "with_file_provenance",
]
