"""Writers: text shards, CSV/JSON exports and named tables."""

from quayside.sinks.files import (
    CSV_DIALECT,
    read_csv_export,
    read_json_export,
    write_csv,
    write_json,
    write_lines,
    write_named_shards,
)
from quayside.sinks.tables import append_table, create_table, create_table_if_needed, partition_text, replace_table, table_exists
from quayside.sinks.versions import clear_versions, restore_version, table_versions

__all__ = [
    "CSV_DIALECT",
    "append_table",
    "clear_versions",
    "create_table",
    "create_table_if_needed",
    "partition_text",
    "read_csv_export",
    "read_json_export",
    "replace_table",
    "restore_version",
    "table_exists",
    "table_versions",
    "write_csv",
    "write_json",
    "write_lines",
    "write_named_shards",
]
