"""Readers: landed line files, captured line tables, named tables."""

from quayside.sources.lines import (
    LINE_RECORD_SCHEMA,
    as_line_records,
    read_line_records,
    read_lines,
    stream_line_records,
)
from quayside.sources.tables import read_table
from quayside.sources.values import from_values

__all__ = [
    "LINE_RECORD_SCHEMA",
    "as_line_records",
    "from_values",
    "read_line_records",
    "read_lines",
    "read_table",
    "stream_line_records",
]
