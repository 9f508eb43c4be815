"""DataFrame -> DataFrame steps; compose them with ``DataFrame.transform``."""

from quayside.operators.delimited import (
    DelimitedLayout,
    apply_schema,
    classify_lines,
    drop_header_lines,
    fields_to_columns,
    replace_field,
    with_fields,
)
from quayside.operators.flat_map import field_positions, flat_map_rows, flat_map_rows_python, nonempty_field
from quayside.operators.observe import count_by, filter_derived, log_each_line, log_rows, sample_rows
from quayside.operators.profile import approx_distinct_by

__all__ = [
    "DelimitedLayout",
    "apply_schema",
    "approx_distinct_by",
    "classify_lines",
    "count_by",
    "drop_header_lines",
    "field_positions",
    "fields_to_columns",
    "filter_derived",
    "flat_map_rows",
    "flat_map_rows_python",
    "log_each_line",
    "log_rows",
    "nonempty_field",
    "replace_field",
    "sample_rows",
    "with_fields",
]
