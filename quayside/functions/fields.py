"""Plain comma splitting of text lines.

The loaders treat a line as fields cut at every delimiter, with no quoting,
escaping or trimming. Trailing empty fields are dropped, so ``a,,b,,`` has
the fields ``a``, ``''``, ``b``; a line of only delimiters has no fields and
an empty line has one empty field. Quotes protect nothing: ``"1,5"`` is two
fields. Spark's ``split`` keeps trailing empties, and its CSV reader honours
quotes and turns empty fields into NULL, so neither is used alone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """array<string> of the fields of ``line``; NULL for a NULL line."""
    if len(delimiter) != 1:
        raise ValueError("delimiter must be a single character")
    # Splitting goes through characters, which would replace bytes that aren't
    # UTF-8; such lines are split as Latin-1, where every byte is a character.
    as_bytes = F.decode(line.cast("binary"), "ISO-8859-1")
    exact = F.transform(_split(as_bytes, delimiter), lambda x: F.encode(x, "ISO-8859-1").cast("string"))
    return F.when(F.coalesce(F.is_valid_utf8(line), F.lit(True)), _split(line, delimiter)).otherwise(exact)


def _split(line: Column, delimiter: str) -> Column:
    stripped = F.rtrim(line, F.lit(delimiter))
    return F.when(
        (stripped == F.lit("")) & (line != F.lit("")),
        F.array().cast("array<string>"),
    ).otherwise(F.split(stripped, re.escape(delimiter), -1))


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) or NULL when the line is shorter."""
    return F.get(fields, index)


def join_fields(fields: Column, delimiter: str = ",") -> Column:
    """Rejoin fields with the delimiter (the fields must not be NULL)."""
    return F.array_join(fields, delimiter)


def replace_field_at(fields: Column, index: int, value: Column) -> Column:
    """The fields with position ``index`` replaced by ``value``.

    Built from ``slice`` and ``concat`` so the projection keeps whole-stage
    code generation. The caller guarantees ``size(fields) > index``.
    """
    return F.concat(
        F.slice(fields, 1, index),
        F.array(value),
        F.slice(fields, index + 2, F.greatest(F.size(fields), F.lit(1))),
    )


# DuckDB SQL for the same split, used as an independent statement of the
# rule in tests ({v} is the line expression).
SPLIT_FIELDS_DUCKDB = (
    "(CASE WHEN {v} IS NULL THEN NULL "
    "WHEN rtrim({v}, ',') = '' AND {v} <> '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim({v}, ','), ',') END)"
)
