"""Strict text-to-integer conversion for typed table columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only, nothing else.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def parse_long(text: Column) -> Column:
    """The 64-bit value of ``text``, or NULL when it does not conform.

    Conforming text is an optional ``+`` or ``-`` and ASCII digits that fit
    a signed 64-bit integer; leading zeros and ``+`` are lost (``007`` is 7).
    Blanks, decimals, inner signs, exponents and overflow give NULL. Spark's
    own cast would trim blanks, so the pattern guards it.
    """
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("bigint"))


# DuckDB SQL for the same conversion ({t} is the text expression).
PARSE_LONG_DUCKDB = "(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"
