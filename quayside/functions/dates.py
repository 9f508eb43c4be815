"""Lenient day/month/year date parsing.

Transaction files carry dates written ``dd/MM/yy`` and loosely so: unpadded
parts, four-digit years, a time after the date, days and months out of
range, even month-first dates. Lines must keep the meaning a lenient
calendar parser gives them, so out-of-range values roll over instead of
failing:

* the field is optional blanks, day, ``/``, optional blanks, month, ``/``,
  optional blanks, a 1-4 digit year, then its end or any non-digit;
  day and month have 1-4 digits and may be negative;
* the value is 1 January of the year plus ``month - 1`` months plus
  ``day - 1`` days (``31/02/21`` is 2021-03-03, ``12/25/21`` is 2023-01-12);
* a two-digit year falls in the hundred years that start 80 years before
  ``as_of``; a date that still lands on or before that start moves a
  century on. Years of other lengths are literal.

Spark's ``to_date`` rejects rolled-over values and maps two-digit years to
2000-2099, so the rule is spelled out with built-in date arithmetic and
stays inside generated code. Years before 1583 follow the proleptic
Gregorian calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# blanks, day, '/', blanks, month, '/', blanks, year, then end or a non-digit
DMY_PATTERN = r"^[ \t]*(-?[0-9]{1,4})/[ \t]*(-?[0-9]{1,4})/[ \t]*([0-9]{1,4})(?:[^0-9]|\z)"
# The same match without groups and with the end test as a lookahead, so the
# whole match is exactly "day/month/year" with their leading blanks.
DMY_MATCH = r"^[ \t]*-?[0-9]{1,4}/[ \t]*-?[0-9]{1,4}/[ \t]*[0-9]{1,4}(?![0-9])"

# A two-digit year lands in the century that starts this many years before as_of.
CENTURY_LOOKBACK_YEARS = 80


def _century_start(as_of: dt.date) -> dt.date:
    try:
        return as_of.replace(year=as_of.year - CENTURY_LOOKBACK_YEARS)
    except ValueError:  # 29 February in a year that has none
        return as_of.replace(year=as_of.year - CENTURY_LOOKBACK_YEARS, day=28)


def _as_date(as_of) -> dt.date:
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def dmy_parts(text: Column) -> Column:
    """``array(day, month, year)`` texts of a matching field, else ``array('')``.

    One regular-expression match per row; stage it in its own projection
    (see ``with_lenient_date``) so later expressions reuse it.
    """
    return F.split(F.regexp_extract(text, DMY_MATCH, 0), "/", -1)


def date_from_dmy_parts(parts: Column, as_of=None) -> Column:
    """DateType value from ``dmy_parts``; NULL when the field did not match."""
    start = _century_start(_as_date(as_of))
    start_year = start.year
    # Spark's integer cast ignores the leading blanks the match allows.
    day = F.get(parts, 0).try_cast("int")
    month = F.get(parts, 1).try_cast("int")
    year_s = F.ltrim(F.get(parts, 2), F.lit(" \t"))
    year = year_s.try_cast("int")
    two_digit = F.length(year_s) == 2
    windowed = F.lit(start_year) + F.pmod(year - F.lit(start_year), F.lit(100))
    year1 = F.when(two_digit, windowed).otherwise(year)

    def build(y: Column) -> Column:
        return F.date_add(F.add_months(F.make_date(y, F.lit(1), F.lit(1)), month - 1), day - 1)

    first = build(year1)
    return F.when(
        two_digit & (year1 == F.lit(start_year)) & (first <= F.lit(start)),
        build(year1 + F.lit(100)),
    ).otherwise(first)


def lenient_dmy_date(text: Column, as_of=None) -> Column:
    """DateType value of a day/month/year field, NULL when it does not match.

    ``as_of`` (a date or ISO string, today by default) fixes the window for
    two-digit years so that reruns give the same answer.
    """
    return date_from_dmy_parts(dmy_parts(text), as_of)


def with_lenient_date(df, text_col: str, out_col: str, as_of=None):
    """``df`` plus ``out_col``, the parsed date of ``text_col``.

    The match is computed once per row in its own projection, which Spark
    keeps separate because the date arithmetic reads it several times.
    """
    staged = df.withColumn("__dmy", dmy_parts(F.col(text_col)))
    return staged.withColumn(out_col, date_from_dmy_parts(F.col("__dmy"), as_of)).drop("__dmy")


def iso_date_or_original(text: Column, as_of=None) -> Column:
    """``yyyy-MM-dd`` text of the parsed date, or ``text`` unchanged."""
    return F.coalesce(F.date_format(lenient_dmy_date(text, as_of), "yyyy-MM-dd"), text)


def lenient_dmy_date_duckdb(text_sql: str, as_of) -> str:
    """DuckDB SQL for ``lenient_dmy_date`` (an independent statement of the rule)."""
    start = _century_start(_as_date(as_of))
    sy = start.year
    pat = DMY_PATTERN.replace("'", "''")
    d = f"TRY_CAST(regexp_extract({text_sql}, '{pat}', 1) AS INTEGER)"
    m = f"TRY_CAST(regexp_extract({text_sql}, '{pat}', 2) AS INTEGER)"
    ys = f"regexp_extract({text_sql}, '{pat}', 3)"
    y = f"TRY_CAST({ys} AS INTEGER)"
    two = f"(length({ys}) = 2)"
    y1 = f"(CASE WHEN {two} THEN {sy} + ((({y} - {sy}) % 100) + 100) % 100 ELSE {y} END)"

    def build(yy: str) -> str:
        return f"CAST(CAST(make_date({yy}, 1, 1) + to_months({m} - 1) AS DATE) + to_days({d} - 1) AS DATE)"

    return (
        f"(CASE WHEN {two} AND {y1} = {sy} AND {build(y1)} <= DATE '{start.isoformat()}' "
        f"THEN {build(f'({y1} + 100)')} ELSE {build(y1)} END)"
    )
