"""Steps that turn comma-delimited lines into typed rows.

A ``DelimitedLayout`` names the header text of a file family and the
declared, ordered schema its fields fill. Classification happens in one
projection so Spark evaluates the split once per line and keeps the whole
chain in generated code:

* ``header``          the line contains the header text anywhere
                      (case-sensitive), wherever it appears in the file;
* ``too_many_fields`` more fields than declared columns;
* ``bad_integer``     an integer column's field is present but is not an
                      optional sign and ASCII digits within 64 bits
                      (the empty string included);
* ``ok``              everything else. Missing trailing fields are NULL,
                      empty interior fields stay empty strings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.fields import field, join_fields, replace_field_at, split_fields
from quayside.functions.integers import parse_long

HEADER = "header"
OK = "ok"
TOO_MANY_FIELDS = "too_many_fields"
TOO_FEW_FIELDS = "too_few_fields"
BAD_INTEGER = "bad_integer"

_INTEGER_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


@dataclass(frozen=True)
class DelimitedLayout:
    """Header text and declared schema of one family of delimited files."""

    header: str | None
    schema: T.StructType
    delimiter: str = ","
    min_fields: int = 0

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def with_fields(df: DataFrame, value_col: str = "value", out: str = "fields", delimiter: str = ",") -> DataFrame:
    """Add the plain comma split of ``value_col`` as ``out``."""
    return df.withColumn(out, split_fields(F.col(value_col), delimiter))


def drop_header_lines(df: DataFrame, header: str, value_col: str = "value") -> DataFrame:
    """Rows whose line does not contain ``header`` as a substring."""
    return df.filter(~F.col(value_col).contains(header))


def fields_to_columns(
    df: DataFrame, names: list[str], fields_col: str = "fields", keep: list[str] | None = None
) -> DataFrame:
    """Field i as column ``names[i]`` (text, unchanged), plus ``status``.

    Lines with at most ``len(names)`` fields get status ``ok`` and NULL for
    absent fields; longer lines get ``too_many_fields`` and all-NULL columns.
    """
    fields = F.col(fields_col)
    too_many = F.size(fields) > len(names)
    cols = [F.when(~too_many, field(fields, i)).alias(n) for i, n in enumerate(names)]
    status = F.when(too_many, F.lit(TOO_MANY_FIELDS)).otherwise(F.lit(OK)).alias("status")
    return df.select(*(keep or []), *cols, status)


def _typed(text: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(typed value, conforms) for one field text under a declared type."""
    if isinstance(data_type, T.StringType):
        return text, F.lit(True)
    if isinstance(data_type, _INTEGER_TYPES):
        value = parse_long(text)
        if not isinstance(data_type, T.LongType):
            value = value.try_cast(data_type)
        return value, text.isNull() | value.isNotNull()
    value = text.try_cast(data_type)
    return value, text.isNull() | value.isNotNull()


def apply_schema(df: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Cast text columns to the declared types and flag rows that do not conform.

    For each declared column ``c`` the output holds ``c`` typed; ``ok`` is true
    when every non-NULL text converted. Integer columns use the strict
    signed-digits rule, other types Spark's ``try_cast``.
    """
    typed, checks = [], []
    for f in schema.fields:
        value, conforms = _typed(F.col(f.name), f.dataType)
        typed.append(value.alias(f.name))
        checks.append(conforms)
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return df.select(*(keep or []), *typed, ok.alias("ok"))


def classify_lines(df: DataFrame, layout: DelimitedLayout, value_col: str = "value") -> DataFrame:
    """All input columns plus ``status`` and the declared, typed columns.

    Typed columns are NULL unless ``status`` is ``ok``. Integer checks run in
    declared order after the field count check.
    """
    fields = F.col("__fields")
    n = F.size(fields)
    texts = [field(fields, i) for i in range(len(layout.names))]
    branches = []
    if layout.header:
        branches.append((F.col(value_col).contains(layout.header), HEADER))
    branches.append((n > len(layout.names), TOO_MANY_FIELDS))
    if layout.min_fields:
        branches.append((n < layout.min_fields, TOO_FEW_FIELDS))
    typed = []
    for text, f in zip(texts, layout.schema.fields):
        value, conforms = _typed(text, f.dataType)
        if isinstance(f.dataType, _INTEGER_TYPES):
            branches.append((~conforms, BAD_INTEGER))
        typed.append((value, f.name))
    status = F.when(branches[0][0], F.lit(branches[0][1]))
    for cond, label in branches[1:]:
        status = status.when(cond, F.lit(label))
    status = status.otherwise(F.lit(OK))
    base = df.withColumn("__fields", split_fields(F.col(value_col), layout.delimiter))
    staged = base.withColumn("status", status)
    return staged.select(
        *df.columns,
        "status",
        *[F.when(F.col("status") == OK, v).alias(name) for v, name in typed],
    )


def replace_field(
    df: DataFrame, position: int, replacement: Column | str, value_col: str = "value", out: str = "value"
) -> DataFrame:
    """Lines with field ``position`` replaced, rejoined with commas.

    Lines with too few fields are dropped; trailing commas vanish because
    trailing empty fields are not fields.
    """
    if isinstance(replacement, str):
        replacement = F.lit(replacement)
    fields = split_fields(F.col(value_col))
    from quayside.operators.observe import filter_derived

    staged = df.withColumn("__fields", fields)
    kept = filter_derived(staged, F.size("__fields") > position, "replace-field")
    new_value = join_fields(replace_field_at(F.col("__fields"), position, replacement))
    cols = [new_value.alias(c) if c == out else F.col(c) for c in df.columns]
    if out not in df.columns:
        cols.append(new_value.alias(out))
    return kept.select(*cols)
