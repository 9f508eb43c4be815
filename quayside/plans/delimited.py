"""Loading comma-separated lines of any layout into a typed table.

The layout is given at run time: the header text, which also names the columns
unless names are given, and the types of those columns that aren't text. The
rules are those of ``quayside.operators.delimited``; the contact loaders are
this job with two fixed layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quayside.operators.delimited import DelimitedLayout
from quayside.plans.contacts import LoadReport, load_lines
from quayside.session import unique_name
from quayside.sources.landing import landing_table
from quayside.sources.lines import read_line_records, read_lines


def layout_of(header: str, types: dict[str, str] | None = None, names: list[str] | None = None, delimiter: str = ",") -> DelimitedLayout:
    """The layout of lines under ``header``, whose columns are text but for those in ``types`` (``{"id": "bigint"}``)."""
    names = names or header.split(delimiter)
    types = types or {}
    unknown = sorted(set(types) - set(names))
    if unknown or len(set(names)) < len(names) or "" in names:
        raise ValueError(f"columns {names} can't take types for {unknown}" if unknown else f"columns need names of their own: {names}")
    fields = [T.StructField(n, T._parse_datatype_string(types.get(n, "string"))) for n in names]
    return DelimitedLayout(header=header, schema=T.StructType(fields), delimiter=delimiter)


def load_delimited(
    spark: SparkSession,
    source: str | DataFrame,
    target: str,
    header: str,
    types: dict[str, str] | None = None,
    names: list[str] | None = None,
    *,
    source_format: str = "files",
    mode: str = "replace",
    on_error: str = "reject",
    quarantine: str | None = None,
) -> LoadReport:
    """Load the lines of ``source`` under ``header`` into ``target``; see ``load_lines`` for the other arguments.

    ``source`` is a landing folder, a captured line table (``source_format="line_records"``) or a DataFrame of lines.
    """
    if isinstance(source, str):
        source = read_lines(spark, source) if source_format == "files" else read_line_records(spark, source)
    return load_lines(spark, source, layout_of(header, types, names), target, mode=mode, on_error=on_error, quarantine=quarantine)


#: Transaction files as their header declares them; both ids are whole numbers.
TRANSACTION_LINES = {"header": "txn_id,cust_id,amount,txn_date,status,channel,store,note", "types": {"txn_id": "bigint", "cust_id": "bigint"}}


def load_delimited_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """All landed transaction lines in a table typed by their header; returns it."""
    target = target or unique_name("transaction_lines")
    load_delimited(spark, landing_table(spark, tables_dir, "txn_lines"), target, **TRANSACTION_LINES)
    return spark.table(target)


def _loaded_sql() -> str:
    from quayside.functions.fields import SPLIT_FIELDS_DUCKDB
    from quayside.functions.integers import PARSE_LONG_DUCKDB

    header = TRANSACTION_LINES["header"]
    ids = [PARSE_LONG_DUCKDB.format(t=f"f[{i}]") for i in (1, 2)]
    texts = ", ".join(f"f[{i}] AS {name}" for i, name in enumerate(header.split(","), 1) if i > 2)
    return f"""
SELECT {ids[0]} AS txn_id, {ids[1]} AS cust_id, {texts}
FROM (SELECT {SPLIT_FIELDS_DUCKDB.format(v="value")} AS f FROM txn_lines WHERE NOT contains(value, '{header}'))
WHERE len(f) <= 8 AND (f[1] IS NULL OR {ids[0]} IS NOT NULL) AND (f[2] IS NULL OR {ids[1]} IS NOT NULL)"""


#: DuckDB statement of what load_delimited_table returns.
LOADED_LINES_SQL = _loaded_sql()
