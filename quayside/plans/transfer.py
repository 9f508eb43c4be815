"""Moving text between folders and exporting tables to files.

A copy preserves the multiset of lines, not file names, order, line endings
or file count; the source is never changed. An export writes a table's rows
as CSV (``quayside.sinks.files.CSV_DIALECT``) or JSON lines, optionally as
shards named ``<stem>-SSSSS-of-NNNNN<suffix>``. All are a scan and a write:
no shuffle, one task per input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import new_work_dir
from quayside.sinks.files import (
    CSV_DIALECT,
    csv_values,
    read_csv_export,
    read_json_export,
    write_csv,
    write_json,
    write_lines,
    write_named_shards,
)
from quayside.sources.landing import landing_table
from quayside.sources.lines import read_lines


def copy_text_files(spark: SparkSession, source: str, dest: str, mode: str = "append") -> None:
    """Copy every line of every file under ``source`` into text files in ``dest``."""
    write_lines(read_lines(spark, source), dest, value_col="line", mode=mode)


def values_to_files(spark: SparkSession, values: list[str], dest: str, stem: str, suffix: str = "") -> list[str]:
    """Write a small list of lines as text shards named ``stem-SSSSS-of-NNNNN suffix``."""
    from quayside.sources.values import from_values

    return write_named_shards(from_values(spark, values), dest, stem, suffix)


def read_copied_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a folder written by Spark, as bytes (``line``)."""
    return spark.read.text(folder).select(F.col("value").cast("binary").alias("line"))


def export_table(df: DataFrame, dest: str, fmt: str = "csv", mode: str = "append") -> None:
    """Write a table's rows to ``dest`` as CSV or JSON lines."""
    if fmt == "csv":
        write_csv(df, dest, mode=mode)
    elif fmt == "json":
        write_json(df, dest, mode=mode)
    else:
        raise ValueError("fmt must be 'csv' or 'json'")


def export_table_shards(df: DataFrame, dest: str, stem: str, suffix: str | None = None, num_shards: int | None = None, fmt: str = "csv") -> list[str]:
    """Write a table's rows as CSV or JSON-lines shards named ``stem-SSSSS-of-NNNNN suffix``."""
    if fmt not in ("csv", "json"):
        raise ValueError("fmt must be 'csv' or 'json'")
    options = CSV_DIALECT if fmt == "csv" else {"ignoreNullFields": "false"}
    df = csv_values(df) if fmt == "csv" else df
    return write_named_shards(df, dest, stem, f".{fmt}" if suffix is None else suffix, fmt=fmt, options=options, num_shards=num_shards)


# Entry points over a landing-zone table folder ---------------------------------------


def export_contact_table_csv(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """The contact table exported as CSV and read back with the same dialect."""
    book = landing_table(spark, tables_dir, "contact_book")
    dest = dest or new_work_dir(spark, "contact-book-csv")
    export_table(book, dest, "csv")
    return read_csv_export(spark, dest, book.schema)


def export_contact_table_json(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """The contact table exported as JSON lines and read back."""
    book = landing_table(spark, tables_dir, "contact_book")
    dest = dest or new_work_dir(spark, "contact-book-json")
    export_table(book, dest, "json")
    return read_json_export(spark, dest, book.schema)


def export_contact_table_named_shards(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """The contact table as ``contact_book-SSSSS-of-NNNNN.csv`` shards, read back with file names."""
    book = landing_table(spark, tables_dir, "contact_book")
    dest = dest or new_work_dir(spark, "contact-book-shards")
    export_table_shards(book, dest, "contact_book", ".csv")
    return read_csv_export(spark, dest, book.schema, with_file_name=True)


def write_contact_b_named_shards(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Variant B contact lines written as ``contacts_b-SSSSS-of-NNNNN.csv`` text shards."""
    lines = landing_table(spark, tables_dir, "contact_lines")
    values = lines.filter(F.col("file_path").startswith("landing/contacts/b/")).select("value")
    dest = dest or new_work_dir(spark, "contacts-b-shards")
    write_named_shards(values, dest, "contacts_b", ".csv")
    return spark.read.text(dest).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


# DuckDB statement of what the contact exports read back to.
CONTACT_BOOK_ROWS_SQL = "SELECT first_name, second_name, number, city, state, country FROM contact_book"
