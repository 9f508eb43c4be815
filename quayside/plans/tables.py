"""Table creation, post-load checks and line observation, as entry points over a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.observe import log_each_line, log_rows, sample_rows
from quayside.operators.profile import approx_distinct_by
from quayside.plans.protect import CONTACT_BOOK_SCHEMA
from quayside.session import unique_name
from quayside.sinks.tables import create_table_if_needed
from quayside.sources.landing import landing_table


def create_contact_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes the contact rows to a new table created from the declared schema."""
    target = target or unique_name("contact_book_copy")
    create_table_if_needed(spark, landing_table(spark, tables_dir, "contact_book"), target, CONTACT_BOOK_SCHEMA)
    return spark.table(target)


def approx_distinct_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct phone numbers per country value of the contact table."""
    book = landing_table(spark, tables_dir, "contact_book")
    return approx_distinct_by(book, "country", "number", out="phones")


def count_contact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured contact lines passed through while their count is observed."""
    out, _ = log_rows(landing_table(spark, tables_dir, "contact_lines"), name=unique_name("contact_lines"))
    return out


def log_contact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured contact lines passed through while each is logged at info level."""
    return log_each_line(landing_table(spark, tables_dir, "contact_lines"))


def sample_contact_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.01) -> DataFrame:
    """A Bernoulli sample of the captured contact lines (1% by default)."""
    return sample_rows(landing_table(spark, tables_dir, "contact_lines"), fraction)


# DuckDB statements of what the table queries return.
CONTACT_BOOK_ROWS_SQL = "SELECT first_name, second_name, number, city, state, country FROM contact_book"
CONTACT_LINES_ROWS_SQL = "SELECT file_path, line_no, value, landed_at FROM contact_lines"
