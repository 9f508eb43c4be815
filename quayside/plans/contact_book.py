"""The contact table as the landed contact files should make it.

Contact files of both header variants land again and again. From their lines
these jobs keep one contact table up to date (``merge_contacts``), check a table
against the files (``reconcile_contacts``), and keep what a phone number's
contact was over time (``contact_history_of``). Lines are read by the loader's
rules, see ``quayside.plans.contacts``; both variants fill the same six columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.delimited import HEADER, OK, DelimitedLayout, classify_lines
from quayside.operators.merge import count_differences, merge_into_table, newest_by
from quayside.plans.contacts import CONTACT_FOLDERS, CONTACTS_B, LAYOUTS, QUARANTINE_SCHEMA
from quayside.session import unique_name
from quayside.sinks.tables import replace_table
from quayside.sources.landing import landing_table

NO_NUMBER = "no_number"
#: What makes a landed line newer than another of the same phone number.
NEWEST = ["landed_at", "file_path", "line_no"]
LOG = logging.getLogger("quayside.contacts")


def landed_contacts(lines: DataFrame) -> DataFrame:
    """``lines`` of both variants with ``status`` and the six contact columns.

    ``status`` is ``header``, ``ok``, a reason to reject the line, or
    ``no_number`` for a sound line without a phone number.
    """
    own = lines.select("file_path", "line_no", "landed_at", "value")
    of = {v: F.col("file_path").startswith(folder) for v, folder in CONTACT_FOLDERS.items()}
    headers = [of[v] & F.col("value").contains(layout.header) for v, layout in LAYOUTS.items()]
    read = classify_lines(own.where(of["a"] | of["b"]), DelimitedLayout(header=None, schema=CONTACTS_B.schema))
    status = F.when(headers[0] | headers[1], HEADER).when((F.col("status") == OK) & F.col("number").isNull(), NO_NUMBER)
    return read.withColumn("status", status.otherwise(F.col("status")))


def numbered_contacts(read: DataFrame) -> DataFrame:
    """The accepted lines that have a phone number, without their text."""
    return read.where(F.col("status") == OK).drop("status", "value")


def _quarantine(spark: SparkSession, read: DataFrame, name: str) -> None:
    rejected = read.where(~F.col("status").isin(HEADER, OK)).select("file_path", "line_no", "value", F.col("status").alias("reason"))
    replace_table(spark, rejected, name, QUARANTINE_SCHEMA)


def merge_contacts(spark: SparkSession, lines: DataFrame, target: str, quarantine: str | None = None) -> None:
    """Bring the contact table ``target`` up to date with landed ``lines``.

    The newest line of a phone number replaces the table's rows of that number,
    or is added. Rejected lines, and those without a number, are the rows of
    ``quarantine`` (default ``<target>_quarantine``) afterwards.
    """
    read = landed_contacts(lines)
    _quarantine(spark, read, quarantine or f"{target}_quarantine")
    newest = newest_by(numbered_contacts(read), ["number"], NEWEST)
    merge_into_table(spark, newest.select(*CONTACTS_B.names), target, "number")
    LOG.info("merged landed contacts into %s", target)


def reconcile_contacts(book: DataFrame, lines: DataFrame, variant: str = "b") -> DataFrame:
    """Contacts that the table ``book`` and the accepted ``lines`` of one variant hold unequally often.

    ``table_rows`` and ``file_rows`` tell how often each has them.
    """
    read = classify_lines(lines.where(F.col("file_path").startswith(CONTACT_FOLDERS[variant])).select("value"), LAYOUTS[variant])
    accepted = read.where(F.col("status") == OK).select(*LAYOUTS[variant].names).toDF(*CONTACTS_B.names)
    return count_differences(book.select(*CONTACTS_B.names), accepted, "table_rows", "file_rows")


def contact_history_of(contacts: DataFrame) -> DataFrame:
    """What each phone number's contact was, ``valid_from`` when and ``valid_to`` when (NULL: still).

    ``contacts`` are rows of ``numbered_contacts``. Of those that landed
    together the last one counts. Landings that change nothing add no version.
    """
    state = F.struct(*[c for c in CONTACTS_B.names if c != "number"])
    landings = newest_by(contacts, ["number", "landed_at"], ["file_path", "line_no"]).withColumn("state", state)
    in_time = Window.partitionBy("number").orderBy("landed_at")
    first = F.row_number().over(in_time) == 1
    changes = landings.withColumn("changed", first | ~F.col("state").eqNullSafe(F.lag("state").over(in_time))).where("changed")
    ends = F.lead("landed_at").over(in_time)
    return changes.select("number", F.col("landed_at").alias("valid_from"), ends.alias("valid_to"), "state.*")


# Entry points over a landing-zone table folder -------------------------------------


def reconcile_contact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts that the contact table and the variant B files hold unequally often."""
    return reconcile_contacts(landing_table(spark, tables_dir, "contact_book"), landing_table(spark, tables_dir, "contact_lines"))


def contact_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes the history of all landed contacts to a table, rejected lines to its quarantine; returns the table."""
    target = target or unique_name("contact_history")
    read = landed_contacts(landing_table(spark, tables_dir, "contact_lines"))
    _quarantine(spark, read, f"{target}_quarantine")
    replace_table(spark, contact_history_of(numbered_contacts(read)), target)
    return spark.table(target)


# DuckDB statements of what the jobs return, over the captured tables.


def _book_sql() -> tuple[str, str, str]:
    from quayside.functions.fields import SPLIT_FIELDS_DUCKDB
    from quayside.functions.integers import PARSE_LONG_DUCKDB
    from quayside.plans.contacts import LOADED_CONTACTS_B_SQL

    phone = PARSE_LONG_DUCKDB.format(t="f[3]")
    a, b = (f"(starts_with(file_path, '{CONTACT_FOLDERS[v]}') AND NOT contains(value, '{LAYOUTS[v].header}'))" for v in "ab")
    numbered = f"""
SELECT file_path, line_no, landed_at, f[1] AS first_name, f[2] AS second_name, {phone} AS number, f[4] AS city, f[5] AS state, f[6] AS country
FROM (SELECT *, {SPLIT_FIELDS_DUCKDB.format(v="value")} AS f FROM contact_lines WHERE {a} OR {b})
WHERE len(f) <= 6 AND {phone} IS NOT NULL"""
    names = ", ".join(CONTACTS_B.names)
    differences = f"""
SELECT {names}, CAST(sum(t) AS BIGINT) AS table_rows, CAST(sum(f) AS BIGINT) AS file_rows
FROM (SELECT {names}, 1 AS t, 0 AS f FROM contact_book UNION ALL SELECT *, 0, 1 FROM ({LOADED_CONTACTS_B_SQL}))
GROUP BY {names} HAVING sum(t) <> sum(f)"""
    history = f"""
WITH landed AS (
    SELECT DISTINCT ON (number, landed_at) * FROM ({numbered}) ORDER BY number, landed_at, file_path DESC, line_no DESC
), marked AS (
    SELECT *, {{'a': first_name, 'b': second_name, 'c': city, 'd': state, 'e': country}} AS s,
           lag(s) OVER w AS before, row_number() OVER w AS place
    FROM landed WINDOW w AS (PARTITION BY number ORDER BY landed_at)
)
SELECT number, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY number ORDER BY landed_at) AS valid_to,
       first_name, second_name, city, state, country
FROM marked WHERE place = 1 OR s IS DISTINCT FROM before"""
    return numbered, differences, history


NUMBERED_CONTACTS_SQL, CONTACT_DIFFERENCES_SQL, CONTACT_HISTORY_SQL = _book_sql()

#: The contact table after a merge of all landed lines into the rows of contact_book.
MERGED_CONTACTS_SQL = f"""
WITH newest AS (
    SELECT DISTINCT ON (number) * FROM ({NUMBERED_CONTACTS_SQL}) ORDER BY number, landed_at DESC, file_path DESC, line_no DESC
)
SELECT {", ".join(CONTACTS_B.names)} FROM newest
UNION ALL
SELECT {", ".join(CONTACTS_B.names)} FROM contact_book WHERE number IS NULL OR number NOT IN (SELECT number FROM newest)
"""
