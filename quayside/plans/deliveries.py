"""Daily loads of contact files that are delivered again and again.

A landing is what one file path brought at one time. Each run takes in the
landings that no earlier run did, and the latest landing of a file replaces
all that the file gave before, even if it brings fewer lines or none. So it
makes no difference how many runs there are, or when.

Three tables change in turn: the rejected lines, the contacts, and last the
record of loaded landings. A run that fails before the record is written is
done again by the next one, with the same result. Files that are new are
appended; only when a file comes again are the tables written anew.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.fs import HadoopFS
from quayside.operators.delimited import HEADER, OK
from quayside.plans.contacts import CONTACT_FOLDERS, CONTACTS_A, CONTACTS_B, LAYOUTS, classify_contact_file_lines
from quayside.sinks.tables import append_table, replace_table, table_exists, written_aside

LANDING = ["file_path", "landed_at"]
LOG = logging.getLogger("quayside.deliveries")


def latest_landings(landings: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """The latest of ``landings`` for each file, unless one at least as late is ``loaded``."""
    latest = landings.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    if loaded is None:
        return latest
    known = loaded.groupBy("file_path").agg(F.max("landed_at").alias("known"))
    return latest.join(known, "file_path", "left").where(F.col("known").isNull() | (F.col("landed_at") > F.col("known"))).drop("known")


def replace_files(spark: SparkSession, rows: DataFrame, files: DataFrame, name: str) -> None:
    """Make ``rows`` all that table ``name`` holds of ``files``; other files keep their rows."""
    if not table_exists(spark, name):
        replace_table(spark, rows, name)
        return
    held, paths = spark.table(name), files.select("file_path")
    if held.join(paths, "file_path", "left_semi").isEmpty():
        append_table(spark, rows, name)
    else:
        kept = held.join(paths, "file_path", "left_anti").select(*held.columns)
        replace_table(spark, kept.unionByName(rows), name)


def load_deliveries(spark: SparkSession, lines: DataFrame, target: str, quarantine: str | None = None) -> int:
    """Bring ``target`` up to date with the landings among ``lines``; returns how many files changed.

    ``lines`` are captured lines of both contact variants (``file_path``,
    ``line_no``, ``landed_at``, ``value``), with or without those of earlier
    runs. Rows that agree in the first three are copies and count once; lines
    outside the variants' folders are left out. Rejected lines go to
    ``quarantine`` (default ``<target>_quarantine``), loaded landings to
    ``<target>_landings``.
    """
    record, quarantine = f"{target}_landings", quarantine or f"{target}_quarantine"
    of_contacts = F.col("file_path").startswith(CONTACT_FOLDERS["a"]) | F.col("file_path").startswith(CONTACT_FOLDERS["b"])
    lines = lines.where(of_contacts)
    landings, loaded = lines.select(*LANDING).distinct(), None
    if table_exists(spark, record):
        loaded = spark.table(record)
        landings = landings.join(loaded, LANDING, "left_anti")
    # Both are written first: the steps below must agree on them, and their size tells Spark how to join.
    new, new_folder = written_aside(landings, "new-landings")
    files, files_folder = written_aside(latest_landings(new, loaded), "changed-files")
    changed = files.count()
    if changed:
        fresh = lines.join(files, LANDING, "left_semi").dropDuplicates([*LANDING, "line_no"])
        read = classify_contact_file_lines(fresh).withColumnsRenamed(dict(zip(CONTACTS_A.names, CONTACTS_B.names)))
        rejected = read.where(~F.col("status").isin(OK, HEADER)).select("file_path", "line_no", "landed_at", "value", F.col("status").alias("reason"))
        replace_files(spark, rejected, files, quarantine)
        replace_files(spark, read.where(F.col("status") == OK).select("file_path", "line_no", "landed_at", *CONTACTS_B.names), files, target)
    if loaded is None:
        replace_table(spark, new, record)
    elif not new.isEmpty():
        append_table(spark, new, record)
    for folder in (new_folder, files_folder):
        HadoopFS(spark, folder).delete_own(folder)
    LOG.info("%s: %d files brought up to date", target, changed)
    return changed


def _delivered_sql() -> str:
    from quayside.functions.fields import SPLIT_FIELDS_DUCKDB
    from quayside.functions.integers import PARSE_LONG_DUCKDB

    phone = PARSE_LONG_DUCKDB.format(t="f[3]")
    a, b = (f"(starts_with(file_path, '{CONTACT_FOLDERS[v]}') AND NOT contains(value, '{LAYOUTS[v].header}'))" for v in "ab")
    return f"""
WITH latest AS (SELECT file_path, max(landed_at) AS landed_at FROM contact_lines GROUP BY file_path),
own AS (
    SELECT DISTINCT ON (file_path, line_no) file_path, line_no, landed_at, value, {SPLIT_FIELDS_DUCKDB.format(v="value")} AS f
    FROM contact_lines JOIN latest USING (file_path, landed_at)
)
SELECT file_path, line_no, landed_at, f[1] AS first_name, f[2] AS second_name, {phone} AS number, f[4] AS city, f[5] AS state, f[6] AS country
FROM own WHERE ({a} OR {b}) AND len(f) <= 6 AND (f[3] IS NULL OR {phone} IS NOT NULL)"""


#: DuckDB statement of the contacts after any runs that took in all landings.
DELIVERED_CONTACTS_SQL = _delivered_sql()
