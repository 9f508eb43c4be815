"""Landing-zone checks over captured line tables.

Files sometimes land twice: the same file path arrives again later with the
same lines. Loads keep every line, so a file that landed twice is loaded
twice; ``repeated_landings`` lists such files so a team can decide whether
to reload. A line has landed again when the same (file, line number)
appears with more than one landing time; lines repeated within one landing
are not re-landings, and a large file whose lines carry different landing
times is not mistaken for many copies. The first grouping is keyed by file
and line number, so even a file holding a third of all lines spreads evenly
over the shuffle; the second is a partial aggregation per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.landing import landing_table


def repeated_landings_of(lines: DataFrame) -> DataFrame:
    """Files with lines that landed more than once.

    Columns: ``file_path``, ``copies`` (the most landings of any of its
    lines), ``relanded_lines`` (line numbers that landed more than once),
    ``first_landed_at`` and ``last_landed_at``.
    """
    per_line = lines.groupBy("file_path", "line_no").agg(
        F.count_distinct("landed_at").alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    per_file = per_line.groupBy("file_path").agg(
        F.max("landings").alias("copies"),
        F.count(F.when(F.col("landings") > 1, 1)).alias("relanded_lines"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    return per_file.filter(F.col("copies") > 1)


def repeated_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction and contact files that landed more than once, with the table they belong to."""
    parts = [
        repeated_landings_of(landing_table(spark, tables_dir, name)).select(F.lit(name).alias("source"), "*")
        for name in ("txn_lines", "contact_lines")
    ]
    return parts[0].unionByName(parts[1])


# DuckDB statement of what repeated_landings returns.
REPEATED_LANDINGS_SQL = """
WITH l AS (
    SELECT 'txn_lines' AS source, file_path, line_no, landed_at FROM txn_lines
    UNION ALL
    SELECT 'contact_lines' AS source, file_path, line_no, landed_at FROM contact_lines
), per_line AS (
    SELECT source, file_path, line_no, count(DISTINCT landed_at) AS landings,
           min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM l GROUP BY source, file_path, line_no
)
SELECT source, file_path, max(landings) AS copies, count(*) FILTER (WHERE landings > 1) AS relanded_lines,
       min(first_landed_at) AS first_landed_at, max(last_landed_at) AS last_landed_at
FROM per_line GROUP BY source, file_path HAVING max(landings) > 1
"""
