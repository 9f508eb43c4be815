"""The landing-zone table folder.

Captured line tables and warehouse extracts sit as one Parquet dataset per
table name in a folder (``<folder>/<name>.parquet``). Entry points that take
such a folder read their inputs through ``landing_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def landing_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
