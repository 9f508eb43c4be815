"""Named-table scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of the table ``name`` as stored.

    The scan is lazy; filters and column selections applied later are
    pushed into it by Catalyst.
    """
    return spark.read.table(name)
