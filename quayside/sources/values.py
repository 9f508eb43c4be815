"""Datasets from in-memory values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def from_values(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    """A ``value string`` DataFrame with one row per value, empty strings kept.

    For small, driver-side lists (configuration, fixtures); data that grows
    belongs in files or tables.
    """
    return spark.createDataFrame([(v,) for v in values], "value string")
