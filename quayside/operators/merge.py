"""Keeping a table up to date by key, and comparing tables as bags of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sinks.tables import replace_table


def newest_by(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row for each ``key``: that with the greatest ``order`` columns, compared one after the other.

    Rows that tie in all of them are told apart by their other columns, so
    reruns agree. One aggregation with a partial step on each task; no group is
    gathered or sorted, however many rows a key has.
    """
    rest = [c for c in rows.columns if c not in key and c not in order]
    newest = rows.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("newest"))
    return newest.select(*[c if c in key else F.col(f"newest.{c}").alias(c) for c in rows.columns])


def merge_into_table(spark: SparkSession, rows: DataFrame, target: str, key: str) -> None:
    """Replace the rows of ``target`` that share a ``key`` with ``rows``, and add those with new keys.

    ``rows`` has each key once and no NULL key. Rows of the target whose key is
    NULL or isn't among them stay, repeats included. The new table is published
    in one step: a failed merge keeps the old rows, and merging again changes
    nothing.
    """
    held = spark.table(target)
    # Rows without a key match nothing; the join would send them all to one task.
    kept = held.where(F.col(key).isNotNull()).join(rows.select(key), key, "left_anti").select(*held.columns)
    replace_table(spark, held.where(F.col(key).isNull()).unionByName(kept).unionByName(rows.select(*held.columns)), target)


def count_differences(left: DataFrame, right: DataFrame, left_name: str = "left_rows", right_name: str = "right_rows") -> DataFrame:
    """Rows that one side has more often than the other, with how often each has them.

    The two have the same columns. NULL equals NULL here. Each side is counted
    on its tasks first, so a row repeated millions of times costs one row.
    """
    sides = left.select("*", F.lit(1).alias("__side")).unionByName(right.select("*", F.lit(0).alias("__side")))
    of = lambda side: F.count(F.when(F.col("__side") == side, 1))
    counted = sides.groupBy(*left.columns).agg(of(1).alias(left_name), of(0).alias(right_name))
    return counted.where(F.col(left_name) != F.col(right_name))
