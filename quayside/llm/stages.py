"""Intermediate tables written once in the shared work folder and read again.

A written table cuts the lineage: when an executor is lost, Spark reads the
files instead of computing the steps before them anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import new_work_dir

#: The characters that part words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` after writing it as Parquet to a fresh folder that all executors share."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def sampled(df: DataFrame, key: str, n: int) -> DataFrame:
    """At most ``n`` rows of ``df``, those whose ``key`` has the lowest hashes.

    Rows that can't be among them are left out first, so what the tasks hand
    on to pick from doesn't grow with their number.
    """
    share = 1.2 * n / max(df.count(), 1) + 1e-9
    place = F.xxhash64(key)
    likely = df if share >= 0.9 else df.where(place < F.lit(int(share * 2**64) - 2**63))
    return likely.orderBy(place).limit(n)
