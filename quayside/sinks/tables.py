"""Named-table sinks with the three write dispositions of a loader.

* ``create_table_if_needed``: the table is created from the declared schema
  (never inferred from the data) when missing, then rows are appended.
* ``append_table``: rows are added; nothing is deduplicated.
* ``replace_table``: all rows are replaced so that a rerun gives the same
  table, and a failed run keeps the old rows. The new rows go to a folder of
  their own in the table's format; then the table is pointed at it, which is
  one change in the catalog. So the name always resolves, and format, comment
  and properties stay. The replaced rows stay as an earlier version, see
  ``quayside.sinks.versions``. One writer per table is assumed.

A table can be partitioned. Its partitions are then found by listing its folder,
not kept in the catalog, so that one change of the folder replaces them all.

Rows are cast to the declared schema by name before writing.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.fs import HadoopFS
from quayside.session import new_work_dir
from quayside.sinks import versions
from quayside.sinks.versions import describe, quoted

LOG = logging.getLogger("quayside.tables")

#: Characters of a text that can name a folder as they are.
PARTITION_TEXT = 50


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name.replace("`", ""))


def conform(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    """Columns of ``schema`` in its order, cast to its types."""
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _same_columns(rows: list[str], held: list[str], name: str) -> None:
    if sorted(map(str.lower, rows)) != sorted(map(str.lower, held)):
        raise ValueError(f"the rows have columns {rows}, table {name} has {held}")


def _in_order_of(held: T.StructType, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as table ``name`` holds them; its columns must be the same."""
    _same_columns(rows.columns, held.fieldNames(), name)
    return conform(rows, held)


def partition_text(value: Column) -> Column:
    """A text that names the partition of ``value``, different for every text, the empty one and NULL.

    Spark files the empty string under NULL, so such a text goes to the
    partition column and the value itself stays a column of the rows. Long
    values are named by their digest.
    """
    text = F.when(F.length(value) <= PARTITION_TEXT, F.concat(F.lit("="), value)).otherwise(F.sha2(value, 256))
    return F.when(value.isNull(), F.lit("null")).otherwise(text)


def create_table(
    spark: SparkSession, name: str, schema: T.StructType, fmt: str | None = None, partition_by: list[str] | None = None
) -> None:
    """Create an empty managed table ``name`` with exactly ``schema``, partitioned by the columns ``partition_by``.

    Its rows go to a folder with a number, so nothing stands in the way of the
    name when the table is dropped.
    """
    plain = name.replace("`", "")
    fmt = fmt or spark.conf.get("spark.sql.sources.default")
    if partition_by:
        setting = "spark.sql.hive.manageFilesourcePartitions"
        before = spark.conf.get(setting)
        spark.conf.set(setting, "false")
        try:
            spark.createDataFrame([], schema).write.format(fmt).partitionBy(*partition_by).saveAsTable(plain)
        finally:
            spark.conf.set(setting, before)
    else:
        spark.catalog.createTable(plain, source=fmt, schema=schema)
    made = describe(spark, name)["location"]
    folder = versions.new_folder(spark, name, made, has_rows=False)
    files = HadoopFS(spark, folder)
    files.mkdirs(folder)
    versions.point(spark, name, folder)
    files.delete_own(made)


def create_table_if_needed(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType, fmt: str | None = None) -> None:
    """Append ``df`` to ``name``, creating the table from ``schema`` when missing."""
    if not table_exists(spark, name):
        create_table(spark, name, schema, fmt)
    # insertInto goes by position, so the rows take the table's column order.
    rows = _in_order_of(spark.table(name).schema, conform(df, schema), name)
    _by_partition(rows, describe(spark, name).get("partition_columns")).write.insertInto(quoted(name))


def ready_to_append(spark: SparkSession, name: str, schema: T.StructType, fmt: str | None = None) -> None:
    """Create ``name`` if missing, or fail if it can't take rows of ``schema``: before anything is written elsewhere."""
    if table_exists(spark, name):
        _same_columns(schema.fieldNames(), spark.table(name).columns, name)
    else:
        create_table(spark, name, schema, fmt)


def append_table(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType | None = None, fmt: str | None = None) -> None:
    """Add the rows of ``df`` to ``name`` without deduplicating them."""
    if schema is None:
        if not table_exists(spark, name):
            raise ValueError(f"table {name} does not exist and no schema was declared")
        schema = spark.table(name).schema
    create_table_if_needed(spark, df, name, schema, fmt)


def _by_partition(rows: DataFrame, columns: list[str] | None) -> DataFrame:
    """``rows`` dealt so that each partition gets few files; a partition with many rows is split.

    An empty text in a partition column fails, as it would come back as NULL.
    """
    if not columns:
        return rows
    refused = {c: F.raise_error(F.lit(f"an empty {c} can't name a partition; see partition_text")).cast("string") for c in columns if isinstance(rows.schema[c].dataType, T.StringType)}
    checked = rows.select(*[F.when(F.col(c) == "", refused[c]).otherwise(F.col(c)).alias(c) if c in refused else F.col(c) for c in rows.columns])
    return checked.hint("rebalance", *columns)


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    schema: T.StructType | None = None,
    fmt: str | None = None,
    partition_by: list[str] | None = None,
) -> str | None:
    """Replace every row of ``name`` with the rows of ``df``, keeping the old rows on failure.

    A missing table is created from ``schema`` (else from ``df``) in format
    ``fmt``, partitioned by ``partition_by``. Returns the folder of the replaced
    rows, if there were any; they are the table's newest earlier version.
    Tables whose partitions the catalog keeps are refused.
    """
    if not table_exists(spark, name):
        create_table(spark, name, schema or df.schema, fmt, partition_by)
        try:
            create_table_if_needed(spark, df, name, schema or df.schema)
        except BaseException:
            spark.sql(f"DROP TABLE {quoted(name)}")
            raise
        return None
    about = describe(spark, name)
    before, columns = about["location"].rstrip("/"), about.get("partition_columns") or []
    if columns and versions.catalog_keeps_partitions(spark, name):
        raise ValueError(f"the catalog keeps the partitions of partitioned table {name}; create it with create_table to replace its rows")
    rows = _by_partition(_in_order_of(spark.table(name).schema, conform(df, schema), name), columns)
    options = {k: v for k, v in about.get("storage_properties", {}).items() if k != "path"}
    folder = versions.new_folder(spark, name, before)
    try:
        rows.write.format(about["provider"]).options(**options).partitionBy(*columns).save(folder)
        versions.keep(spark, name, before)
    except BaseException:
        HadoopFS(spark, folder).delete_own(folder)
        raise
    versions.point(spark, name, folder)
    LOG.info("replaced the rows of %s; the old ones are in %s", name, before)
    return before


def written_aside(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``df`` after writing it to a fresh shared folder, and that folder.

    For rows that are published after others: if those fail, nothing of these is
    seen, and publishing them is a mere copy.
    """
    folder = new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder), folder
