"""File sinks.

Destinations are folders. Existing content of a destination is kept unless
the caller asks for ``mode="overwrite"``, because several jobs may share one
folder. Spark names its part files itself; ``write_named_shards`` renames
them afterwards to ``<stem>-SSSSS-of-NNNNN<suffix>`` for readers that expect
those names. Renames are cheap metadata operations on HDFS-like stores but
copies on object stores.

CSV exports use one stated dialect so they read back to exactly the rows
written (see ``CSV_DIALECT``): a header line, ``"`` for quoting and for
escaping quotes by doubling, an unquoted empty field for NULL and a quoted
empty field for the empty string, blanks kept, and multi-line reading so
values holding line breaks survive.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.fs import HadoopFS

CSV_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Spark's reader would turn both an unquoted empty field and a quoted one
# into NULL when nullValue is empty. Quoted empty fields are therefore read
# as U+FFFF, a Unicode noncharacter reserved for such internal use, and
# mapped back to the empty string. Values that consist of that character alone
# are written with one more of it.
_EMPTY_SENTINEL = "\uffff"
_CSV_READ_OPTIONS = {**CSV_DIALECT, "emptyValue": _EMPTY_SENTINEL, "multiLine": "true", "mode": "FAILFAST"}


_BOM = "\ufeff"


def _keep_first_mark(value: Column, max_records_per_file: int | None = None) -> Column:
    """``value`` with a leading byte-order mark doubled where the row comes first in its file.

    Readers drop such a mark at the start of a file, so one of the two stays.
    """
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    first = row % max_records_per_file == 0 if max_records_per_file else row == 0
    return F.when(first & value.startswith(_BOM), F.concat(F.lit(_BOM), value)).otherwise(value)


def write_lines(
    df: DataFrame,
    dest: str,
    value_col: str = "value",
    mode: str = "append",
    compression: str | None = None,
    max_records_per_file: int | None = None,
) -> None:
    """Write ``value_col`` (string or binary) as one line per row into ``dest``.

    NULL values become blank lines. Bytes are written as they are. One file
    is written per task (input split), capped at ``max_records_per_file``.
    """
    lines = df.select(F.coalesce(F.col(value_col).cast("string"), F.lit("")).alias("value"))
    writer = lines.select(_keep_first_mark(F.col("value"), max_records_per_file).alias("value")).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.text(dest)


def _only_sentinels(value: Column) -> Column:
    return value.startswith(_EMPTY_SENTINEL) & (F.rtrim(value, F.lit(_EMPTY_SENTINEL)) == "")


def csv_values(df: DataFrame) -> DataFrame:
    """``df`` as ``write_csv`` writes it, so that ``read_csv_export`` gives every text back."""
    longer = lambda c: F.when(_only_sentinels(F.col(f"`{c}`")), F.concat(F.col(f"`{c}`"), F.lit(_EMPTY_SENTINEL))).otherwise(F.col(f"`{c}`")).alias(c)
    return df.select(*[longer(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema])


def write_csv(df: DataFrame, dest: str, mode: str = "append", max_records_per_file: int | None = None) -> None:
    """Write ``df`` as CSV files in ``CSV_DIALECT``.

    A NULL in a table of one column would be a blank line, which readers skip,
    so it fails the write.
    """
    if len(df.columns) == 1:
        only = df.schema[0]
        refused = F.raise_error(F.lit(f"CSV can't hold a NULL of the only column, {only.name}")).cast(only.dataType)
        df = df.select(F.coalesce(F.col(f"`{only.name}`"), refused).alias(only.name))
    writer = csv_values(df).write.mode(mode).options(**CSV_DIALECT)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.csv(dest)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType, with_file_name: bool = False) -> DataFrame:
    """Read CSV files written by ``write_csv`` back with their schema.

    ``with_file_name`` adds the base name of each row's file as ``file_name``.
    """
    raw = spark.read.options(**_CSV_READ_OPTIONS).schema(schema).csv(path)
    return raw.select(
        *([F.col("_metadata.file_name").alias("file_name")] if with_file_name else []),
        *[
            F.when(_only_sentinels(F.col(f.name)), F.substring(F.col(f.name), 2, 1 << 30)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ],
    )


def write_json(df: DataFrame, dest: str, mode: str = "append") -> None:
    """Write ``df`` as JSON lines; NULL columns are left out, binary is base64."""
    df.write.mode(mode).json(dest)


def read_json_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def shard_name(stem: str, index: int, total: int, suffix: str) -> str:
    return f"{stem}-{index:05d}-of-{total:05d}{suffix}"


def write_named_shards(
    df: DataFrame,
    dest: str,
    stem: str,
    suffix: str = "",
    fmt: str = "text",
    options: dict | None = None,
    num_shards: int | None = None,
) -> list[str]:
    """Write ``df`` into ``dest`` as files named ``stem-SSSSS-of-NNNNN suffix``.

    By default there is one shard per task that holds rows. ``num_shards``
    asks for that many files (fewer when there are fewer rows); it costs a
    round-robin shuffle, so it is only done when asked.

    Spark writes into a fresh folder inside ``dest``; the finished part files
    are then renamed into ``dest`` in name order and the folder is removed.
    Fails before writing when shards of the same stem already exist.
    Returns the shard names.
    """
    spark = df.sparkSession
    hfs = HadoopFS(spark, dest)
    prefix = f"{stem}-"
    if any(n.startswith(prefix) and n.endswith(suffix) and "-of-" in n for n in hfs.list_names(dest)):
        raise FileExistsError(f"{dest} already holds shards named {stem}-*{suffix}")
    staging = f"{dest.rstrip('/')}/_shards-{uuid.uuid4().hex[:12]}"
    if num_shards:
        df = df.repartition(num_shards)
    if fmt == "text":
        df = df.select(_keep_first_mark(F.col(df.columns[0])).alias(df.columns[0]))
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    try:
        writer.save(staging)
        sizes = {f.relative: f.size for f in hfs.list_files(staging) if f.relative.startswith("part-")}
        # A first task without rows leaves an empty file.
        parts = sorted(n for n in sizes if sizes[n]) or sorted(sizes)[:1]
        names = [shard_name(stem, i, len(parts), suffix) for i in range(len(parts))]
        # Renames are metadata calls (copies on object stores); run them side by side.
        moves = [(f"{staging}/{part}", f"{dest.rstrip('/')}/{name}") for part, name in zip(parts, names)]
        with ThreadPoolExecutor(max_workers=min(16, max(1, len(parts)))) as pool:
            moved = [(pool.submit(hfs.rename, *move), move[1]) for move in moves]
        failed = [m.exception() for m, _ in moved if m.exception()]
        if failed:
            # A set is whole or absent, so that the job can run again.
            for done, shard in moved:
                if not done.exception():
                    hfs.delete_own(shard)
            raise failed[0]
    finally:
        if hfs.exists(staging):
            hfs.delete_own(staging)
    return names
