"""Loading an inbox where contact and transaction files lie side by side.

The first line of a file tells its kind. Each kind has a table of its own,
loaded by that kind's rules; files of no known kind, packed files that can't
be unpacked among them, are reported and do no harm to the others.

Only the first line of ordinary files is read to tell their kind. Packed files
are unpacked once to see that they can be. The lines are then written to the
shared folder with their kind, so that all tables and the report rest on the
same reading of the inbox.
"""

from __future__ import annotations

import gzip
import logging
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.fs import HadoopFS, pyarrow_uri
from quayside.operators.delimited import HEADER, OK, classify_lines
from quayside.plans.contacts import LAYOUTS, QUARANTINE_SCHEMA, load_lines
from quayside.plans.transactions import TXN_HEADER, classify_transactions, load_transactions
from quayside.sinks.tables import replace_table, written_aside
from quayside.sources.lines import as_line_records, iter_file_lines, listed_files, read_listed_lines

#: Header text by kind, in the order in which a first line is tested for them.
KINDS = {"contacts_a": LAYOUTS["a"].header, "contacts_b": LAYOUTS["b"].header, "transactions": TXN_HEADER}
UNKNOWN = "unknown"
LOG = logging.getLogger("quayside.inbox")


def kind_of(line: bytes | None) -> str:
    """The kind of a file that begins with ``line``."""
    return next((kind for kind, header in KINDS.items() if line and header.encode() in line), UNKNOWN)


def _first_line(store, path: str, packed: bool) -> tuple[bytes | None, bool]:
    """A file's first line, if it has any, and whether the file can be read."""
    if packed:
        try:
            with store.open_input_stream(path, compression=None) as f, gzip.GzipFile(fileobj=f) as unpacked:
                while unpacked.read(1 << 20):
                    pass
        except (OSError, EOFError, zlib.error):
            return None, False
    with (store.open_input_stream(path, compression=None) if packed else store.open_input_file(path)) as f:
        return next(iter_file_lines(f, packed, 0, 0), None), True


def file_kinds(spark: SparkSession, root_q: str) -> DataFrame:
    """``path``, ``size``, ``kind`` and ``readable`` of every file below a folder."""
    uri = pyarrow_uri(root_q)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        store, base = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            heads = [_first_line(store, f"{base.rstrip('/')}/{p}", p.endswith(".gz")) for p in batch.column("path").to_pylist()]
            columns = [pa.array([kind_of(line) for line, _ in heads], pa.string()), pa.array([r for _, r in heads], pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=["path", "size", "kind", "readable"])

    files = listed_files(spark, root_q).repartition(spark.sparkContext.defaultParallelism)
    return files.mapInArrow(run, "path string, size long, kind string, readable boolean")


def _line_statuses(lines: DataFrame) -> DataFrame:
    """``file_path`` and ``status`` of every line under its kind's rules; lines of unknown files have none."""
    of = lambda kind: as_line_records(lines.where(F.col("kind") == kind))
    contacts = [classify_lines(of(f"contacts_{v}"), layout).select("file_path", "status") for v, layout in LAYOUTS.items()]
    paid = classify_transactions(of("transactions")).select("file_path", F.col("line_status").alias("status"))
    return contacts[0].unionAll(contacts[1]).unionAll(paid).unionAll(of(UNKNOWN).select("file_path", F.lit(None).cast("string")))


def load_mixed_inbox(spark: SparkSession, folder: str, target: str, as_of=None) -> DataFrame:
    """Load every file below ``folder`` into the table of its kind; returns the report, a row per file.

    The rows of ``<target>_contacts_a``, ``<target>_contacts_b`` and
    ``<target>_transactions`` are replaced. Rejected lines go to
    ``<table>_quarantine``, those of unknown files to
    ``<target>_unknown_quarantine``. The report is table ``<target>_files``:
    ``lines`` of a file are its ``headers``, ``accepted`` and ``rejected`` ones.
    """
    root_q = HadoopFS(spark, folder).qualify(folder).rstrip("/")
    files, files_folder = written_aside(file_kinds(spark, root_q), "inbox-files")
    read = read_listed_lines(spark, root_q, files.where("readable").select("path", "size"))
    kinds = files.select(F.col("path").alias("file_path"), "kind")
    lines, lines_folder = written_aside(read.join(kinds, "file_path"), "inbox-lines")

    for variant, layout in LAYOUTS.items():
        load_lines(spark, lines.where(F.col("kind") == f"contacts_{variant}"), layout, f"{target}_contacts_{variant}")
    load_transactions(spark, lines.where(F.col("kind") == "transactions"), f"{target}_transactions", as_of=as_of)
    unknown = as_line_records(lines.where(F.col("kind") == UNKNOWN)).withColumn("reason", F.lit("unknown_file"))
    replace_table(spark, unknown, f"{target}_unknown_quarantine", QUARANTINE_SCHEMA)

    n = lambda condition: F.count(F.when(condition, 1))
    counts = _line_statuses(lines).groupBy("file_path").agg(
        F.count("*").alias("lines"), n(F.col("status") == HEADER).alias("headers"), n(F.col("status") == OK).alias("accepted")
    )
    counted = kinds.join(counts, "file_path", "left").na.fill(0, ["lines", "headers", "accepted"])
    replace_table(spark, counted.withColumn("rejected", F.expr("lines - headers - accepted")), f"{target}_files")
    for made in (files_folder, lines_folder):
        HadoopFS(spark, made).delete_own(made)
    LOG.info("loaded %s by kind into tables %s_*", folder, target)
    return spark.table(f"{target}_files")
