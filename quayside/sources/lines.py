"""Line readers.

Two kinds of line input exist:

* **Landed files** in a folder (plain or gzip-compressed text). A line is
  the file's bytes cut at LF, CR LF or a lone CR, a leading UTF-8 byte-order
  mark removed; a final line ending adds no line and an empty file has none.
  Line bytes are kept as they are, valid UTF-8 or not, so lines come back as
  ``binary``.
* **Line records**: a table that already holds one row per line
  (``file_path, line_no, value, landed_at``), as a line-capture step writes
  it. Jobs read it with ordinary Parquet scans.

Spark's text source reads ordinary files splittably inside the JVM, but its
file index always skips names that start with ``_`` or ``.`` (it takes them
for metadata). Landed files with such names still hold data, so they are
read by Arrow-batched Python tasks, split into byte ranges of
``spark.sql.files.maxPartitionBytes`` like ordinary files (gzip files, which
cannot be split, are one task each), and unioned in.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.fs import FileEntry, HadoopFS, pyarrow_uri
from quayside.sinks.tables import written_aside

LINE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line", T.BinaryType())]
)

_BOM = b"\xef\xbb\xbf"
_BATCH_ROWS = 8192


def read_line_records(spark: SparkSession, path: str) -> DataFrame:
    """A captured line table (Parquet) with the line-record schema."""
    return spark.read.parquet(path).select(*[f.name for f in LINE_RECORD_SCHEMA])


def as_line_records(lines: DataFrame) -> DataFrame:
    """Normalise line input to ``file_path, line_no, value``.

    Accepts captured line records or the ``file_path, line`` rows of
    ``read_lines`` (whose byte lines are taken as they are).
    """
    cols = lines.columns
    value = F.col("value") if "value" in cols else F.col("line").cast("string")
    file_path = F.col("file_path") if "file_path" in cols else F.lit(None).cast("string")
    line_no = F.col("line_no") if "line_no" in cols else F.lit(None).cast("bigint")
    return lines.select(file_path.alias("file_path"), line_no.alias("line_no"), value.alias("value"))


def stream_line_records(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Line records arriving as Parquet files in ``folder``, as a stream."""
    # By default files a week older than the newest one would be left out.
    reader = spark.readStream.schema(LINE_RECORD_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def is_hidden(relative: str) -> bool:
    """Whether a file is left to Python tasks, by its path below the landing folder.

    Spark's file index skips names that start with ``.`` or end in
    ``._COPYING_``, and most names that start with ``_``. It takes some of the
    latter, so the Spark scan leaves out all of them (``in_plain_sight``).
    """
    return any(name.startswith(("_", ".")) or name.endswith("._COPYING_") for name in relative.split("/"))


def in_plain_sight(spark: SparkSession, root_q: str) -> Column:
    """Whether no name below the landing folder on a row's path starts with ``_``."""
    root_uri = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root_q).toUri().toString().rstrip("/")
    return ~F.substring(F.col("_metadata.file_path"), len(root_uri) + 1, 1 << 30).contains("/_")


def relative_path(root_q: str) -> Column:
    # _metadata.file_path is a URI: percent-decode it ('+' is literal there,
    # so protect it from url_decode) and cut the root folder off. Most paths
    # hold no escapes, so the decoding is skipped for them.
    uri = F.col("_metadata.file_path")
    decoded = F.when(
        uri.contains("%"), F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))
    ).otherwise(uri)
    prefix = root_q.rstrip("/") + "/"
    return F.when(decoded.startswith(prefix), F.substring(decoded, len(prefix) + 1, 1 << 30)).otherwise(decoded)


def iter_file_lines(stream, gzipped: bool, start: int = 0, end: int | None = None) -> Iterator[bytes]:
    """Lines of one file object, streamed, with the module's line rules.

    With ``start``/``end`` (byte offsets of an uncompressed, seekable file)
    only the lines owned by that range are returned: a range skips the line
    that begins before or at ``start`` (unless ``start`` is 0) and reads
    every line starting up to and including ``end``. Adjacent ranges
    ``[a, b]``, ``[b, c]`` therefore return each line exactly once, as
    Hadoop's line reader splits files.
    """
    raw = gzip.GzipFile(fileobj=stream) if gzipped else stream
    if start:
        raw.seek(start)
    # latin-1 maps every byte to one code point and back, and newline=""
    # splits at LF, CR LF and CR while returning the endings untouched, so
    # byte offsets can be tracked.
    buffered = raw if hasattr(raw, "peek") else io.BufferedReader(raw)
    text = io.TextIOWrapper(buffered, encoding="latin-1", newline="")
    pos = start
    if start:
        pos += len(text.readline())
    while end is None or pos <= end:
        line = text.readline()
        if not line:
            break
        line_start = pos
        pos += len(line)
        if line.endswith("\r\n"):
            line = line[:-2]
        elif line.endswith(("\n", "\r")):
            line = line[:-1]
        data = line.encode("latin-1")
        if line_start == 0 and data.startswith(_BOM):
            data = data[len(_BOM):]
        yield data


def line_batches(store, path: str, relative: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    """``file_path`` and ``line`` of the lines in one byte range of a file."""
    gzipped = relative.endswith(".gz")
    with (store.open_input_stream(path, compression=None) if gzipped else store.open_input_file(path)) as f:
        lines = iter_file_lines(f, gzipped, start, None if gzipped else end)
        while some := list(islice(lines, _BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array([relative] * len(some), pa.string()), pa.array(some, pa.binary())], names=["file_path", "line"])


def _read_files_with_python(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        store, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            for path, start, end in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "end"))):
                yield from line_batches(store, f"{base.rstrip('/')}/{path}", path, start, end)

    return run


def byte_ranges(entry: FileEntry, split_bytes: int) -> list[tuple[int, int]]:
    """Ranges ``[start, end]`` covering a file; gzip files are one range."""
    if entry.relative.endswith(".gz") or entry.size <= split_bytes:
        return [(0, entry.size)]
    starts = list(range(0, entry.size, split_bytes))
    return [(a, min(a + split_bytes, entry.size)) for a in starts]


def _split_bytes(spark: SparkSession) -> int:
    value = spark.conf.get("spark.sql.files.maxPartitionBytes", "128m")
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30}
    value = value.strip().lower().rstrip("b")
    if value and value[-1] in units:
        return int(float(value[:-1]) * units[value[-1]])
    return int(value)


def _listing(root: str, recursive: bool, split_bytes: int = 0, chosen=is_hidden):
    """A task that lists folders: their folders and chosen files, or all chosen files below as byte ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        store, base = pafs.FileSystem.from_uri(root)
        base = base.rstrip("/")
        for batch in batches:
            for path, size in zip(batch.column("path").to_pylist(), batch.column("size").to_pylist()):
                if size is not None:
                    found = [(path, size)]
                else:
                    infos = store.get_file_info(pafs.FileSelector(f"{base}/{path}".rstrip("/"), recursive=recursive))
                    found = [(i.path[len(base) + 1 :], i.size if i.type == pafs.FileType.File else None) for i in infos]
                    found = [(p, n) for p, n in found if (not recursive if n is None else chosen(p))]
                ranges = [(p, n, a, b) for p, n in found for a, b in (byte_ranges(FileEntry(p, p, n, 0), split_bytes) if recursive else [(None, None)])]
                columns = list(zip(*ranges)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), *[pa.int64()] * 3))], names=["path", "size", "start", "end"])

    return run


def _ranges(spark: SparkSession, root_q: str, split_bytes: int, chosen) -> DataFrame:
    """``path``, ``size``, ``start`` and ``end`` of the byte ranges of all chosen files below a folder.

    One task lists the folder, others the folders in it with all that lies
    below, so the driver holds no list of files.
    """
    uri, schema = pyarrow_uri(root_q), "path string, size long, start long, end long"
    tasks = spark.sparkContext.defaultParallelism
    root = spark.range(0, 1, 1, 1).select(F.lit("").alias("path"), F.lit(None).cast("long").alias("size"))
    top = root.mapInArrow(_listing(uri, False, chosen=chosen), schema)
    return top.select("path", "size").repartition(tasks).mapInArrow(_listing(uri, True, split_bytes, chosen), schema)


def hidden_ranges(spark: SparkSession, root_q: str) -> DataFrame:
    """The byte ranges of all hidden files below a folder."""
    return _ranges(spark, root_q, _split_bytes(spark), is_hidden)


def listed_files(spark: SparkSession, root_q: str) -> DataFrame:
    """``path`` (below the folder) and ``size`` of every file below a folder, hidden ones included."""
    return _ranges(spark, root_q, 1 << 62, lambda path: True).select("path", "size")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file below ``folder``: ``file_path, line``.

    ``file_path`` is relative to ``folder``; ``line`` holds the line's bytes
    without its ending. Ordinary files go through Spark's splittable text
    source, which lists the folder in parallel. The files its index skips are
    found and read by Python tasks.
    """
    hfs = HadoopFS(spark, folder)
    if not hfs.exists(folder):
        return spark.createDataFrame([], LINES_SCHEMA)
    root_q = hfs.qualify(folder).rstrip("/")
    scan = spark.read.option("recursiveFileLookup", "true").text(root_q).where(in_plain_sight(spark, root_q))
    lines = scan.select(relative_path(root_q).alias("file_path"), F.col("value").cast("binary").alias("line"))
    # Listed once, so that a task run again reads what its first run would have.
    hidden, _ = written_aside(hidden_ranges(spark, root_q), "hidden-files")
    if hidden.isEmpty():
        return lines
    return lines.unionByName(hidden.repartition("path", "start").mapInArrow(_read_files_with_python(pyarrow_uri(root_q)), LINES_SCHEMA))


def read_listed_lines(spark: SparkSession, root_q: str, files: DataFrame) -> DataFrame:
    """The lines of ``files`` (``path``, ``size``) as ``read_lines`` gives them.

    Packed files that aren't among ``files`` are never opened, so broken ones do
    no harm. The scan of ordinary files takes all of them; join to leave any out.
    """
    split = _split_bytes(spark)
    unpacked = in_plain_sight(spark, root_q) & ~F.col("_metadata.file_name").endswith(".gz")
    scan = spark.read.option("recursiveFileLookup", "true").text(root_q).where(unpacked)
    lines = scan.select(relative_path(root_q).alias("file_path"), F.col("value").cast("binary").alias("line"))
    packed = F.col("path").endswith(".gz")
    apart = files.where(packed | F.col("path").rlike(r"(^|/)[_.]|\._COPYING_(/|$)"))
    starts = F.when(packed, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.greatest("size", F.lit(1)) - 1, F.lit(split).cast("long")))
    ranges = apart.select("path", "size", F.explode(starts).alias("start"))
    ranges = ranges.withColumn("end", F.when(packed, F.col("size")).otherwise(F.least(F.col("start") + split, "size")))
    return lines.unionByName(ranges.repartition("path", "start").mapInArrow(_read_files_with_python(pyarrow_uri(root_q)), LINES_SCHEMA))
