"""A streaming source of the lines of files landing in a folder.

Ordinary files come through Spark's own text stream. It skips names starting
with ``_`` or ``.``, which in a landing folder still hold data. A second source,
built on PySpark's Python data source API, reads those alone. Both emit
``file_path, line`` rows with the line rules of ``quayside.sources.lines``.

Whenever the folder holds hidden files that no manifest names yet, a new numbered
manifest lists them; offsets are manifest numbers. A file is therefore read
once however old its modification time is, and a restarted query rereads
exactly the files of an unfinished batch. Manifests lie in a shared folder that
belongs to the query, by its checkpoint. Files must land whole (written
elsewhere, then renamed in) and must not be changed afterwards. Small files are
read a few per task, large ones in byte ranges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from quayside.fs import FileEntry, HadoopFS, pyarrow_uri
from quayside.sources.lines import in_plain_sight, relative_path, byte_ranges, is_hidden, line_batches

SOURCE_NAME = "hidden_lines"


class FileGroup(InputPartition):
    """Byte ranges ``(relative path, start, end)`` read by one task."""

    def __init__(self, ranges: list[tuple[str, int, int]]):
        self.ranges = ranges


def _hidden_files(root: str) -> dict[str, int]:
    """Size of every hidden file below ``root`` by relative path."""
    import pyarrow.fs as pafs

    fs, base = pafs.FileSystem.from_uri(root)
    base = base.rstrip("/")
    infos = fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True))
    files = {i.path[len(base) + 1 :]: i.size or 0 for i in infos if i.type == pafs.FileType.File}
    return {path: size for path, size in files.items() if is_hidden(path)}


class Manifests:
    """Numbered lists of landed files, kept as JSON in a folder of their own."""

    def __init__(self, uri: str):
        import pyarrow.fs as pafs

        self.fs, self.folder = pafs.FileSystem.from_uri(uri)
        self.fs.create_dir(self.folder, recursive=True)
        infos = self.fs.get_file_info(pafs.FileSelector(self.folder))
        self.last = max((int(i.base_name[:-5]) for i in infos if i.base_name.endswith(".json")), default=0)

    def read(self, number: int) -> dict[str, int]:
        with self.fs.open_input_stream(f"{self.folder}/{number}.json") as f:
            return json.loads(f.read())

    def add(self, files: dict[str, int]) -> None:
        number = self.last + 1
        part = f"{self.folder}/{number}.part"
        with self.fs.open_output_stream(part) as f:
            f.write(json.dumps(files).encode())
        self.fs.move(part, f"{self.folder}/{number}.json")
        self.last = number


class HiddenLinesReader(DataSourceStreamReader):
    """Reads by manifest. Spark ships this object to every task, so it holds no list of files."""

    def __init__(self, options: dict):
        for name in ("path", "manifests"):
            if not options.get(name):
                raise ValueError(f"the {SOURCE_NAME} source needs a {name} option")
        self.root = pyarrow_uri(options["path"])
        self.manifests = pyarrow_uri(options["manifests"])
        self.files_per_partition = int(options.get("filesPerPartition", "8"))
        self.split_bytes = int(options.get("splitBytes", str(128 << 20)))

    def initialOffset(self) -> dict:
        return {"manifest": 0}

    def latestOffset(self) -> dict:
        manifests = Manifests(self.manifests)
        new = _hidden_files(self.root)
        for number in range(1, manifests.last + 1):
            for path in manifests.read(number):
                new.pop(path, None)
        if new:
            manifests.add(new)
        return {"manifest": manifests.last}

    def partitions(self, start: dict, end: dict) -> list[FileGroup]:
        manifests = Manifests(self.manifests)
        chosen = {rel: size for n in range(start["manifest"] + 1, end["manifest"] + 1) for rel, size in manifests.read(n).items()}
        groups, small = [], []
        for rel, size in sorted(chosen.items()):
            ranges = byte_ranges(FileEntry(rel, rel, size, 0), self.split_bytes)
            if len(ranges) == 1:
                small.append((rel, *ranges[0]))
            else:
                groups.extend(FileGroup([(rel, a, b)]) for a, b in ranges)
        step = self.files_per_partition
        groups.extend(FileGroup(small[i : i + step]) for i in range(0, len(small), step))
        return groups

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        store, base = pafs.FileSystem.from_uri(self.root)
        for rel, start, end in partition.ranges:
            yield from line_batches(store, f"{base.rstrip('/')}/{rel}", rel, start, end)

    def commit(self, end: dict) -> None:
        pass


class HiddenLinesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return "file_path string, line binary"

    def streamReader(self, schema) -> HiddenLinesReader:
        return HiddenLinesReader(self.options)


def stream_landed_lines(spark: SparkSession, folder: str, manifests: str, files_per_partition: int = 8, split_bytes: int = 128 << 20) -> DataFrame:
    """Streaming DataFrame of ``file_path, line`` for files landing in ``folder``.

    ``manifests`` is a shared folder outside ``folder`` that this query alone
    uses; it must live as long as the query's checkpoint. ``files_per_partition``
    and ``split_bytes`` set how hidden files are dealt to tasks; for others,
    Spark's own settings count.
    """
    spark.dataSource.register(HiddenLinesSource)
    files = HadoopFS(spark, folder)
    files.mkdirs(folder)
    root_q = files.qualify(folder).rstrip("/")
    # By default files a week older than the newest one would be left out.
    seen = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", "36500d").text(root_q).where(in_plain_sight(spark, root_q))
    ordinary = seen.select(relative_path(root_q).alias("file_path"), F.col("value").cast("binary").alias("line"))
    options = {"path": root_q, "manifests": manifests, "filesPerPartition": str(files_per_partition), "splitBytes": str(split_bytes)}
    return ordinary.unionByName(spark.readStream.format(SOURCE_NAME).options(**options).load())
