"""Thin access to the Hadoop FileSystem of a path, through the session's JVM.

Used on the driver for metadata work only: listing a landing folder,
checking for existing output, renaming finished shards and removing
folders that the same run created. File contents never pass through here.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str  # fully qualified, decoded path string
    relative: str  # path below the listed root, '/'-separated
    size: int
    modified_ms: int


class HadoopFS:
    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = self._jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(path).getFileSystem(conf)

    def qualify(self, path: str) -> str:
        return self.fs.makeQualified(self._Path(path)).toString()

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._Path(path)))

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self._Path(path))

    def list_files(self, root: str) -> list[FileEntry]:
        """Every file below ``root`` (recursively), hidden names included."""
        root_q = self.qualify(root).rstrip("/")
        if not self.exists(root):
            return []
        out = []
        it = self.fs.listFiles(self._Path(root_q), True)
        while it.hasNext():
            st = it.next()
            full = st.getPath().toString()
            rel = full[len(root_q) + 1 :] if full.startswith(root_q + "/") else st.getPath().getName()
            out.append(FileEntry(full, rel, int(st.getLen()), int(st.getModificationTime())))
        return out

    def list_names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self._Path(folder))]

    def rename(self, src: str, dst: str) -> None:
        """Rename a file. On a checksummed local file system only the data
        file moves; its checksum sidecar stays behind with the source folder."""
        fs = self.fs
        checksummed = self._jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem")
        if checksummed.isInstance(fs):
            fs = fs.getRawFileSystem()
        if not fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def delete_own(self, path: str) -> None:
        """Remove a folder this run created (callers pass only such paths)."""
        self.fs.delete(self._Path(path), True)


# Hadoop names some stores differently from pyarrow's file systems.
_PYARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def pyarrow_uri(path: str) -> str:
    """The URI under which pyarrow's file systems open a Hadoop path.

    Hadoop gives paths as they are named, so blanks, ``%``, ``#``, ``?`` and
    accented letters are escaped here.
    """
    scheme, rest = path.split("://", 1) if "://" in path else ("file", path.removeprefix("file:"))
    return f"{_PYARROW_SCHEMES.get(scheme, scheme)}://{quote(rest, safe='/:@')}"

