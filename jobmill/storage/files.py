"""Hadoop file system helpers for paths, marker files and header lines. Job data never passes through this module."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Replaced data is moved to this backup folder instead of being deleted. Spark readers ignore it.
REPLACED_FOLDER = "_replaced"

# Schema of Spark's `binaryFile` source, which opens a file only if its `content` is selected.
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_MAX_CONCURRENT_CALLS = 16


def parallel_map[Item, Result](
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a file system call to each item in a thread pool, since these calls are I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


def get_basename(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rsplit("/", 1)[-1]


@dataclass(frozen=True)
class FileEntry:
    """A file or folder in a listing."""

    path: str
    is_folder: bool
    bytes: int

    @property
    def name(self) -> str:
        return get_basename(self.path)

    @property
    def is_hidden(self) -> bool:
        return self.name.startswith(("_", "."))


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API that resolves each path using the session's configuration."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def locate(self, path: str):
        """Return the Hadoop `FileSystem` and `Path` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def parent(self, path: str) -> str:
        return self._path(self.qualified(path)).getParent().toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.isDirectory(hadoop_path)

    def entries(self, folder: str) -> list[FileEntry]:
        """List a folder's direct children, sorted by name. Return an empty list if the folder does not exist."""
        fs, hadoop_path = self.locate(folder)
        return (
            _to_sorted_entries(fs.listStatus(hadoop_path))
            if fs.exists(hadoop_path)
            else []
        )

    def matching(self, folder: str, pattern: str) -> list[FileEntry]:
        """List the entries under a folder that match a glob pattern, sorted by name."""
        fs, hadoop_path = self.locate(f"{escape_glob(folder)}/{pattern}")
        return _to_sorted_entries(fs.globStatus(hadoop_path) or ())

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not exist."""
        fs, hadoop_path = self.locate(target)
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not rename {source} to {target}")

    def merge_folder(self, source: str, target: str) -> None:
        """Move the contents of `source` into `target`, creating it if needed."""
        if not self.exists(target):
            self.rename(source, target)
            return
        parallel_map(
            lambda entry: self.rename(entry.path, f"{target}/{entry.name}"),
            self.entries(source),
        )

    def set_aside(self, path: str, backup_folder: str | None = None) -> None:
        """Move `path`, if it exists, to `backup_folder` (by default a sibling `_replaced`) with a timestamp suffix."""
        if self.exists(path):
            backup_folder = backup_folder or f"{self.parent(path)}/{REPLACED_FOLDER}"
            self.make_folder(backup_folder)
            self.rename(
                path,
                f"{backup_folder}/{get_basename(path)}.{datetime.now(UTC):%Y%m%dT%H%M%S%f}",
            )

    def first_line(self, path: str) -> str | None:
        """Return the first line of a UTF-8 file with any byte order mark stripped, or None if the file is empty."""
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            reader = getattr(self._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
            line = getattr(self._jvm, "java.io.BufferedReader")(reader).readLine()
        finally:
            stream.close()
        return line and line.removeprefix("\ufeff")

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        self.write_text(f"{path}.part", text)
        self.rename(f"{path}.part", path)

    def require_apart(self, *paths: str) -> None:
        """Raise ValueError if any path equals or is nested inside another."""
        folders = sorted(self.qualified(path).rstrip("/") + "/" for path in paths)
        for outer, inner in zip(folders, folders[1:]):
            if inner.startswith(outer):
                raise ValueError(f"{inner} must lie outside {outer}")

    def require_one_file_system(self, *paths: str) -> None:
        """Raise ValueError if the paths span multiple file systems, since renames cannot cross them."""
        if len({self.locate(path)[0].getUri().toString() for path in paths}) > 1:
            raise ValueError(f"{' and '.join(paths)} must lie on one file system")


def _to_sorted_entries(statuses: Iterable) -> list[FileEntry]:
    entries = [
        FileEntry(status.getPath().toString(), status.isDirectory(), status.getLen())
        for status in statuses
    ]
    return sorted(entries, key=lambda entry: entry.name)
