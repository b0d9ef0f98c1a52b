"""Directory listings and small metadata files on any file system that Spark supports."""

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Row data is written by Spark, never by this class."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self._path}/{name}")

    def files(self, subdir: str = "") -> Iterator[str]:
        """Lazily yield the relative paths of all data files, skipping ``_`` and ``.`` entries."""
        folder = self._child(subdir) if subdir else self._root
        if not self._files.exists(folder):
            return
        entries = self._files.listStatusIterator(folder)
        while entries.hasNext():
            entry = entries.next()
            if not (name := entry.getPath().getName()).startswith(("_", ".")):
                path = f"{subdir}/{name}".lstrip("/")
                yield from self.files(path) if entry.isDirectory() else [path]

    def make(self, name: str) -> None:
        self._files.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry to another relative path, failing if the target exists."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(
                f"{target.toString()} already exists or cannot be created."
            )

    def move(self, files: Iterable[str], target: "Folder") -> None:
        """Move files to the same relative paths under ``target``, skipping any already moved."""
        for name in filter(self.has, files):
            destination = target._child(name)
            self._files.mkdirs(destination.getParent())
            if not self._files.rename(self._child(name), destination) and self.has(
                name
            ):
                raise OSError(f"{self._path}/{name} cannot be moved to {target._path}.")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class VersionedMetadataLog:
    """An append-only log of small text files in which each version supersedes earlier ones."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._count, self._latest = 0, None

    def latest(self) -> str | None:
        """Return the latest entry, if any. Versions are contiguous, allowing exponential search."""
        step = 0
        while not self._is_unused(self._count + step):
            step = 2 * step + 1
        if step:
            versions = range(self._count + step)
            self._count = bisect_left(
                versions, True, lo=self._count, key=self._is_unused
            )
            self._latest = self._folder.read_text(f"{self._count - 1:012d}")
        return self._latest

    def add(self, text: str) -> None:
        self.latest()
        self._folder.publish_text(f"{self._count:012d}", text)

    def _is_unused(self, version: int) -> bool:
        return not self._folder.has(f"{version:012d}")
