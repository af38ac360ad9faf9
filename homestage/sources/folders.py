"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_created_paths: set[str] = set()


class Folder:
    """A directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def holds(self, relative_path: str) -> bool:
        return self._files.exists(self._location.suffix(f"/{relative_path}"))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def data_files(self) -> list[int]:
        """Recursively list data file sizes in bytes, skipping hidden and metadata files."""
        sizes = []
        entries = self._files.listFiles(self._location, True) if self.exists() else None
        while entries and entries.hasNext():
            entry = entries.next()
            if not entry.getPath().getName().startswith(("_", ".")):
                sizes.append(entry.getLen())
        return sizes

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(
            self._files.create(self._location.suffix(f"/{relative_path}"), False)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, relative_path: str) -> str:
        with closing(
            self._files.open(self._location.suffix(f"/{relative_path}"))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()

    @contextmanager
    def new_child(self, name: str) -> Iterator[Folder]:
        """Yield a nonexistent subdirectory for the caller to create, and track it as owned by this run on success."""
        child = Folder(self.spark, f"{self.path}/{name}")
        if child.exists():
            raise FileExistsError(child.path)
        yield child
        _created_paths.add(child.uri())

    def remove_if_own(self) -> bool:
        """Delete the directory if this run created it via ``new_child``, and return whether it was deleted."""
        if self.uri() not in _created_paths:
            return False
        _created_paths.remove(self.uri())
        return self._files.delete(self._location, True)

    def add_marker(self, relative_path: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._location.suffix(f"/{relative_path}"), False).close()

    @contextmanager
    def temporary_child(self) -> Iterator[Folder]:
        """Create a randomly named temporary subdirectory and delete it on exit."""
        child = Folder(self.spark, f"{self.path}/temporary-{uuid.uuid4().hex}")
        child.create()
        try:
            yield child
        finally:
            self._files.delete(child._location, True)
