"""Single-path operations on the Hadoop FileSystem that Spark resolves for a path."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or directory path on a Hadoop-compatible file system. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("The path is empty")
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(raw_path)

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded URI, as Spark reports for input files."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._path.getParent().toString())

    @property
    def literal(self) -> str:
        """The path with glob metacharacters escaped, since Spark readers treat paths as globs."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self))

    @property
    def pattern(self) -> str:
        """Like ``literal``, plus an empty glob group so Spark lists it without special-casing."""
        return self.literal + "{}"

    @property
    def uri(self) -> str:
        return self._path.toUri().toASCIIString()

    @property
    def depth(self) -> int:
        """The number of path segments."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def child_names(self) -> list[str]:
        """Return the child names of a small directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def matches(self) -> list[Location]:
        """Return this path if it exists; otherwise expand it as a glob pattern."""
        if self.exists():
            return [self]
        statuses = self._files.globStatus(self._path) or ()
        return [
            Location(self.spark, status.getPath().toString()) for status in statuses
        ]

    def last_child(self, pattern: str) -> Location | None:
        """Return the lexicographically last child matching a glob pattern, or None."""
        matches = self._files.globStatus(self._hadoop_path(f"{self.literal}/{pattern}"))
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        with self.creating() as staging_path:
            stream = self._files.create(staging_path._path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def creating(self) -> Iterator[Location]:
        """Yield a hidden sibling path for staging, and rename it to this path on success.

        A failed write therefore leaves no partial output at this path to block a retry.

        Raises:
            FileExistsError: The path already exists. Its contents are left unchanged.
        """
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        staging_path = self.parent / _staging_name()
        try:
            yield staging_path
            if self.exists():
                raise FileExistsError(f"{self} was created by another writer")
            if not self._files.rename(staging_path._path, self._path):
                raise OSError(f"Could not rename {staging_path} to {self}")
        except Exception:
            self._files.delete(staging_path._path, True)
            raise

    @contextmanager
    def workbench(self) -> Iterator[Location]:
        """Yield a new hidden staging subdirectory, and delete it on exit."""
        staging_dir = self / _staging_name()
        self._files.mkdirs(staging_dir._path)
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._path, True)


def _staging_name() -> str:
    return f".draft-{uuid.uuid4().hex}"
