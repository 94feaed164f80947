"""Path utilities for any Hadoop-compatible file system that Spark can access."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from os import PathLike
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessible to all executors."""

    def __init__(self, spark: SparkSession, path: "AnyPath"):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _handle(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._handle).toString()

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self._files.makeQualified(self._handle).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._handle).getLength()

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._handle)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._handle, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_text(self, content: str) -> None:
        self.write_bytes(content.encode())

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_json(self, content: Any) -> None:
        self.write_text(json.dumps(content) + "\n")

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._files.mkdirs(target.parent._handle)
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self} to {target}")

    @contextmanager
    def temporary_child(self, prefix: str = "_staging") -> Iterator["Location"]:
        """Yield a unique subdirectory path and delete it recursively on exit.

        Spark's readers skip names that start with an underscore.
        """
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield child
        finally:
            self._files.delete(child._handle, True)

    def session_child(self, prefix: str) -> "Location":
        """Create a unique subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.make_folder()
        self._files.deleteOnExit(child._handle)
        return child

    @contextmanager
    def publish(self) -> Iterator["Location"]:
        """Publish atomically by yielding a staging path and renaming it to this path on success."""
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        with self.parent.temporary_child() as staging_dir:
            staging_path = staging_dir / "draft"
            yield staging_path
            staging_path.move_to(self)


AnyPath = str | PathLike | Location
