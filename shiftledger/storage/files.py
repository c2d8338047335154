"""Lightweight metadata operations on any file system used by the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from urllib.parse import quote

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the unescaped absolute path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def child_names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def file_names(self) -> Iterator[str]:
        """Lazily yield the names of all files, including those in subdirectories."""
        files = self._system.listFiles(self._path, True)
        while files.hasNext():
            yield files.next().getPath().getName()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Move to ``target`` with a single rename, failing if it already exists."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot create {target.qualified()}; is another run writing there?"
            )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_file = Location(
            self._spark,
            f"{self._path.getParent().toString()}/.draft-{uuid.uuid4().hex}",
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def new_child(self, prefix: str) -> tuple[str, Callable[[], object]]:
        """Return a unique subdirectory name and a callback that deletes that subdirectory."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        return name, partial(self._system.delete, self._child(name)._path, True)

    def _child(self, name: str) -> Location:
        return Location(self._spark, f"{self._path.toString()}/{name}")

    @contextmanager
    def temporary_child(self, prefix: str = ".writing") -> Iterator[str]:
        """Create a temporary subdirectory, yield its name, and delete it on exit."""
        name, cleanup = self.new_child(prefix)
        self._child(name).make_folder()
        try:
            yield name
        finally:
            cleanup()


def resolve_worker_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve :meth:`Location.qualified` to a PyArrow file system and path for Python workers, which have no JVM."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + path.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def is_worker_accessible(qualified_path: str) -> bool:
    """Return whether a file is accessible through :func:`resolve_worker_filesystem`.

    That function does not support every Hadoop file system and does not use the Hadoop configuration.
    """
    try:
        fs, path = resolve_worker_filesystem(qualified_path)
        return fs.get_file_info(path).is_file
    except (ArrowException, OSError):
        return False
