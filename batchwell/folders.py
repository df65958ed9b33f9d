"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Paths created by the current run. Only these paths may be deleted.
_MADE: set[str] = set()


class StoragePath:
    """A directory or file path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The absolute path including its scheme, in the form Spark reports for files under it."""
        return self._store.makeQualified(self._path).toString().rstrip("/")

    @property
    def made_by_this_run(self) -> bool:
        """Whether the current run created this path and is therefore allowed to delete it."""
        return self.path in _MADE

    def child(self, name: str) -> StoragePath:
        """Return the path of ``name`` within this directory."""
        return StoragePath(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._store.exists(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM so they reach Python in one Py4J call instead of three per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._store.listStatus(self._path)
        )
        joined_paths = (
            self._java("scala.Predef").genericWrapArray(paths).mkString("/\n/")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("/\n/") if path]

    def size_bytes(self) -> int:
        """Return the total size of all files under this path, in bytes."""
        return self._store.getContentSummary(self._path).getLength()

    def changed_at(self) -> datetime:
        """Return the latest modification time of anything under this path."""
        status = self._store.getFileStatus(self._path)
        child_mtimes = (
            [self.child(name).changed_at() for name in self.names()]
            if status.isDirectory()
            else []
        )
        return max(
            child_mtimes,
            default=datetime.fromtimestamp(status.getModificationTime() / 1000, UTC),
        )

    def touch(self, name: str) -> None:
        """Create an empty file. This is atomic, even on object stores."""
        self._store.create(self._path.suffix(f"/{name}"), False).close()
        _MADE.add(f"{self.path}/{name}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to a temporary path, then rename it so readers never see a partial write."""
        temp_path = self._path.suffix(f"/_{uuid.uuid4().hex}")
        with closing(self._store.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._store.rename(temp_path, self._path.suffix(f"/{name}")):
            raise FileExistsError(f"{self.path}/{name}")

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or ``None`` if it does not exist."""
        path = self._path.suffix(f"/{name}")
        if not self._store.exists(path):
            return None
        with closing(self._store.open(path)) as stream:
            return stream.readAllBytes().decode()

    def reserve(self) -> StoragePath:
        """Register this directory as owned by the current run before creating it. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        _MADE.add(self.path)
        return self

    def own_child(self, name: str) -> None:
        """Allow a child entry to be deleted individually, provided the current run created this directory."""
        if self.made_by_this_run:
            _MADE.add(f"{self.path}/{name}")

    def make_until_exit(self) -> None:
        """Create this directory and delete it on application exit. It must not already exist."""
        self._store.mkdirs(self.reserve()._path)
        self._store.deleteOnExit(self._path)

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Yield the path of a uniquely named temporary subdirectory, deleting it when the context exits."""
        temp_dir = self.child(uuid.uuid4().hex).reserve()
        self._store.mkdirs(temp_dir._path)
        try:
            yield temp_dir.path
        finally:
            temp_dir.discard()

    def discard(self) -> None:
        """Recursively delete this path. Raise ``PermissionError`` if the current run did not create it."""
        if not self.made_by_this_run:
            raise PermissionError(f"{self.path} was not created by this run")
        self._store.delete(self._path, True)
        self._store.cancelDeleteOnExit(self._path)
        _MADE.discard(self.path)

    def _java(self, name: str):
        return getattr(self._spark._jvm, name)


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for accessing a shared disk, HDFS, S3 or GCS from a Python task."""
    return FileSystem.from_uri(
        quote(qualified_path.replace("s3a://", "s3://", 1), safe="/:@")
    )
