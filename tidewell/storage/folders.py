"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject, is_instance_of
from pyspark.sql import SparkSession


class StoredFile(NamedTuple):
    """File metadata: path relative to the listed directory, size and modification time in UTC."""

    path: str
    size_bytes: int
    modified_at: datetime


class Folders:
    """A wrapper for the Hadoop file system at ``root``. It only deletes its own staging and scratch directories."""

    def __init__(self, spark: SparkSession, root: str):
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop("Path")
        self._files = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        # Use the raw file system because a file and its checksum sidecar cannot be replaced atomically.
        if is_instance_of(
            self._gateway, self._files, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            self._files = self._files.getRawFileSystem()
        self.root = self._files.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match a Hadoop glob pattern."""
        return self._paths(self._files.globStatus(self._path(pattern)))

    def walk(self) -> Iterator[StoredFile]:
        """Yield every file at or below the root, including empty and hidden files that Spark's readers skip."""
        if not self.exists(self.root):
            raise FileNotFoundError(f"There is nothing at {self.root}")
        unvisited = [self.root]
        while unvisited:
            statuses = self._files.listStatus(self._path(unvisited.pop()))
            for index, path in enumerate(self._paths(statuses)):
                if (status := statuses[index]).isDirectory():
                    unvisited.append(path)
                else:
                    modified_at = datetime(1970, 1, 1) + timedelta(
                        milliseconds=status.getModificationTime()
                    )
                    yield StoredFile(
                        path.removeprefix(f"{self.root}/"), status.getLen(), modified_at
                    )

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path(path), False).close()

    def copy(self, source_path: str, target_fs: "Folders", target_path: str) -> None:
        """Copy a file to ``target_fs``, which may be this file system. ``target_path`` must not already exist."""
        source = (self._files, self._path(source_path))
        target = (target_fs._files, self._path(target_path))
        self._hadoop("FileUtil").copy(
            *source, *target, False, False, self._files.getConf()
        )

    def publish(self, staged_path: str, target_path: str) -> None:
        """Atomically rename a staged file to ``target_path``. Readers see either the old file or the new one."""
        source = self._path(staged_path)
        target = self._path(target_path)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(source, target):
            options = self._gateway.new_array(self._hadoop("Options$Rename"), 1)
            options[0] = self._hadoop("Options$Rename").OVERWRITE
            context = self._hadoop("FileContext").getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            context.rename(source, target, options)

    @contextmanager
    def drafts(self) -> Iterator[str]:
        """Yield a new hidden staging directory under the root for use with :meth:`publish`, and delete it on exit."""
        staging_dir = f"{self.root}/_drafts-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(self._path(staging_dir), True)

    def scratch(self, prefix: str) -> str:
        """Create a scratch directory under the root that is deleted when the application exits."""
        scratch_dir = f"{self.root}/{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(scratch_dir))
        self._files.deleteOnExit(self._path(scratch_dir))
        return scratch_dir

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file atomically."""
        staged_path = f"{path}.{uuid.uuid4().hex}"
        stream = self._files.create(self._path(staged_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staged_path, path)

    def read_text(self, path: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _hadoop(self, name: str) -> JavaClass:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")

    def _paths(self, statuses: JavaObject | None) -> list[str]:
        if not statuses:
            return []
        # Joining the paths on the JVM takes one Py4J call instead of three per path.
        array_seq = getattr(self._gateway.jvm, "scala.collection.immutable.ArraySeq")
        return (
            array_seq.unsafeWrapArray(self._hadoop("FileUtil").stat2Paths(statuses))
            .mkString("\0")
            .split("\0")
        )
