"""File system helpers for accessing shared storage from the driver and from Python tasks."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class SharedPath:
    """A path on any file system that Spark is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        jvm_path = self._hadoop_path(str(path))
        self._files = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._text = self._files.makeQualified(jvm_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        child = copy.copy(self)
        child._text = self._hadoop_path(f"{self}/{name}").toString()
        return child

    @property
    def _path(self) -> JavaObject:
        return self._hadoop_path(self._text)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the names of the entries in this directory."""
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_with(self, text: str) -> None:
        """Atomically create the file with the given content. It must not already exist."""
        temp_path = self / f"../.draft-{uuid.uuid4().hex}"
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def rename(self, target: SharedPath) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot create {target}: is another job writing there?"
            )

    def remove_at_exit(self) -> None:
        """Mark a directory created by this application for deletion on exit."""
        self._files.deleteOnExit(self._path)


def task_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``SharedPath`` URI to an Arrow file system and path; Python tasks have no JVM."""
    scheme, _, location = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
    )


@contextmanager
def task_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed on success, so task retries are safe."""
    filesystem, path = task_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.attempt-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**16
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")
