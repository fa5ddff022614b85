"""List a folder's files as rows of ``folder``, ``file_name``, ``size_bytes`` and ``modified_ns``.

Spark's built-in readers skip empty files and names that begin with ``_`` or ``.``, and fail on names
containing a colon. Senders choose these names, so the folder is listed once here and tasks open the
files they need by name.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tallyward.sources.filesystem import SharedPath, task_filesystem

# Target average input size per read task.
BYTES_PER_TASK = 32 * 2**20

_LISTING_SCHEMA = pa.schema(
    {
        "folder": "string",
        "file_name": "string",
        "size_bytes": "int64",
        "modified_ns": "int64",
    }
)


def list_files(spark: SparkSession, folder: str, suffixes: tuple[str, ...]) -> pa.Table:
    """List a folder's files, skipping ``_*`` and ``.*`` unless they end with one of ``suffixes``."""
    location = str(SharedPath(spark, folder))
    filesystem, path = task_filesystem(location)
    entries = [
        (location, entry.base_name, entry.size, entry.mtime_ns)
        for entry in filesystem.get_file_info(fs.FileSelector(path))
        if entry.is_file
        if entry.base_name.endswith(suffixes)
        or not entry.base_name.startswith(("_", "."))
    ]
    return (
        pa.table(list(zip(*entries)), schema=_LISTING_SCHEMA)
        if entries
        else _LISTING_SCHEMA.empty_table()
    )


def estimate_read_tasks(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the number of tasks needed to read files with a total size of ``size_bytes``."""
    return max(spark.sparkContext.defaultParallelism, size_bytes // BYTES_PER_TASK)


def distribute_files(spark: SparkSession, listing: pa.Table) -> DataFrame:
    """Convert a file listing to a DataFrame, repartitioned for parallel reads."""
    num_tasks = estimate_read_tasks(spark, sum(listing["size_bytes"].to_pylist()))
    return spark.createDataFrame(listing).repartition(num_tasks)


class FileOpener:
    """Opens listed files inside a task, caching one filesystem connection per folder."""

    def __init__(self) -> None:
        self._filesystem = cache(task_filesystem)

    def open(self, folder: str, file_name: str) -> pa.NativeFile:
        filesystem, path = self._filesystem(folder)
        return filesystem.open_input_file(f"{path}/{file_name}")
