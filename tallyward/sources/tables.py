"""Read job input sources and write partitioned Parquet output."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyward.functions.text import file_safe
from tallyward.functions.times import timestamp_ntz_literal
from tallyward.session import configured
from tallyward.sources.database import DatabaseQuery
from tallyward.workspace import materialize

Source = DataFrame | DatabaseQuery | str

# Each open Parquet file buffers compressed rows in memory, so limit the number open per task.
MAX_OPEN_FILES = 16


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a source given as a DataFrame, a database query or a catalog table name.

    Query results are materialized, so a job that scans them several times, as every sort does,
    queries the database only once and sees the same rows each time.
    """
    if isinstance(source, DatabaseQuery):
        return materialize(source.read(spark))
    return spark.table(source) if isinstance(source, str) else source


def read_after(
    spark: SparkSession, source: Source, column: str, cutoff: datetime | None
) -> DataFrame:
    """Read rows strictly after the wall-clock ``cutoff``, pushing the filter down to the source.

    Without a ``cutoff`` all rows are read, and ``column`` need not exist.
    """
    if isinstance(source, DatabaseQuery):
        return (source if cutoff is None else source.after(column, cutoff)).read(spark)
    df = read_source(spark, source)
    return (
        df if cutoff is None else df.filter(col(column) > timestamp_ntz_literal(cutoff))
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads it back."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent writers within the block, so a task keeps one file open per output folder.

    Otherwise Spark first sorts all of the task's rows by partition column, buffering them
    uncompressed. It still sorts the remaining rows once a task has opened ``MAX_OPEN_FILES`` files.
    """
    return configured(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    )


def write_by_group(
    df: DataFrame, path: str, key: str, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Write ``df`` to ``path`` partitioned by ``key`` and return a DataFrame that reads it back.

    Folder names are sanitized, while the key column stays in the files so it reads back unchanged.
    If ``order`` is given, each folder's rows are sorted within and across files, in file name order.
    In both cases a large group is written by multiple tasks.
    """
    partition_col = f"{key}_folder"
    # Unlike a repartition, a rebalance lets Spark split a skewed group into normal-sized tasks.
    shuffled_df = (
        df.repartitionByRange(key, *order) if order else df.hint("rebalance", key)
    )
    # Derive folder names after the shuffle to avoid sampling and shuffling them.
    output_df = shuffled_df.withColumn(
        partition_col, file_safe(col(key).cast("string"))
    )
    return write_parquet(
        output_df.sortWithinPartitions(partition_col, *order), path, [partition_col]
    ).drop(partition_col)
