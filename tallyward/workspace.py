"""Shared storage for intermediate job results.

Data written here outlives the executor that wrote it, so a node failure never loses a result that
downstream stages depend on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyward.sources.filesystem import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyward-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return str(
        SharedPath(spark, get_shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size
    statistics. It is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_folder_path(spark, "intermediate")
    df.write.parquet(path)
    SharedPath(spark, path).remove_at_exit()
    return spark.read.schema(df.schema).parquet(path)
