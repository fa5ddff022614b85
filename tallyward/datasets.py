"""Loaders for the tables that the built-in queries read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from tallyward.invoices.lines import prepare_lines


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def prepared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the invoice lines, typed and labelled using the default rules."""
    return prepare_lines(load_raw_lines(spark, data_dir))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw transfusion records."""
    return read_table(spark, data_dir, "transfusions")


def hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hospitals that are expected to report."""
    return read_table(spark, data_dir, "hospitals")


def hospital_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files submitted by hospitals, matching the schema of files read from a directory."""
    files = read_table(spark, data_dir, "hospital_files")
    return files.withColumn("size_bytes", octet_length("file_bytes"))
