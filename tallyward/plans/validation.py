"""Validation jobs that quarantine rows that would break or distort a report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, when

from tallyward.invoices.quality import check_lines
from tallyward.invoices.rules import DEFAULT_RULES, InvoiceRules
from tallyward.sources.tables import use_concurrent_writers, write_parquet
from tallyward.sources.versions import replacing
from tallyward.transfusions.quality import check_records


@dataclass(frozen=True)
class ValidationResult:
    """The clean and quarantine tables of a validation run. Together they cover all its input."""

    clean: DataFrame
    quarantine: DataFrame


def write_clean_and_quarantine(
    df: DataFrame, is_clean: Column, output_dir: str
) -> ValidationResult:
    """Write rows to the ``outcome=clean`` and ``outcome=quarantine`` partitions in one pass."""
    outcome = when(is_clean, "clean").otherwise("quarantine")
    with replacing(df.sparkSession, output_dir) as path, use_concurrent_writers(
        df.sparkSession
    ):
        written_df = write_parquet(df.withColumn("outcome", outcome), path, ["outcome"])
    clean, quarantine = (
        written_df.filter(col("outcome") == name) for name in ("clean", "quarantine")
    )
    return ValidationResult(clean.drop("outcome"), quarantine.drop("outcome"))


def validate_invoice_lines(
    raw_lines: DataFrame, output_dir: str, rules: InvoiceRules = DEFAULT_RULES
) -> ValidationResult:
    """Write valid lines with typed columns; quarantine invalid lines raw with ``problems``."""
    is_clean = size("problems") == 0
    validated_df = check_lines(raw_lines, rules).withColumn(
        "raw", when(~is_clean, col("raw"))
    )
    result = write_clean_and_quarantine(validated_df, is_clean, output_dir)
    return ValidationResult(
        result.clean.drop("raw", "problems"),
        result.quarantine.select("raw.*", "problems"),
    )


def validate_transfusions(records: DataFrame, output_dir: str) -> ValidationResult:
    """Write valid records; quarantine the rest, deduplicated, with ``copies`` and ``problems``."""
    result = write_clean_and_quarantine(
        check_records(records), size("problems") == 0, output_dir
    )
    return ValidationResult(result.clean.select(*records.columns), result.quarantine)
