"""Helpers for validating and renaming DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise an error naming ``dataset_name`` if any of ``columns`` is missing, ignoring case."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in existing]
    if missing:
        raise MissingColumnsError(
            f"{dataset_name} lack required columns: {', '.join(missing)}"
        )


def require_columns_absent(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise if adding ``columns`` would overwrite existing columns of ``df``."""
    conflicts = sorted({name.lower() for name in df.columns} & set(columns))
    if conflicts:
        raise ValueError(
            f"rename these columns, whose names are needed: {', '.join(conflicts)}"
        )


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def uppercase_column_names(df: DataFrame) -> DataFrame:
    """Convert column names to uppercase, the convention for extracts and database tables."""
    return df.toDF(*(name.upper() for name in df.columns))


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert column names to lowercase, the convention in this library."""
    return df.toDF(*(name.lower() for name in df.columns))
