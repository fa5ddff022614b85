"""Publish a DataFrame as a Spark catalog table with a description and a certification property."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyward.sources.tables import write_parquet
from tallyward.sources.versions import replacing

MODES = ("create", "update")
CERTIFIED = "certified"


class PublishError(ValueError):
    """Raised when a publish fails validation, before any data is written."""


@dataclass(frozen=True)
class PublishedTable:
    """A catalog table ``name`` backed by versioned data in ``folder``."""

    name: str
    folder: str
    description: str = (
        "Revenue per customer and category, with bundles spread over components"
    )

    def check(self, spark: SparkSession, mode: str) -> None:
        """Raise ``PublishError`` if ``mode`` is invalid or conflicts with the catalog state."""
        if mode not in MODES:
            raise PublishError(f"the mode must be 'create' or 'update', not {mode!r}")
        exists = spark.catalog.tableExists(self.name)
        if mode == "create" and exists:
            raise PublishError(f"cannot create {self.name}: it already exists")
        if mode == "update" and not exists:
            raise PublishError(f"cannot update {self.name}: it does not exist")

    def publish(self, df: DataFrame, mode: str) -> None:
        """Publish ``df`` to the catalog.

        ``create`` registers a certified table with its description; ``update`` replaces all rows.
        The data is fully written before the table location is set, so readers never see a partial
        write and a failed update leaves the previous version in place.
        """
        with self.publishing(df, mode):
            pass

    @contextmanager
    def publishing(self, df: DataFrame, mode: str) -> Iterator[DataFrame]:
        """Like :meth:`publish`, but yield the staged data before it becomes visible to readers."""
        spark = df.sparkSession
        self.check(spark, mode)
        if mode == "update" and dict(spark.table(self.name).dtypes) != dict(df.dtypes):
            raise PublishError(
                f"cannot update {self.name}: the new rows have other columns"
            )
        with replacing(spark, self.folder, archive=False) as location:
            yield write_parquet(df, location)
        if mode == "create":
            schema_ddl = df.schema.toNullable().toDDL()
            statement = (
                f"CREATE TABLE IDENTIFIER(:name) ({schema_ddl}) USING parquet "
                f"LOCATION {_sql_string_literal(location)} COMMENT {_sql_string_literal(self.description)} "
                f"TBLPROPERTIES ('{CERTIFIED}' = 'true')"
            )
        else:
            statement = f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {_sql_string_literal(location)}"
        spark.sql(statement, {"name": self.name})
        spark.catalog.refreshTable(self.name)


def is_certified(spark: SparkSession, name: str) -> bool:
    """Return whether the table's ``certified`` property is true."""
    property_df = spark.sql(
        f"SHOW TBLPROPERTIES IDENTIFIER(:name) ('{CERTIFIED}')", {"name": name}
    )
    return property_df.first()["value"] == "true"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
