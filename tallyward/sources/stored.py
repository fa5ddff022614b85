"""Parquet tables with appends and upserts whose cost is proportional to the size of the change."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from tallyward.operators.groups import latest_per_key
from tallyward.operators.joins import join_null_safe
from tallyward.sources.versions import VERSION_COLUMN, VersionedFolder

Progress = Mapping[str, Any]

_TOMBSTONE_COLUMN = "_removed"
# Patches are compacted into the base once they reach this fraction of its size in bytes.
_COMPACTION_RATIO = 0.25
# Up to this many patches are applied one at a time, which shuffles only the keys of the latest.
_MAX_UNMERGED_PATCHES = 2


@dataclass(frozen=True)
class _TableSnapshot:
    schema: dict[str, Any] | None = None
    base: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [column["name"] for column in self.schema["fields"]]


class StoredTable:
    """A merge-on-read table in a versioned folder: base rows plus patches written by upserts.

    Every change is a single commit. A job can checkpoint its ``progress`` in the same commit, so
    the checkpoint and the data stay consistent after an interruption. Files are immutable, so a
    DataFrame from :meth:`read` is a snapshot of the table at the time of the call. Appends and
    patches are compacted when there are more than ``max_versions`` of them, which keeps reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        max_versions: int = 16,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.max_versions = max_versions

    def exists(self) -> bool:
        return self._contents().schema is not None

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata committed so far."""
        return self._contents().progress

    def read(self, partition_filter: Column | str = "true") -> DataFrame:
        """Read the table, optionally limited to the partitions matching ``partition_filter``."""
        snapshot = self._contents()
        if snapshot.schema is None:
            raise FileNotFoundError(f"no table is stored in {self.folder.path}")
        df = self._scan(snapshot, snapshot.base).filter(partition_filter)
        single_patches = [[version] for version in snapshot.patches]
        for versions in (
            single_patches
            if len(single_patches) <= _MAX_UNMERGED_PATCHES
            else [snapshot.patches]
        ):
            patch_df = self._scan(snapshot, versions).filter(partition_filter)
            unchanged_df = join_null_safe(
                df, patch_df.select(*self.key), self.key, "anti"
            )
            if len(versions) > 1:
                patch_df = latest_per_key(patch_df, self.key, VERSION_COLUMN)
            df = unchanged_df.unionByName(patch_df.filter(~col(_TOMBSTONE_COLUMN)))
        return df.select(*snapshot.columns)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions matching the partition values in ``df``, pruning all others."""
        partition_filter = lit(True)
        for name in self.partition_by:
            values = [value for (value,) in df.select(name).distinct().collect()]
            partition_filter &= col(name).isin(values) | (
                isnull(name) & (None in values)
            )
        return self.read(partition_filter)

    def last_appended(self) -> DataFrame:
        """Read the rows written by the latest append."""
        snapshot = self._contents()
        return self._scan(snapshot, snapshot.base[-1:]).select(*snapshot.columns)

    def replace(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the table with ``df``."""
        version = self.folder.new_version()
        snapshot = _TableSnapshot(df.schema.jsonValue(), [version], [], self.progress())
        self._store(df, version, snapshot, progress)

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append rows to a table without a key, creating the table if it does not exist."""
        if self.key:
            raise ValueError("a table with a key takes upserts, not appends")
        if len(self._contents().base) >= self.max_versions:
            self._merge_appends()
        version = self.folder.new_version()
        snapshot = self._contents()
        schema = snapshot.schema or df.schema.jsonValue()
        snapshot = replace(snapshot, schema=schema, base=[*snapshot.base, version])
        self._store(self._conformed(df, snapshot), version, snapshot, progress)

    def upsert(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        covering: DataFrame | None = None,
    ) -> None:
        """Insert or replace rows by key, creating the table if it does not exist.

        ``covering`` lists the keys in scope for this upsert; those missing from ``df`` are deleted.
        """
        if not self.key:
            raise ValueError("a table without a key takes appends, not upserts")
        version = self.folder.new_version()
        snapshot = self._contents()
        if snapshot.schema is None:
            self.replace(df, progress)
            return
        patch_df = self._conformed(df, snapshot).withColumn(
            _TOMBSTONE_COLUMN, lit(False)
        )
        if covering is not None:
            patch_df = join_null_safe(covering.distinct(), patch_df, self.key, "left")
            patch_df = patch_df.fillna({_TOMBSTONE_COLUMN: True})
        snapshot = replace(snapshot, patches=[*snapshot.patches, version])
        self._store(patch_df, version, snapshot, progress)
        if len(snapshot.patches) > self.max_versions:
            self._merge_patches()

    def _merge_appends(self) -> None:
        """Compact small versions so each at least doubles in size, bounding write amplification."""
        version = self.folder.new_version()
        snapshot = self._contents()
        sizes, names = zip(
            *sorted((self._size([name]), name) for name in snapshot.base)
        )
        candidate_counts = [
            i + 1 for i, size in enumerate(sizes) if i and size <= sum(sizes[:i])
        ]
        if candidate_counts:
            count = max(candidate_counts)
            merged_df = self._scan(snapshot, names[:count]).select(*snapshot.columns)
            self._store(
                merged_df,
                version,
                replace(snapshot, base=[*names[count:], version]),
                None,
            )

    def _merge_patches(self) -> None:
        """Compact the patches into one, or into the base if their size justifies a full rewrite."""
        version = self.folder.new_version()
        snapshot = self._contents()
        if self._size(snapshot.patches) >= _COMPACTION_RATIO * self._size(
            snapshot.base
        ):
            self.replace(self.read())
        else:
            merged_df = latest_per_key(
                self._scan(snapshot, snapshot.patches), self.key, VERSION_COLUMN
            )
            self._store(
                merged_df.drop(VERSION_COLUMN),
                version,
                replace(snapshot, patches=[version]),
                None,
            )

    def _contents(self) -> _TableSnapshot:
        return _TableSnapshot(**(self.folder.latest() or {}))

    def _size(self, versions: Sequence[str]) -> int:
        return sum((self.folder.path / version).size() for version in versions)

    def _scan(self, snapshot: _TableSnapshot, versions: Sequence[str]) -> DataFrame:
        root = self.folder.path
        schema = StructType.fromJson(snapshot.schema).add(_TOMBSTONE_COLUMN, "boolean")
        reader = self.spark.read.schema(schema.add(VERSION_COLUMN, "string")).option(
            "basePath", str(root)
        )
        return reader.parquet(*(f"{root}/{version}" for version in versions))

    def _conformed(self, df: DataFrame, snapshot: _TableSnapshot) -> DataFrame:
        table_schema = StructType.fromJson(snapshot.schema)
        if dict(df.dtypes) != {
            column.name: column.dataType.simpleString() for column in table_schema
        }:
            raise ValueError(
                f"{self.folder.path} holds {table_schema.simpleString()}, "
                f"not {df.schema.simpleString()}"
            )
        return df.select(*table_schema.names)

    def _store(
        self,
        df: DataFrame,
        version: str,
        snapshot: _TableSnapshot,
        progress: Progress | None,
    ) -> None:
        df.write.parquet(
            f"{self.folder.path}/{version}", partitionBy=self.partition_by or None
        )
        updated_snapshot = replace(
            snapshot, progress={**snapshot.progress, **(progress or {})}
        )
        self.folder.commit(version, asdict(updated_snapshot))
