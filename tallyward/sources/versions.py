"""Versioned output folders with atomic commits.

Each run writes to its own version folder and then commits a small JSON file that references it.
Readers follow the latest commit, so they see all of a run's output or none of it, and an interrupted
run leaves the previous output current. Superseded and failed runs are archived in a subfolder that
Spark's readers skip, so reading the output folder directly returns the last run's rows. This module
never deletes data: :func:`list_superseded_paths` lists what the folder's owner may remove. Only one
job at a time may write to a folder. ::

    reports/_commits/00000002.json
    reports/_superseded/output_version=00000001-5f1c9a3e/...
    reports/output_version=00000002-b2a07d44/...
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from tallyward.sources.filesystem import SharedPath

VERSION_COLUMN = "output_version"
ARCHIVE_FOLDER = "_superseded"


class VersionedFolder:
    """Manages the commit log and versions of an output folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = SharedPath(spark, path)
        self._seen = 0

    def latest(self) -> dict[str, Any] | None:
        """Return the latest commit's metadata, or None if there are no commits."""
        commit_number = self._latest_number()
        return (
            json.loads(self._commit_file(commit_number).read_text())
            if commit_number
            else None
        )

    def new_version(self) -> str:
        """Generate a unique version folder name. Names sort in commit order."""
        return (
            f"{VERSION_COLUMN}={self._latest_number() + 1:08d}-{uuid.uuid4().hex[:8]}"
        )

    def commit(self, version: str, metadata: dict[str, Any]) -> None:
        """Commit a version. Fails if another version was committed since this one was started.

        ``metadata`` lists all active versions under ``base`` and, optionally, ``patches``.
        """
        self._commit_file(_parse_version_number(version)).create_with(
            json.dumps(metadata)
        )

    def unused_versions(self) -> list[str]:
        """List unreferenced versions, excluding any that may still be in progress."""
        commit = self.latest()
        if commit is None:
            return []
        referenced = set(_referenced_paths(commit))
        versions = {
            name for name in self.path.names() if name.startswith(f"{VERSION_COLUMN}=")
        }
        return sorted(
            name
            for name in versions - referenced
            if _parse_version_number(name) <= self._seen
        )

    def archive(self, version: str) -> None:
        """Move a version, if it exists, to the archive subfolder that readers skip."""
        if (self.path / version).exists():
            (self.path / ARCHIVE_FOLDER).make_folder()
            (self.path / version).rename(self.path / f"{ARCHIVE_FOLDER}/{version}")

    def _commit_file(self, commit_number: int) -> SharedPath:
        return self.path / f"_commits/{commit_number:08d}.json"

    def _latest_number(self) -> int:
        """Find the latest commit number by exponential search, relying on gapless numbering."""
        step = 1
        while step:
            if self._commit_file(self._seen + step).exists():
                self._seen += step
                step *= 2
            else:
                step //= 2
        return self._seen


@contextmanager
def replacing(spark: SparkSession, folder: str, archive: bool = True) -> Iterator[str]:
    """Yield a path to write to, and publish it as the folder's content if the block succeeds.

    If ``archive`` is false, earlier versions stay in place for readers that are still using them.
    """
    output = VersionedFolder(spark, folder)
    version = output.new_version()
    try:
        yield f"{output.path}/{version}"
    except Exception:
        output.archive(version)
        raise
    output.commit(version, {"base": [version]})
    for unused_version in output.unused_versions() if archive else ():
        output.archive(unused_version)


def get_published_path(spark: SparkSession, folder: str) -> str:
    """Return the output path of the last successful run in ``folder``."""
    output = VersionedFolder(spark, folder)
    commit = output.latest()
    if commit is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    version, *other_versions = _referenced_paths(commit)
    if other_versions:
        raise ValueError(
            f"{folder} holds a table in several parts; read it through its job"
        )
    return f"{output.path}/{version}"


def list_superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the paths in an output folder or stored table that new readers will never need."""
    output = VersionedFolder(spark, folder)
    archive = output.path / ARCHIVE_FOLDER
    archived = (
        [f"{ARCHIVE_FOLDER}/{name}" for name in sorted(archive.names())]
        if archive.exists()
        else []
    )
    return [
        f"{output.path}/{version}" for version in (*archived, *output.unused_versions())
    ]


def _referenced_paths(commit: dict[str, Any]) -> list[str]:
    return [*commit["base"], *commit.get("patches", [])]


def _parse_version_number(version: str) -> int:
    return int(version.removeprefix(f"{VERSION_COLUMN}=").partition("-")[0])
