"""Helpers for building test input and comparing results."""

from __future__ import annotations

import io
import json
import math
import os
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch
from xml.etree import ElementTree

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, lit

from tallyward.sources.stored import StoredTable
from tallyward.statements import StatementRegistry

STATEMENTS = StatementRegistry()


def get_dataset_path(name: str) -> str:
    """Return the path of a shared test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_statement(name: str, data_dir: str) -> list[dict]:
    """Run a registered SQL statement and return its rows as dicts."""
    columns, rows = run_sql(STATEMENTS.sql(name), data_dir)
    return [dict(zip(columns, row)) for row in rows]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Query the tables in ``data_dir`` with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as plain tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, within a float tolerance."""
    actual_rows = (
        collect_tuples(actual)
        if isinstance(actual, DataFrame | pa.Table)
        else list(actual)
    )
    actual_rows = sorted(actual_rows, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected
    ), f"got {len(actual_rows)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result has the same column names and rows as a SQL query."""
    columns, rows = run_sql(sql, data_dir)
    assert (
        actual.schema.names == columns
    ), f"got {actual.schema.names}, expected {columns}"
    assert_same_rows(actual, rows)


def assert_matches_statement(actual: DataFrame, name: str, data_dir: str) -> None:
    """Assert that a result matches the output of a registered SQL statement."""
    assert_matches_sql(actual, STATEMENTS.sql(name), data_dir)


def inject_failure(df: DataFrame, condition: Column) -> DataFrame:
    """Return ``df`` with a check that fails the job on evaluating a row matching ``condition``."""
    return df.filter(assert_true(~condition, lit("simulated failure")).isNull())


@contextmanager
def stopped_at_commit(
    table: StoredTable, after: int = 0, committed: bool = False
) -> Iterator[None]:
    """Simulate a crash at a commit to ``table`` and assert that the block raises.

    The first ``after`` commits succeed. If ``committed`` is true, the next commit is also
    applied before the crash.
    """
    original_commit = table.folder.commit
    allowed_commits = iter(range(after))

    def commit_or_fail(*args: object) -> None:
        should_fail = next(allowed_commits, None) is None
        if committed or not should_fail:
            original_commit(*args)
        if should_fail:
            raise RuntimeError("simulated stop")

    with patch.object(table.folder, "commit", commit_or_fail):
        with pytest.raises(Exception, match="simulated stop"):
            yield


def local_path(path: str) -> Path:
    """Convert a path returned by a job to a local path that can be read without Spark."""
    return Path(path.removeprefix("file:"))


def unpack_files(data_dir: str, table: str, folder: Path) -> str:
    """Write each row of a table of file contents to its own file in ``folder``."""
    folder.mkdir()
    for row in read_table_rows(data_dir, table):
        content = row["file_bytes"] if "file_bytes" in row else row["csv_text"].encode()
        (folder / row["file_name"]).write_bytes(content)
    return str(folder)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@dataclass(frozen=True)
class Task:
    """Peak memory, shuffle write and output metrics for one Spark task."""

    memory_bytes: int
    shuffled_bytes: int
    shuffled_rows: int
    written_rows: int


@contextmanager
def logged_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Capture metrics for the block's Spark tasks using an event log in ``folder``.

    The yielded list is populated only after the block exits.
    """
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    tasks = []
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            shuffle_metrics = metrics["Shuffle Write Metrics"]
            task = Task(
                metrics["Peak Execution Memory"],
                shuffle_metrics["Shuffle Bytes Written"],
                shuffle_metrics["Shuffle Records Written"],
                metrics["Output Metrics"]["Records Written"],
            )
            tasks.append(task)


def open_workbook(source: bytes | Path) -> dict[str, dict[int, list]]:
    """Parse a workbook into rows of Python values, keyed by sheet name and row number.

    Implemented independently of the library's own reader.
    """
    archive = zipfile.ZipFile(
        io.BytesIO(source) if isinstance(source, bytes) else source
    )
    parts = {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }

    def extract_text(element: ElementTree.Element) -> str:
        text = "".join(run.text or "" for run in element.findall(".//{*}t"))
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)

    def parse_cell(cell: ElementTree.Element) -> object:
        raw_value = cell.findtext("{*}v")
        cell_type = cell.get("t")
        if cell_type == "inlineStr":
            return extract_text(cell)
        if raw_value is None:
            return None
        if cell_type == "s":
            return extract_text(parts["xl/sharedStrings.xml"][int(raw_value)])
        if cell_type == "b":
            return raw_value == "1"
        if cell.get("s", "0") == "0":
            return float(raw_value)
        days = float(raw_value) + (float(raw_value) < 60)
        return datetime(1899, 12, 30) + timedelta(milliseconds=round(days * 86_400_000))

    def parse_row(row: ElementTree.Element) -> list:
        values = []
        for cell in row:
            letters = re.match("[A-Z]*", cell.get("r", ""))[0]
            column = sum(
                (ord(letter) - 64) * 26**i for i, letter in enumerate(reversed(letters))
            )
            values += [None] * (column - 1 - len(values)) + [parse_cell(cell)]
        return values

    sheets = {}
    for sheet in parts["xl/workbook.xml"].findall(".//{*}sheet"):
        target = next(
            targets[value] for name, value in sheet.items() if name.endswith("}id")
        )
        rows = parts["xl/" + target.removeprefix("/xl/")].findall(".//{*}row")
        sheets[sheet.get("name")] = {
            int(r.get("r", i)): parse_row(r) for i, r in enumerate(rows, 1)
        }
    return sheets


def split_header_and_rows(rows: dict[int, list]) -> tuple[list, list[tuple]]:
    """Split a sheet into its header and data rows, padding each row to the header's width."""
    assert list(rows) == list(range(1, len(rows) + 1))
    header, *data = rows.values()
    return header, [(*row, *[None] * (len(header) - len(row))) for row in data]


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 4) for value in row if isinstance(value, float)]


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted and isinstance(got, float) == isinstance(wanted, float)
