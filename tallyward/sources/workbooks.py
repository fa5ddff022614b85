"""Read and write Excel workbooks in parallel.

Each workbook is read by a single task; the format limits a sheet to about a million rows. On write,
rows are encoded and compressed in their current partitions, and the task that writes a file only
concatenates the chunks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    concat_ws,
    format_string,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.functions.text import file_safe
from tallyward.operators.columns import named
from tallyward.operators.ordering import (
    PAGE_COLUMNS,
    Order,
    Pages,
    number_rows_per_group,
    page_name,
    page_number,
    row_number_in_page,
)
from tallyward.sources.filesystem import SharedPath, task_output
from tallyward.sources.folders import FileOpener
from tallyward.sources.xlsx import BOOLEAN, DATE, MAX_ROWS, NUMBER, TEXT, TIME
from tallyward.sources.xlsx.reading import SheetRow, read_first_sheet
from tallyward.sources.xlsx.writing import (
    CompressedChunk,
    compress,
    rows_xml,
    write_workbook,
)

# Maps column names to header titles. Unmapped columns keep their names.
Headings = Mapping[str, str] | None

SUFFIX = ".xlsx"
SHEET_DATA_ROWS = MAX_ROWS - 1
MANIFEST_FOLDER = "manifest"
# Digits of precision that spreadsheet applications keep in a numeric cell.
MAX_NUMBER_DIGITS = 15

# Files up to this size are fetched in one request; larger ones are read incrementally.
_FETCH_WHOLE_BYTES = 32 * 2**20
# Sheets with more cells than this are decoded a second time instead of being buffered in memory.
_HELD_CELLS = 250_000
_ROWS_PER_BATCH = 5_000
_EMPTY_CELL = None, TEXT

_DECODED_ROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "error": pa.string(),
        "header": pa.list_(pa.string()),
        "data_rows": pa.int64(),
        "row_no": pa.int32(),
        "sheet_row": pa.int32(),
        "texts": pa.list_(pa.string()),
        "kinds": pa.list_(pa.int8()),
    }
)
_SHEET_KEYS = ("file_name", "sheet_no", "sheet_name")
_get_sheet_key = itemgetter(*_SHEET_KEYS)
_CHUNK_SCHEMA = (
    "file_name string, sheet_no bigint, sheet_name string, first_row bigint, rows bigint, "
    "deflated binary, size bigint, checksum bigint"
)
_MANIFEST_SCHEMA = (
    "file_name string, sheet_no bigint, sheet_name string, data_rows bigint"
)


def read_first_sheets(files_df: DataFrame, headers_only: bool = False) -> DataFrame:
    """Decode the first sheet of every ``.xlsx`` file in ``files_df``.

    ``files_df`` is a listing from ``sources.folders``, or has ``file_bytes`` instead of ``folder``.
    Each file produces a row with ``row_no`` 1, containing its header or the ``error`` that prevented
    reading it. Its non-empty data rows follow from ``row_no`` 2, with their ``sheet_row`` and
    their cells' ``texts`` and ``kinds``. All rows repeat the file's ``header``, ``size_bytes`` and
    ``data_rows`` count, and have one cell per header entry. Completely empty columns are dropped.
    With ``headers_only``, data rows are validated and counted but not returned.
    """
    source_name = "file_bytes" if "file_bytes" in files_df.columns else "folder"
    source_col = when(col("file_name").endswith(SUFFIX), col(source_name)).alias(
        "origin"
    )
    input_df = files_df.select("file_name", "size_bytes", source_col)
    decode = partial(_decode_files, 1 if headers_only else None)
    return input_df.mapInArrow(decode, from_arrow_schema(_DECODED_ROW_SCHEMA))


def _decode_files(
    rows_per_file: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    opener = FileOpener()

    def decode(name: str, size: int, source: bytes | str | None) -> Iterator[tuple]:
        if isinstance(source, str):
            with opener.open(source, name) as file:
                content = file.read() if size <= _FETCH_WHOLE_BYTES else file
                yield from _decode_file(name, size, content)
        else:
            yield from _decode_file(name, size, source)

    files = (
        [scalar.as_py() for scalar in file]
        for batch in batches
        for file in zip(*batch.columns)
    )
    rows = (row for file in files for row in islice(decode(*file), rows_per_file))
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=_DECODED_ROW_SCHEMA)


@dataclass
class _SheetLayout:
    """Sheet metadata needed before emitting any row, plus the buffered ``rows`` of a small sheet."""

    titles: dict[int, tuple[str, int]] = field(default_factory=dict)
    columns: set[int] = field(default_factory=set)
    data_rows: int = 0
    rows: list[SheetRow] | None = field(default_factory=list)


def _scan_sheet_layout(rows: Iterable[SheetRow]) -> _SheetLayout:
    layout, cell_count = _SheetLayout(), 0
    for row_number, cells in rows:
        layout.columns.update(cells)
        if row_number > 1:
            layout.data_rows += 1
        elif not layout.titles:
            layout.titles = cells
        cell_count += len(cells)
        if cell_count <= _HELD_CELLS:
            layout.rows.append((row_number, cells))
        else:
            layout.rows = None
    return layout


def _decode_file(
    name: str, size: int, content: bytes | pa.NativeFile | None
) -> Iterator[tuple]:
    layout, error = _SheetLayout(), "the file is not a workbook"
    try:
        if content is not None:
            layout, error = _scan_sheet_layout(read_first_sheet(content)), None
    except MemoryError:
        raise
    except Exception as exc:
        # A corrupt file can make the ZIP and XML readers raise almost any exception.
        error = f"{type(exc).__name__}: {exc}"
    columns = sorted(layout.columns)
    header = [layout.titles.get(column, _EMPTY_CELL)[0] for column in columns]
    rows = read_first_sheet(content) if layout.rows is None else layout.rows
    data_rows = ((row_number, cells) for row_number, cells in rows if row_number > 1)
    for row_no, (sheet_row, cells) in enumerate(
        chain([(1, layout.titles)], data_rows), start=1
    ):
        padded_cells = [cells.get(column, _EMPTY_CELL) for column in columns]
        texts = [text for text, _ in padded_cells]
        kinds = [kind for _, kind in padded_cells]
        yield name, size, error, header, layout.data_rows, row_no, sheet_row, texts, kinds


def header_row(names: Sequence[str], headings: Headings = None) -> list[Column]:
    """Build the ``row_no``, ``texts`` and ``kinds`` columns for a sheet's header row."""
    texts = column_titles(names, headings)
    kinds = array_repeat(lit(TEXT), len(names))
    return [lit(1).alias("row_no"), texts.alias("texts"), kinds.alias("kinds")]


def column_titles(names: Sequence[str], headings: Headings) -> Column:
    """Return an array literal of the header titles for the given columns."""
    return lit([(headings or {}).get(name, name) for name in names])


def data_row(
    position: Column, schema: StructType, number_digits: int = MAX_NUMBER_DIGITS
) -> list[Column]:
    """Build ``row_no``, ``texts`` and ``kinds`` for the row at 1-based ``position`` below the header.

    Integers and decimals with more than ``number_digits`` integer digits are written as text, so
    spreadsheets do not round them. Raise the limit to get numeric cells at the cost of precision.
    """
    cells = (
        _encode_cell(named(column.name), column.dataType, number_digits)
        for column in schema
    )
    texts, kinds = zip(*cells)
    row_no = (position + 1).alias("row_no")
    return [row_no, array(*texts).alias("texts"), array(*kinds).alias("kinds")]


def _encode_cell(
    value: Column, data_type: DataType, number_digits: int
) -> tuple[Column, Column]:
    text = value.cast("string")
    if isinstance(data_type, BooleanType):
        return value.cast("int").cast("string"), lit(BOOLEAN)
    if isinstance(data_type, FloatType | DoubleType):
        return text, when(F.abs(value) < float("inf"), NUMBER).otherwise(TEXT)
    if isinstance(data_type, NumericType):
        fits_precision = F.abs(value.cast("double")) < 10.0**number_digits
        return text, when(fits_precision, NUMBER).otherwise(TEXT)
    if isinstance(data_type, DateType):
        return text, lit(DATE)
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return text, lit(TIME)
    return (F.hex(value) if isinstance(data_type, BinaryType) else text), lit(TEXT)


def write_sheets(df: DataFrame, folder: str) -> DataFrame:
    """Write workbooks to ``folder`` and return the stored manifest, with one row per sheet.

    ``df`` has ``file_name``, ``sheet_no``, ``sheet_name``, ``row_no`` (1 for the header, which
    every sheet must have), ``texts`` and ``kinds``. Rows may be in any order, but only consecutive
    rows are compressed together.
    """
    spark = df.sparkSession
    output_path = str(SharedPath(spark, folder))
    (
        df.select(*_SHEET_KEYS, "row_no", "texts", col("kinds").cast("array<tinyint>"))
        .mapInArrow(_encode_rows, _CHUNK_SCHEMA)
        .repartition("file_name")
        .sortWithinPartitions("file_name", "sheet_no", "first_row")
        .mapInArrow(partial(_assemble_files, output_path), _MANIFEST_SCHEMA)
        .write.parquet(f"{output_path}/{MANIFEST_FOLDER}")
    )
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{output_path}/{MANIFEST_FOLDER}"
    )


def _encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each run of consecutive rows in a sheet as one compressed XML chunk."""
    for batch in filter(len, batches):
        xml = (
            rows_xml(batch["row_no"], batch["texts"], batch["kinds"])
            .cast("binary")
            .to_pylist()
        )
        is_boundary = np.diff(batch["row_no"].to_numpy()) != 1
        for name in _SHEET_KEYS:
            is_boundary |= np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
        yield pa.RecordBatch.from_pylist(
            [
                {name: batch[name][start].as_py() for name in _SHEET_KEYS}
                | {"first_row": batch["row_no"][start].as_py(), "rows": end - start}
                | compress(b"".join(xml[start:end]))._asdict()
                for start, end in pairwise(
                    [0, *np.flatnonzero(is_boundary) + 1, len(batch)]
                )
            ]
        )


def _assemble_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write sorted chunks to workbook files and emit a manifest row for each sheet."""
    row_counts = Counter()

    def count_and_yield_chunks(
        sheet_chunks: Iterable[dict],
    ) -> Iterator[CompressedChunk]:
        for chunk in sheet_chunks:
            row_counts[_get_sheet_key(chunk)] += chunk["rows"]
            yield CompressedChunk(*map(chunk.get, CompressedChunk._fields))

    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for file_name, file_chunks in groupby(chunks, itemgetter("file_name")):
        sheets = (
            (name, count_and_yield_chunks(group))
            for (_, _, name), group in groupby(file_chunks, _get_sheet_key)
        )
        with task_output(folder, file_name) as stream:
            write_workbook(stream, sheets)
    if row_counts:
        yield pa.RecordBatch.from_pylist(
            [
                dict(zip(_SHEET_KEYS, sheet_key), data_rows=count - 1)
                for sheet_key, count in row_counts.items()
            ]
        )


def write_page_workbooks(
    pages: Pages,
    folder: str,
    headings: Headings = None,
    number_digits: int = MAX_NUMBER_DIGITS,
) -> DataFrame:
    """Write each page as a single-sheet workbook and return the manifest."""
    schema = pages.rows.drop(*PAGE_COLUMNS).schema
    data_df = pages.rows.select(
        "page_no", *data_row(col("row_in_page"), schema, number_digits)
    )
    page_numbers_df = pages.rows.sparkSession.range(1, pages.count + 1, numPartitions=1)
    headers_df = page_numbers_df.toDF("page_no").select(
        "page_no", *header_row(schema.names, headings)
    )
    sheet_columns = {
        "file_name": format_string(f"page-%06d{SUFFIX}", "page_no"),
        "sheet_no": col("page_no"),
        "sheet_name": page_name(col("page_no"), pages.count),
    }
    return write_sheets(
        headers_df.unionByName(data_df).withColumns(sheet_columns), folder
    )


def group_file_name(key: Column) -> Column:
    """Return the file name of a group's workbook, or of its first workbook if it has several."""
    return concat(file_safe(key.cast("string")), lit(SUFFIX))


def write_group_workbooks(
    rows: DataFrame,
    folder: str,
    key: str,
    order: Order,
    rows_per_sheet: int = SHEET_DATA_ROWS,
    sheets_per_workbook: int | None = None,
    headings: Headings = None,
) -> DataFrame:
    """Write one workbook per ``key`` value, including null, and return ``data_rows`` per file.

    A group rolls over to a new sheet every ``rows_per_sheet`` rows; the task writing its file holds
    one compressed sheet in memory at a time. If ``sheets_per_workbook`` is set, a group with more
    sheets rolls over to ``<name>.2.xlsx`` and so on, each listed with its own row count.
    """
    row_no = col("_row_no")
    sheet_no = page_number(row_no, rows_per_sheet)
    file_no = (
        page_number(sheet_no, sheets_per_workbook) if sheets_per_workbook else lit(1)
    )
    name_parts = file_safe(col(key).cast("string")), when(
        file_no > 1, file_no.cast("string")
    )
    position = row_number_in_page(row_no, rows_per_sheet)
    header = struct(*header_row(rows.columns, headings))
    data = struct(*data_row(position, rows.schema))
    numbered_df = number_rows_per_group(rows, [key], order, "_row_no").select(
        concat(concat_ws(".", *name_parts), lit(SUFFIX)).alias("file_name"),
        sheet_no.alias("sheet_no"),
        concat(lit("sheet"), sheet_no.cast("string")).alias("sheet_name"),
        inline(when(position == 1, array(header, data)).otherwise(array(data))),
    )
    batch_no = page_number(col("row_no"), _ROWS_PER_BATCH)
    batched_df = numbered_df.repartition("file_name", "sheet_no", batch_no)
    manifest_df = write_sheets(
        batched_df.sortWithinPartitions(*_SHEET_KEYS, "row_no"), folder
    )
    return manifest_df.groupBy("file_name").agg(F.sum("data_rows").alias("data_rows"))
