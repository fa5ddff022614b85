"""Split large CSV files on record boundaries so that multiple tasks can read each file.

A line either starts a record or continues a quoted field, depending on the preceding text. Each
block of lines is therefore scanned under both assumptions first. Record boundaries are then
resolved from one summary row per block, so no task has to read a whole file.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.sources.folders import FileOpener, estimate_read_tasks

# These regexes behave the same in Java and Python. Only a leading quote starts a quoted field.
QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"[^,\r\n]*+"
FIELD = rf'(?:"{QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_REMAINING_FIELDS = rf"(?:,{FIELD})*+(?![^\r\n])"
RECORD = rf"(?=[^\r\n]){FIELD}{_REMAINING_FIELDS}"

UNCLOSED_QUOTE = "unclosed_quote"
OVERSIZED_RECORD = "oversized_record"
# A record must fit in one column value. Larger records are rejected; a larger line fails the job.
MAX_RECORD_BYTES = 2**30

_COMPLETE_RECORDS = re.compile(rf"(?:[\r\n]++|{RECORD})*+".encode())
_REST_OF_RECORD = re.compile(
    rf'{QUOTED_CONTENT}"{_UNQUOTED_CONTENT}{_REMAINING_FIELDS}'.encode()
)
_FIRST_RECORD = re.compile(RECORD.encode())
_LINE_BREAK = re.compile(rb"[\r\n]")
_PROBE_BYTES = 2**16

_RANGE_FIELDS = {
    "folder": pa.string(),
    "file_name": pa.string(),
    "start": pa.int64(),
    "stop": pa.int64(),
}
_BLOCK_SCHEMA = pa.schema(
    {**_RANGE_FIELDS, "closed_if_outside": pa.int64(), "closed_if_inside": pa.int64()}
)
_RANGE_SCHEMA = pa.schema(
    {
        **_RANGE_FIELDS,
        "damage": pa.string(),
        "header": pa.binary(),
        "header_piece_no": pa.int64(),
    }
)
_SPLIT_SCHEMA = _RANGE_SCHEMA.append(pa.field("text", pa.binary()))


def split_files(spark: SparkSession, listing: pa.Table, block_bytes: int) -> DataFrame:
    """Return splits of about ``block_bytes``: ``file_name``, ascending ``piece_no`` and ``text``.

    Each split includes its file's ``header`` and the ``header_piece_no`` of the split that starts
    with it. A split with ``damage`` set contains lines from a malformed or oversized record.
    """
    num_tasks = estimate_read_tasks(spark, sum(listing["size_bytes"].to_pylist()))
    offsets = explode(sequence(lit(0), col("size_bytes"), lit(block_bytes)))
    return (
        spark.createDataFrame(listing)
        .withColumn("offset", offsets)
        .repartition(num_tasks)
        .mapInArrow(
            partial(_scan_blocks, block_bytes), from_arrow_schema(_BLOCK_SCHEMA)
        )
        .groupBy("file_name")
        .applyInArrow(_plan_ranges, from_arrow_schema(_RANGE_SCHEMA))
        .repartition(num_tasks)
        .mapInArrow(_fetch_ranges, from_arrow_schema(_SPLIT_SCHEMA))
        .withColumns({name: col(name).cast("string") for name in ("text", "header")})
        .withColumnRenamed("start", "piece_no")
    )


def _scan_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's line-aligned byte range and the end offset of its last complete record.

    The end offset is computed for both initial states: outside and inside a quoted field.
    """
    opener = FileOpener()
    for block in (block for batch in batches for block in batch.to_pylist()):
        with opener.open(block["folder"], block["file_name"]) as file:
            start, stop = (
                _find_line_start(file, block["offset"] + n) for n in (0, block_bytes)
            )
            if start == stop:
                continue
            text = file.read_at(stop - start, start)
        tail = _REST_OF_RECORD.match(text)
        summary = {
            "start": start,
            "stop": stop,
            "closed_if_outside": start + _COMPLETE_RECORDS.match(text).end(),
            "closed_if_inside": tail
            and start + _COMPLETE_RECORDS.match(text, tail.end()).end(),
        }
        yield pa.RecordBatch.from_pylist([block | summary], _BLOCK_SCHEMA)


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return len(BOM_UTF8) if file.read_at(len(BOM_UTF8), 0) == BOM_UTF8 else 0
    for probe_offset in range(offset - 1, file.size(), _PROBE_BYTES):
        if line_break := _LINE_BREAK.search(file.read_at(_PROBE_BYTES, probe_offset)):
            return probe_offset + line_break.end()
        if probe_offset - offset > MAX_RECORD_BYTES:
            raise ValueError(
                f"a file has a line of over {MAX_RECORD_BYTES} bytes at {offset}"
            )
    return file.size()


def _plan_ranges(summaries: pa.Table) -> pa.Table:
    blocks = summaries.sort_by("start").to_pylist()
    ranges = [
        {**blocks[0], "start": start, "stop": stop, "damage": parse_error}
        for start, stop, parse_error in _iter_record_ranges(blocks)
        if start < stop
    ]
    header = {}
    with FileOpener().open(blocks[0]["folder"], blocks[0]["file_name"]) as file:
        for split in ranges:
            text = file.read_at(split["stop"] - split["start"], split["start"]).lstrip(
                b"\r\n"
            )
            if text:
                match = _FIRST_RECORD.match(text)
                header = {
                    "header": match[0] if match else b"",
                    "header_piece_no": split["start"],
                }
                break
    return pa.Table.from_pylist([split | header for split in ranges], _RANGE_SCHEMA)


def _iter_record_ranges(blocks: list[dict]) -> Iterator[tuple[int, int, str | None]]:
    # Start offsets of the current incomplete record and of each subsequent block it spans.
    open_offsets: list[int] = []
    for block in blocks:
        end = block["closed_if_inside" if open_offsets else "closed_if_outside"]
        open_offsets.append(block["start"])
        if end is None:
            continue
        if end - open_offsets[0] > MAX_RECORD_BYTES:
            yield from (
                (*bounds, OVERSIZED_RECORD) for bounds in pairwise([*open_offsets, end])
            )
        else:
            yield open_offsets[0], end, None
        open_offsets = [end] if end < block["stop"] else []
    yield from (
        (*bounds, UNCLOSED_QUOTE)
        for bounds in pairwise([*open_offsets, blocks[-1]["stop"]])
    )


def _fetch_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opener = FileOpener()
    for split in (split for batch in batches for split in batch.to_pylist()):
        with opener.open(split["folder"], split["file_name"]) as file:
            text = file.read_at(split["stop"] - split["start"], split["start"])
        yield pa.RecordBatch.from_pylist([{**split, "text": text}], _SPLIT_SCHEMA)
