"""Lossless CSV reading and writing.

Fields are comma-separated and double-quoted where needed, with embedded quotes doubled.
A quote starts a quoted field only as the field's first character. Other quotes and backslashes are
literal characters, and an empty field is null.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    get,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallyward.functions.times import format_timestamp
from tallyward.operators.columns import named
from tallyward.sources.csv_splits import (
    FIELD,
    QUOTED_CONTENT,
    RECORD,
    UNCLOSED_QUOTE,
    split_files,
)
from tallyward.sources.folders import FileOpener, distribute_files, list_files

SUFFIX = ".csv"
# Spark's reader cannot split multiline CSV files, so limit the size of each output file.
ROWS_PER_FILE = 500_000
# Files up to this size are parsed whole; larger files are parsed in splits of about this size.
WHOLE_FILE_BYTES = 32 * 2**20

_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
# A record with an unclosed quote consumes the rest of the input.
_RECORD_OR_REMAINDER = rf"{RECORD}|[^\r\n][\s\S]*+"
_BYTE_ORDER_MARK = "\ufeff"


def write_csv(df: DataFrame, path: str) -> int:
    """Write UTF-8 CSV files, each with a header, and return the number of rows written."""
    timestamp_cols = [
        name for name, data_type in df.dtypes if data_type.startswith("timestamp")
    ]
    # With a single column, an unquoted empty field would produce a blank line, which readers skip.
    empty_value = '""' if len(df.columns) == 1 else ""
    string_cols = {name: format_timestamp(named(name)) for name in timestamp_cols}
    if empty_value:
        [name] = df.columns
        string_cols[name] = coalesce(
            string_cols.get(name, named(name).cast("string")), lit("")
        )
    observation = Observation()
    (
        df.withColumns(string_cols)
        .observe(observation, count(lit(1)).alias("rows"))
        .write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE, emptyValue=empty_value
        )
        .csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    )
    return observation.get.get("rows", 0)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_csv` output with all columns as strings. Fail fast on malformed files."""
    strict_options = {"mode": "FAILFAST", "enforceSchema": "false"}
    return spark.read.options(**_CSV_OPTIONS, **strict_options, multiLine=True).csv(
        path
    )


def parse_csv_texts(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse data records from files given as ``file_name`` and ``text``. Schemas may differ.

    Each of ``columns`` is looked up by its uppercase name in the file's own header, and is null if
    missing. The output also includes ``file_name``, ``position`` (ascending within the file), the
    raw ``record`` and its ``problem``: ``unclosed_quote``, ``wrong_field_count``, or null for a
    valid record. A record with an unclosed quote is reported line by line.
    """
    text = col("text")
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    splits = files.select("file_name", without_bom.alias("text")).withColumns(
        {
            "piece_no": lit(0),
            "header_piece_no": lit(0),
            "header": regexp_extract(text, rf"\A[\r\n]*+({RECORD})", 1),
            "damage": lit(None).cast("string"),
        }
    )
    return _parse_splits(splits, columns)


def parse_csv_folder(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Parse a directory's ``.csv`` files of any name and size, as in :func:`parse_csv_texts`."""
    listing = list_files(spark, input_dir, (SUFFIX,))
    listing = listing.filter(pc.ends_with(listing["file_name"], SUFFIX))
    is_large = pc.greater(listing["size_bytes"], whole_file_bytes)
    small_files = distribute_files(spark, listing.filter(pc.invert(is_large)))
    contents = small_files.mapInArrow(
        _read_whole_files, "file_name string, text binary"
    )
    records = parse_csv_texts(
        contents.withColumn("text", col("text").cast("string")), columns
    )
    if len(large_files := listing.filter(is_large)):
        splits = split_files(spark, large_files, whole_file_bytes)
        records = records.unionByName(_parse_splits(splits, columns))
    return records


def _read_whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opener = FileOpener()
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with opener.open(entry["folder"], entry["file_name"]) as file:
            yield pa.record_batch(
                {"file_name": [entry["file_name"]], "text": [file.read()]}
            )


def _parse_splits(splits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse file splits that start on a record boundary and include their file's ``header``."""
    header, fields = col("header"), col("fields")
    ordinals = array(
        *(array_position(header, name.upper()).cast("int") for name in columns)
    )
    is_header = (col("piece_no") == col("header_piece_no")) & (col("record_no") == 0)
    parse_error = coalesce(
        "flaw", when(size(fields) != col("width"), "wrong_field_count")
    )
    position = struct(col("piece_no").cast("bigint").alias("piece_no"), "record_no")
    splits_with_layout = splits.withColumn("header", _fields(header)).withColumns(
        {"places": ordinals, "width": size(header)}
    )
    return (
        _explode_records(splits_with_layout)
        .filter(~is_header)
        .withColumn("fields", when(isnull("flaw"), _fields(col("record"))))
        .select(
            "file_name",
            position.alias("position"),
            "record",
            parse_error.alias("problem"),
            *(
                get(fields, col("places")[i] - 1).alias(name)
                for i, name in enumerate(columns)
            ),
        )
    )


def _explode_records(splits: DataFrame) -> DataFrame:
    """Explode splits into one row per ``record``, or per line if malformed (``flaw`` is set)."""
    text, segment = col("text"), col("stretch")
    records = regexp_extract_all(text, lit(_RECORD_OR_REMAINDER), 0)
    segments = when(isnull("damage"), records).otherwise(array(text))
    has_unclosed_quote = segment.contains('"') & ~segment.rlike(rf"\A{RECORD}\z")
    lines = regexp_extract_all(segment, lit(r"[^\r\n]++"), 0)
    record_or_lines = when(isnull("flaw"), array(segment)).otherwise(lines)
    return (
        splits.select("*", posexplode(segments).alias("stretch_no", "stretch"))
        .withColumn(
            "flaw", coalesce("damage", when(has_unclosed_quote, UNCLOSED_QUOTE))
        )
        .select("*", posexplode(record_or_lines).alias("line_no", "record"))
        .withColumn("record_no", col("stretch_no") + col("line_no"))
    )


def _fields(record: Column) -> Column:
    """Parse a record into field values. Most records have no quotes and are split on commas."""

    def parse_field(field: Column) -> Column:
        inner, suffix = (
            regexp_extract(field, rf'(?s)"({QUOTED_CONTENT})"(.*)', n) for n in (1, 2)
        )
        unquoted = concat(replace(inner, lit('""'), lit('"')), suffix)
        is_empty = field.isin("", '""')
        return (
            when(is_empty, None).when(field.startswith('"'), unquoted).otherwise(field)
        )

    matched_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({FIELD}),"), 1
    )
    raw_fields = when(record.contains('"'), matched_fields).otherwise(
        split(record, ",")
    )
    return transform(raw_fields, parse_field)
