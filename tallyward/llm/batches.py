"""Helpers for running vectorised code over text in size-limited slices."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyward.llm.expressions import temp_column_name, to_valid_utf8

# Working memory is a small multiple of this size or of the longest text, whichever is larger.
SLICE_BYTES = 2 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already sets a limit.

    The executor and its Python worker each hold a few copies of a batch outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES * 9 // 10)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``; an oversized item gets its own."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop_at_limit = int(
            np.searchsorted(
                end_offsets, end_offsets[start] - sizes[start] + limit, "right"
            )
        )
        stop = max(stop_at_limit, start + 1)
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.StringArray]]:
    """Yield ``(row_slice, texts)`` chunks of about ``SLICE_BYTES``, with nulls as empty strings.

    Individual texts are never split. Workers are reused across tasks, and each allocator would
    retain its own peak memory. To avoid that, Arrow shares the system allocator with numpy and the
    tokenizers, and unused memory is released after the last chunk.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    for row_slice in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES
    ):
        yield row_slice, texts[row_slice].fill_null("").cast(pa.string())
    pa.default_memory_pool().release_unused()


def get_bytes_and_offsets(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated UTF-8 bytes and their offsets, rebased to start at 0."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` between consecutive offsets. Empty segments sum to 0."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def cache_per_worker[S, T](
    spark: SparkSession, factory: Callable[[S], T], source: S
) -> Callable[[], T]:
    """Return a getter that lazily computes ``factory(source)`` once per Python worker.

    ``source`` is broadcast, so it must be plain data whose size does not grow with the input.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            # Objects from earlier jobs stay in memory until their reference cycles are collected.
            gc.collect()
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_build


def with_text_columns(
    df: DataFrame,
    text_col: str,
    schema_ddl: str,
    compute: Callable[[pa.StringArray], Sequence],
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to each slice of ``text_col``.

    Only the text column is sent to Python, and only once: the UDF is marked non-deterministic so
    that Spark does not duplicate it in downstream filters.
    """
    use_small_batches(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def compute_batch(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for _, text_slice in iter_text_slices(texts):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(compute(text_slice), fields)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    compute_udf = arrow_udf(compute_batch, schema).asNondeterministic()
    result_col = temp_column_name("result")
    result_df = df.withColumn(result_col, compute_udf(to_valid_utf8(text_col)))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)
