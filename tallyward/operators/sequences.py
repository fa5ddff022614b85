"""Skew-tolerant window operations and as-of joins over the ordered rows of each key.

A plain window sorts all rows of a key in one task. These operators split each key into *buckets*,
whose numbers are non-decreasing in the sort order, such as the week of a timestamp. Windows run
within a bucket, and only one summary row per bucket is used across buckets. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    inline,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
)

from tallyward.functions.times import SECONDS_PER_DAY, epoch_seconds
from tallyward.workspace import materialize

_BUCKET_COLUMN = "_bucket"
_WEEK_SECONDS = 7 * SECONDS_PER_DAY


def week_bucket(timestamp: Column) -> Column:
    """Bucket timestamps by week: at most 604,800 rows per bucket at one row per key and second."""
    return floor(epoch_seconds(timestamp) / _WEEK_SECONDS)


def _bucket_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return Window.partitionBy(*keys, _BUCKET_COLUMN).orderBy(*order)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_buckets_window(
    keys: Sequence[str], order: Column | str = _BUCKET_COLUMN
) -> WindowSpec:
    """Return a window over a key's preceding buckets in ``order``, given one row per bucket."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    bucket: Column,
    order: str,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the running sum of ``value`` per key, including the current row."""
    bucketed = rows.withColumn(_BUCKET_COLUMN, bucket)
    offsets = (
        bucketed.groupBy(*keys, _BUCKET_COLUMN)
        .agg(F.sum(value).alias("_own"))
        .select(
            *keys,
            _BUCKET_COLUMN,
            F.sum("_own").over(_preceding_buckets_window(keys)).alias("_earlier"),
        )
    )
    sum_in_bucket = F.sum(value).over(_cumulative_window(_bucket_window(keys, [order])))
    running_total = (coalesce("_earlier", lit(0)) + sum_in_bucket).alias(name)
    return bucketed.join(offsets, [*keys, _BUCKET_COLUMN]).select(
        *rows.columns, running_total
    )


def with_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    bucket: Column,
    order: str,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the lag of a non-null ``value``, or null on a key's first row."""
    bucketed = rows.withColumn(_BUCKET_COLUMN, bucket)
    cross_bucket_window = Window.partitionBy(*keys).orderBy(_BUCKET_COLUMN)
    boundary_values = (
        bucketed.groupBy(*keys, _BUCKET_COLUMN)
        .agg(max_by(value, order).alias("_last"))
        .select(
            *keys,
            _BUCKET_COLUMN,
            lag("_last").over(cross_bucket_window).alias("_earlier"),
        )
    )
    previous = coalesce(lag(value).over(_bucket_window(keys, [order])), "_earlier")
    return bucketed.join(boundary_values, [*keys, _BUCKET_COLUMN]).select(
        *rows.columns, previous.alias(name)
    )


def number_runs(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    bucket: Column,
    order: str,
    value: str,
    breaks: Callable[[Column, Column], Column],
    name: str,
) -> DataFrame:
    """Number each key's runs of consecutive rows from 1 in column ``name`` (gaps and islands).

    A new run starts where ``breaks(previous, current)`` is true for ``value`` in adjacent rows.
    """
    bucket_window = _bucket_window(keys, [order])
    with_breaks = (
        rows.withColumn(_BUCKET_COLUMN, bucket)
        .withColumn("_breaks", breaks(lag(value).over(bucket_window), col(value)))
        .withColumn(
            "_breaks", count_if("_breaks").over(_cumulative_window(bucket_window))
        )
    )
    bucket_stats = with_breaks.groupBy(*keys, _BUCKET_COLUMN).agg(
        min_by(value, order).alias("_first"),
        max_by(value, order).alias("_last"),
        F.max("_breaks").alias("_inner"),
    )
    cross_bucket_window = Window.partitionBy(*keys).orderBy(_BUCKET_COLUMN)
    is_new_run = coalesce(
        breaks(lag("_last").over(cross_bucket_window), col("_first")), lit(True)
    )
    first_run = F.sum("_opened").over(_cumulative_window(cross_bucket_window)) - col(
        "_inner"
    )
    offsets = bucket_stats.withColumn(
        "_opened", is_new_run.cast("int") + col("_inner")
    ).select(*keys, _BUCKET_COLUMN, first_run.alias("_first_run"))
    run_no = col("_first_run") + col("_breaks")
    return with_breaks.join(offsets, [*keys, _BUCKET_COLUMN]).select(
        *rows.columns, run_no.alias(name)
    )


def join_asof_bidirectional(
    events: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    *,
    event_time: str,
    reading_time: str,
) -> DataFrame:
    """As-of join each event to its nearest readings, as nullable structs ``before`` and ``after``.

    A reading at the same time as the event counts as ``before``. Both inputs must have one row per
    key and time. They are unioned into one timeline, which avoids a many-to-many join.
    """
    reading_cols = [
        name for name in readings.columns if name not in (*keys, reading_time)
    ]
    event_cols = [name for name in events.columns if name not in keys]
    reading = struct(reading_time, *reading_cols)
    timeline = materialize(
        readings.select(
            *keys, col(reading_time).alias(event_time), reading.alias("_reading")
        )
        .unionByName(events, allowMissingColumns=True)
        .withColumns(
            {
                _BUCKET_COLUMN: week_bucket(col(event_time)),
                "_is_event": isnull("_reading"),
            }
        )
    )
    boundary_readings = (
        timeline.groupBy(*keys, _BUCKET_COLUMN)
        .agg(F.max("_reading").alias("_last"), F.min("_reading").alias("_first"))
        .select(
            *keys,
            _BUCKET_COLUMN,
            F.max("_last").over(_preceding_buckets_window(keys)).alias("_earlier"),
            F.min("_first")
            .over(_preceding_buckets_window(keys, desc(_BUCKET_COLUMN)))
            .alias("_later"),
        )
    )
    asc_window = _cumulative_window(_bucket_window(keys, [event_time, "_is_event"]))
    desc_window = _cumulative_window(
        _bucket_window(keys, [desc(event_time), desc("_is_event")])
    )
    nearest = {
        "before": coalesce(F.max("_reading").over(asc_window), "_earlier"),
        "after": coalesce(F.min("_reading").over(desc_window), "_later"),
    }
    return (
        timeline.join(boundary_readings, [*keys, _BUCKET_COLUMN])
        .withColumns(nearest)
        .filter("_is_event")
        .select(*keys, *event_cols, *nearest)
    )


def join_asof_backward(
    events: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    *,
    event_time: str,
    reading_time: str,
) -> DataFrame:
    """As-of join each event to its key's latest reading at or before it, with nulls if none."""
    joined = join_asof_bidirectional(
        events, readings, keys, event_time=event_time, reading_time=reading_time
    )
    return joined.select("*", "before.*").drop("before", "after")


def with_rolling_sum(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    value: str,
    seconds: int,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the per-key sum of ``value`` over ``(time - seconds, time]``.

    ``rows`` must have one row per key and time. Each value is added when it enters the window and
    subtracted when it expires, so the cost is independent of the number of rows per window. A value
    that expires in the next bucket is replicated to that bucket.
    """
    bucket_seconds = max(_WEEK_SECONDS, seconds)
    start = col("_start")
    start_bucket = floor(start / bucket_seconds)
    deltas = array(
        struct(start.alias("_at"), col(value).alias("_step")),
        struct((start + seconds).alias("_at"), (-col(value)).alias("_step")),
    )
    return (
        rows.withColumn("_start", epoch_seconds(col(time)))
        .withColumn(
            _BUCKET_COLUMN,
            explode(sequence(start_bucket, floor((start + seconds) / bucket_seconds))),
        )
        .select("*", inline(deltas))
        .withColumn(name, F.sum("_step").over(_bucket_window(keys, ["_at"])))
        .filter((col("_at") == start) & (col(_BUCKET_COLUMN) == start_bucket))
        .select(*rows.columns, name)
    )
