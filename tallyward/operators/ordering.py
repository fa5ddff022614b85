"""Global row numbering, pagination and slicing without moving all data to a single partition.

``order`` must uniquely identify each row for the result to be deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
)

from tallyward.operators.columns import named, require_columns_absent
from tallyward.operators.joins import join_group_aggregates
from tallyward.workspace import materialize

Order = Sequence[Column | str]

# Columns holding a row's slice (range partition) ID and its position within that slice.
SLICE_ID_COLUMN = "_slice"
POSITION_COLUMN = "_place"

PAGE_COLUMNS = ("page_no", "row_in_page", "page_name")

# When offset + limit is at most this many rows, a top-k is cheaper than a full sort.
TOP_K_ROWS = 10_000
# Approximate maximum number of rows sorted per task, when the table size is known.
ROWS_PER_SLICE = 500_000

# ``monotonically_increasing_id`` stores the position within a partition in its lower 33 bits.
_POSITION_MASK = 2**33 - 1


def sort_into_slices(df: DataFrame, order: Order, expected_rows: int = 0) -> DataFrame:
    """Range-partition and sort ``df``, adding 0-based ``SLICE_ID_COLUMN`` and ``POSITION_COLUMN``.

    Boundaries are sampled from the data, so partitions are similar in size and a skewed leading
    value spans many of them. The result is materialized so that all readers see the same
    boundaries. The partition count is raised above the shuffle partition setting if
    ``expected_rows`` requires it.
    """
    required_partitions = -(-expected_rows // ROWS_PER_SLICE)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_args = (
        [required_partitions] if required_partitions > shuffle_partitions else []
    )
    sorted_df = df.repartitionByRange(*partition_args, *order).sortWithinPartitions(
        *order
    )
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return materialize(
        sorted_df.withColumns(
            {SLICE_ID_COLUMN: spark_partition_id(), POSITION_COLUMN: position}
        )
    )


def _number_and_count_rows(
    df: DataFrame, order: Order, output_col: str, expected_rows: int = 0
) -> tuple[DataFrame, int]:
    require_columns_absent(df, [output_col, SLICE_ID_COLUMN, POSITION_COLUMN])
    slices = sort_into_slices(df, order, expected_rows)
    # Only one count per slice is collected to the driver.
    sizes = dict(slices.groupBy(SLICE_ID_COLUMN).count().collect())
    ordered_sizes = (
        sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sizes, initial=1))
    offset = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        col(SLICE_ID_COLUMN)
    ]
    numbered = slices.withColumn(POSITION_COLUMN, offset + col(POSITION_COLUMN)).drop(
        SLICE_ID_COLUMN
    )
    return numbered.withColumnRenamed(POSITION_COLUMN, output_col), offsets[-1] - 1


def number_rows(df: DataFrame, order: Order, output_col: str = "row_no") -> DataFrame:
    """Add a global 1-based row number according to ``order``."""
    return _number_and_count_rows(df, order, output_col)[0]


def number_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups of any size."""
    numbered = number_rows(df, [*keys, *order], output_col)
    groups = numbered.groupBy(*keys).agg(
        F.min(output_col).alias("_first"), F.count("*").alias("_size")
    )
    joined = join_group_aggregates(
        numbered, groups, keys, size="_size", spread_by=[output_col]
    )
    return joined.withColumn(output_col, col(output_col) - col("_first") + 1).drop(
        "_first", "_size"
    )


def page_number(row_no: Column, page_size: int) -> Column:
    """Return the 1-based page number for a row number."""
    return call_function("div", row_no - 1, lit(page_size)) + 1


def row_number_in_page(row_no: Column, page_size: int) -> Column:
    """Return a row's 1-based position within its page."""
    return ((row_no - 1) % page_size + 1).cast("int")


def page_name(page_no: Column, page_count: int) -> Column:
    """Return ``page`` if there is only one page, otherwise ``1. page``, ``2. page`` and so on."""
    return (
        lit("page")
        if page_count == 1
        else concat(page_no.cast("string"), lit(". page"))
    )


@dataclass(frozen=True)
class Pages:
    """Rows with ``page_no``, ``row_in_page`` and ``page_name``. An empty table has one page."""

    rows: DataFrame
    count: int


def paginate(df: DataFrame, order: Order, page_size: int) -> Pages:
    """Split the sorted rows into pages of ``page_size``. Only the last page may be partial."""
    if page_size < 1:
        raise ValueError(f"a page needs room for at least one row, not {page_size}")
    require_columns_absent(df, PAGE_COLUMNS)
    numbered, row_count = _number_and_count_rows(df, order, "_row_no", df.count())
    page_count = max(1, -(-row_count // page_size))
    page_no = page_number(col("_row_no"), page_size)
    paginated = numbered.withColumns(
        {
            "page_no": page_no,
            "row_in_page": row_number_in_page(col("_row_no"), page_size),
            "page_name": page_name(page_no, page_count),
        }
    )
    return Pages(paginated.drop("_row_no"), page_count)


def slice_rows(df: DataFrame, order: Order, offset: int, limit: int) -> DataFrame:
    """Apply ``offset`` and ``limit`` to rows sorted by ``order``, adding the global ``row_no``."""
    if offset < 0 or limit < 0:
        raise ValueError("the numbers of rows to skip and to take cannot be negative")
    require_columns_absent(df, ["row_no"])
    if offset + limit <= TOP_K_ROWS:
        top_k = (
            df.orderBy(*order)
            .limit(offset + limit)
            .coalesce(1)
            .sortWithinPartitions(*order)
        )
        numbered = top_k.withColumn("row_no", monotonically_increasing_id() + 1)
    else:
        numbered, _ = _number_and_count_rows(df, order, "row_no", df.count())
    selected = numbered.filter(col("row_no").between(offset + 1, offset + limit))
    return selected.select("row_no", *map(named, df.columns))
