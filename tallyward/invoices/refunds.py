"""Match refunds to the sales they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, floor, isnull, struct, when

from tallyward.invoices.lines import booking_order
from tallyward.operators.joins import semi_join_keys
from tallyward.operators.ordering import number_rows
from tallyward.operators.sequences import with_previous_value, with_running_total
from tallyward.workspace import materialize

BUCKET_LINES = 100_000

_REFUND_MATCH_KEY = ["customerno", "main_category_code", "size"]


def match_refunds(lines_df: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """Return every refund in the prepared lines, with ``sale_line_id`` and ``days_since_sale``.

    Matching is LIFO in booking order: a refund reverses the latest unreversed sale with the same
    customer and goods code and the opposite amount. Both columns are null if there is no match.

    This is equivalent to bracket matching. A running total of +1 per sale and -1 per refund gives
    the nesting depth, and each refund matches the previous line at the same depth. No task needs a
    customer's full history: window partitions hold at most ``bucket_lines`` lines.
    """
    output_cols = [
        "line_id",
        "customerno",
        "main_category_code",
        "store_code",
        "revenue",
    ]
    amount = col("amount")
    is_refund = col("is_refund")
    transactions_df = lines_df.filter(amount != 0).select(
        *output_cols,
        "booked_at",
        F.abs(amount).alias("size"),
        (amount < 0).alias("is_refund"),
    )
    refunds_df = materialize(transactions_df.filter(is_refund))
    candidates_df = semi_join_keys(
        transactions_df,
        refunds_df.select(*_REFUND_MATCH_KEY).dropna(),
        spread_by=["line_id"],
    )
    ordered_df = number_rows(
        materialize(candidates_df), [*_REFUND_MATCH_KEY, *booking_order()]
    )

    window_args = {"bucket": floor(col("row_no") / bucket_lines), "order": "row_no"}
    delta = when(is_refund, -1).otherwise(1)
    balance_df = with_running_total(
        ordered_df, _REFUND_MATCH_KEY, **window_args, value=delta, name="height"
    )
    depth_df = materialize(
        balance_df.withColumn("step", col("height") + is_refund.cast("int"))
    )
    sale = struct("line_id", "booked_at")
    paired_df = with_previous_value(
        depth_df, [*_REFUND_MATCH_KEY, "step"], **window_args, value=sale, name="sale"
    )

    days = datediff(col("booked_at").cast("date"), col("sale.booked_at").cast("date"))
    null_key_df = refunds_df.filter(isnull("customerno") | isnull("main_category_code"))
    return (
        paired_df.filter(is_refund)
        .select(
            *output_cols,
            col("sale.line_id").alias("sale_line_id"),
            days.alias("days_since_sale"),
        )
        .unionByName(null_key_df.select(*output_cols), allowMissingColumns=True)
    )
