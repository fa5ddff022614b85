"""Customer analytics on prepared invoice lines, complementing the customer dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    min_by,
    sequence,
    struct,
    trim,
    when,
)

from tallyward.functions.numbers import total
from tallyward.functions.times import month_index, truncate_to_month
from tallyward.operators.components import connected_components
from tallyward.operators.groups import aggregate_with_subtotals
from tallyward.operators.joins import join_group_aggregates
from tallyward.operators.ordering import (
    POSITION_COLUMN,
    SLICE_ID_COLUMN,
    sort_into_slices,
)
from tallyward.operators.sequences import number_runs
from tallyward.workspace import materialize

# Placeholder that the point-of-sale system records for an unknown date of birth.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)
# Each HyperLogLog sketch has 2**14 registers: at most about 8 kB, with an error of about 0.8%.
SKETCH_PRECISION = 14

_DAYS_PER_MASK = 62


def summarise_fee_payers(lines: DataFrame) -> DataFrame:
    """Return fee line counts and revenue for each customer charged a seller or depot fee."""
    measures = []
    for fee in ("seller_fee", "depot_fee"):
        is_fee = col(f"is_{fee}")
        measures.append(count_if(is_fee).alias(f"{fee}_lines"))
        measures.append(total(when(is_fee, col("amount"))).alias(f"{fee}_revenue"))
    is_charged = isnotnull("customerno") & (col("is_seller_fee") | col("is_depot_fee"))
    return lines.filter(is_charged).groupBy("customerno").agg(*measures)


def find_profile_conflicts(
    lines: DataFrame, attributes: Sequence[str] = ("state", "gender", "name_surname")
) -> DataFrame:
    """Find customer attributes with conflicting values, of which the dashboard shows only the first.

    Finding the first value requires a sort, so lines are pre-aggregated by session and attributes.
    """
    session_keys = ["customerno", "session_no"]
    first_position = F.min(struct("session_no", "line_id"))
    value_counts = (
        lines.filter(isnotnull("customerno"))
        .groupBy(*dict.fromkeys([*session_keys, *attributes]))
        .agg(count("*").alias("lines"), F.min("line_id").alias("line_id"))
        .unpivot(
            [*session_keys, "line_id", "lines"], list(attributes), "attribute", "value"
        )
        .filter(isnotnull("value"))
        .groupBy("customerno", "attribute", "value")
        .agg(F.sum("lines").alias("lines"), first_position.alias("first"))
    )
    most_frequent_value = min_by("value", struct(-col("lines"), "value"))
    return (
        value_counts.groupBy("customerno", "attribute")
        .agg(
            count("*").alias("distinct_values"),
            min_by("value", "first").alias("shown_value"),
            most_frequent_value.alias("commonest_value"),
            (F.sum("lines") - min_by("lines", "first")).alias("disagreeing_lines"),
        )
        .filter(col("distinct_values") > 1)
    )


def build_state_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's ``state``, in booking order."""
    valid_lines = lines.select("customerno", "booked_at", "line_id", "state").dropna()
    numbered = number_runs(
        sort_into_slices(valid_lines, ["customerno", "booked_at", "line_id"]),
        ["customerno"],
        bucket=col(SLICE_ID_COLUMN),
        order=POSITION_COLUMN,
        value="state",
        breaks=lambda previous, current: previous != current,
        name="own_period",
    )
    # Also explode each line into the previous period, whose ``valid_to`` is the earliest such booking.
    own_period = col("own_period")
    is_own_period = col("period_no") == own_period
    return (
        numbered.withColumn("period_no", explode(array(own_period, own_period - 1)))
        .filter(col("period_no") > 0)
        .groupBy("customerno", "period_no")
        .agg(
            F.max(when(is_own_period, col("state"))).alias("state"),
            F.min(when(is_own_period, col("booked_at"))).alias("valid_from"),
            F.min(when(~is_own_period, col("booked_at"))).alias("valid_to"),
            count_if(is_own_period).alias("lines"),
        )
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention by first active month and whether that month included a bundle."""
    month = col("month")
    cohort_keys = ["cohort_month", "began_with_bundle"]
    customer_window = Window.partitionBy("customerno").orderBy(month)
    cohort_window = Window.partitionBy(*cohort_keys).orderBy("months_since")
    months_since = month_index(month) - month_index(col("cohort_month"))
    return (
        lines.dropna(subset=["customerno", "booked_at"])
        .groupBy("customerno", truncate_to_month(col("booked_at")).alias("month"))
        .agg(bool_or("is_bundle").alias("has_bundle"))
        .withColumns(
            {
                "cohort_month": first(month).over(customer_window),
                "began_with_bundle": first("has_bundle").over(customer_window),
            }
        )
        .groupBy(*cohort_keys, months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_customers", first("active_customers").over(cohort_window))
        .withColumn("retention", col("active_customers") / col("cohort_customers"))
    )


def count_daily_present_customers(lines: DataFrame, year: int) -> DataFrame:
    """Count the customers present per store and day of ``year``, based on enter and leave dates.

    A stay without a leave date is open-ended. Stays are encoded as bitmasks over fixed blocks of
    days, so overlapping stays merge with a bitwise OR instead of being exploded into daily rows.
    """
    year_start = lit(date(year, 1, 1))
    year_end = lit(date(year, 12, 31))
    first_day = col("first")
    last_day = col("last")
    block_start = col("start")
    stays = lines.dropna(subset=["store_code", "customerno", "enter_date"]).select(
        "store_code",
        "customerno",
        datediff(greatest("enter_date", year_start), year_start).alias("first"),
        datediff(least("leave_date", year_end), year_start).alias("last"),
    )
    block_starts = sequence(
        first_day - first_day % _DAYS_PER_MASK, last_day, lit(_DAYS_PER_MASK)
    )
    start_bit, end_bit_exclusive = (
        call_function("shiftleft", lit(1).cast("bigint"), day_offset)
        for day_offset in (
            greatest(first_day - block_start, lit(0)),
            least(last_day - block_start + 1, lit(_DAYS_PER_MASK)),
        )
    )
    return (
        stays.withColumn("start", explode(when(first_day <= last_day, block_starts)))
        .groupBy("store_code", "customerno", block_start)
        .agg(bit_or(end_bit_exclusive - start_bit).alias("days"))
        .groupBy("store_code", block_start, "days")
        .count()
        .withColumn("bit", explode(sequence(lit(0), lit(_DAYS_PER_MASK - 1))))
        .filter(bit_get("days", "bit") == 1)
        .groupBy(
            "store_code",
            date_add(year_start, block_start + col("bit")).alias("stay_day"),
        )
        .agg(F.sum("count").alias("customers"))
    )


def find_linked_accounts(lines: DataFrame) -> DataFrame:
    """Group customer numbers that are transitively linked by a shared name and date of birth.

    Each group is identified by its smallest customer number. An account is linked only to the
    smallest account of each of its identities, which avoids generating all pairs for a common name.
    """
    name = trim("name_surname")
    birth_date = col("birth_date").cast("date")
    identity = when(
        (name != "") & (birth_date != UNKNOWN_BIRTH_DATE),
        concat_ws(" ", birth_date, name),
    )
    accounts = materialize(
        lines.filter(isnotnull("customerno"))
        .select("customerno", identity.alias("identity"))
        .distinct()
    )
    identified_accounts = accounts.filter(isnotnull("identity"))
    identities = identified_accounts.groupBy("identity").agg(
        F.min("customerno").alias("first_account"), count("*").alias("accounts")
    )
    edges = join_group_aggregates(
        identified_accounts,
        identities,
        ["identity"],
        size="accounts",
        spread_by=["customerno"],
    ).select("customerno", "first_account")
    groups = connected_components(edges).withColumnRenamed("node", "customerno")
    return (
        accounts.select("customerno")
        .distinct()
        .join(groups, "customerno", "left")
        .select(
            "customerno",
            coalesce("root", "customerno").alias("group_customerno"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def build_customer_sketches(lines: DataFrame) -> DataFrame:
    """Build a line count and a HyperLogLog sketch of customers for each store and month."""
    return (
        lines.dropna(subset=["store_code", "customerno", "booked_at"])
        .groupBy(
            "store_code", truncate_to_month(col("booked_at")).alias("booked_month")
        )
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("customerno", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by store, by month, by both and overall by merging sketches."""
    store, month = "store_code", "booked_month"
    return aggregate_with_subtotals(
        sketches,
        {"store_month": [store, month], "store": [store], "month": [month], "all": []},
        [
            F.sum("lines").alias("lines"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        ],
    )
