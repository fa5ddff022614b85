"""Forecast daily booked revenue per store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    when,
)

from tallyward.functions.numbers import divide_or_zero
from tallyward.invoices.revenue import daily_store_revenue
from tallyward.workspace import materialize

# Exponential decay half-lives in weeks, for store and weekday shares and for the revenue level.
SHARE_HALF_LIFE = 13
LEVEL_HALF_LIFE = 2


def forecast_revenue(lines: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast each store's revenue for ``days`` days from ``start``, using lines booked earlier.

    Daily revenue for a single store is noisy, so trend and seasonality are pooled across stores.
    ``forecast`` is the product of the store's long-run weekly revenue, the chain-wide ratio of
    recent to long-run revenue, and the chain-wide weekday share. The output also includes the
    ``actual`` revenue and a seasonal naive ``baseline``: revenue on the same weekday in the week
    before ``start``.
    """
    day = col("booked_day")
    revenue = col("revenue")
    weeks_ago = col("weeks_ago")
    daily_revenue = materialize(
        daily_store_revenue(lines.filter(isnotnull("store_code")))
    )
    history = daily_revenue.filter(day < start).withColumns(
        {
            "weeks_ago": floor((datediff(lit(start), day) - 1) / 7),
            "weekday": F.weekday(day),
        }
    )
    long_decay = 0.5 ** (1 / SHARE_HALF_LIFE)
    recent_decay = 0.5 ** (1 / LEVEL_HALF_LIFE)
    long_run_total = F.sum(revenue * F.pow(long_decay, weeks_ago))
    recent_weight_sum = (1 - F.pow(recent_decay, F.max(weeks_ago) + 1)) / (
        1 - recent_decay
    )
    weekly_level = F.sum(revenue * F.pow(recent_decay, weeks_ago)) / recent_weight_sum
    weekday_totals = (
        F.sum(when(col("weekday") == weekday, revenue * F.pow(long_decay, weeks_ago)))
        for weekday in range(7)
    )
    weekday_factors = array(
        *(
            divide_or_zero(total, long_run_total)
            * divide_or_zero(weekly_level, long_run_total)
            for total in weekday_totals
        )
    )
    chain_factors = history.agg(weekday_factors).scalar()

    last_week = (
        F.sum(
            when((weeks_ago == 0) & (col("weekday") == weekday), revenue).otherwise(0.0)
        )
        for weekday in range(7)
    )
    horizon = sequence(lit(start), date_add(lit(start), days - 1))
    return (
        history.groupBy("store_code")
        .agg(long_run_total.alias("long_run"), array(*last_week).alias("last_week"))
        .withColumn("booked_day", explode(horizon))
        .join(daily_revenue, ["store_code", "booked_day"], "left")
        .select(
            "store_code",
            day.alias("forecast_day"),
            coalesce(revenue, lit(0.0)).alias("actual"),
            col("last_week")[F.weekday(day)].alias("baseline"),
            (col("long_run") * chain_factors[F.weekday(day)]).alias("forecast"),
        )
    )
