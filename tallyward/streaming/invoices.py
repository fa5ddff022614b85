"""Streaming jobs that maintain tables from raw invoice lines and their corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from tallyward.invoices.allocation import UNBUNDLING_INPUT_COLUMNS, unbundle
from tallyward.invoices.changes import LineStore
from tallyward.invoices.dashboard import (
    aggregate_customer_totals,
    build_dashboard_from_totals,
    compute_direct_contributions,
    compute_allocation_deltas,
    summarise_bundles,
)
from tallyward.invoices.lines import SESSION_KEY, prepare_lines
from tallyward.invoices.revenue import daily_store_revenue
from tallyward.invoices.rules import DEFAULT_RULES, InvoiceRules
from tallyward.operators.joins import semi_join_keys, narrow_down
from tallyward.sources.stored import StoredTable
from tallyward.streaming.jobs import StreamJob, write_batch_idempotently

_MONTH_COLUMN = "business_month"


def _with_business_month(rows: DataFrame) -> DataFrame:
    """Add the partition column: the session's month as ``yyyyMM``, or 0 for a non-date tag."""
    month = regexp_extract("date_tag", r"\A(?:19|20)\d\d[01]\d", 0).try_cast("int")
    return rows.withColumn(_MONTH_COLUMN, coalesce(month, lit(0))).hint(
        "rebalance", _MONTH_COLUMN
    )


def _append_to_history(table: StoredTable, rows: DataFrame, batch_id: int) -> DataFrame:
    """Append a batch to the table and return the full history of the affected sessions.

    Rows from the current batch are flagged ``is_new``. For a large batch, the result also includes
    other sessions in the same months, since filtering them out would require a shuffle. Partitions
    for other months are not read.
    """
    batch_df = rows.withColumn("batch_id", lit(batch_id).cast("bigint"))
    write_batch_idempotently(table, _with_business_month(batch_df), batch_id)
    appended_df = table.last_appended()
    history_df = narrow_down(
        table.read_partitions_of(appended_df), appended_df.select(*SESSION_KEY)
    )
    return history_df.withColumn("is_new", col("batch_id") == batch_id)


class LiveDashboard(StreamJob):
    """Maintains the customer dashboard by applying each batch's session deltas to customer totals.

    Profiles, fee flags and regular revenue are aggregated directly into the totals. Only bundle and
    component sums are retained, one row per session and batch, because a late-arriving line can
    change the session's allocation ratio.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: InvoiceRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder, rules)
        self.summaries = StoredTable(
            spark, f"{folder}/sessions", partition_by=[_MONTH_COLUMN]
        )
        self.dashboard = StoredTable(spark, f"{folder}/dashboard", key=["customerno"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rules = self.rules
        lines = prepare_lines(batch, rules)
        history_df = _append_to_history(
            self.summaries, summarise_bundles(lines, rules), batch_id
        )
        deltas_df = compute_allocation_deltas(history_df, col("is_new"), rules)
        contributions_df = compute_direct_contributions(lines, rules).unionByName(
            deltas_df, allowMissingColumns=True
        )
        if self.dashboard.exists():
            customer_keys_df = lines.select("customerno")
            totals_df = semi_join_keys(
                self.dashboard.read(), customer_keys_df, spread_by=["customerno"]
            )
            contributions_df = contributions_df.unionByName(totals_df)
        write_batch_idempotently(
            self.dashboard, aggregate_customer_totals(contributions_df, rules), batch_id
        )

    def read(self) -> DataFrame:
        return build_dashboard_from_totals(self.dashboard.read(), self.rules)


class LiveUnbundledLines(StreamJob):
    """Maintains allocated revenue per line, recomputing the sessions affected by each batch."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: InvoiceRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder, rules)
        self.received = StoredTable(
            spark, f"{folder}/received", partition_by=[_MONTH_COLUMN]
        )
        self.allocated = StoredTable(spark, f"{folder}/allocated", key=["line_id"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        lines = prepare_lines(batch, self.rules).select(*UNBUNDLING_INPUT_COLUMNS)
        history_df = _append_to_history(self.received, lines, batch_id)
        self.allocated.upsert(unbundle(history_df, sessions_with=col("is_new")))

    def read(self) -> DataFrame:
        return self.allocated.read()


class LiveDailyRevenue(StreamJob):
    """Maintains booked revenue per store and day.

    No watermark is needed because the state holds only one row per store and day.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: InvoiceRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder, rules)
        self.days = StoredTable(
            spark, f"{folder}/days", key=["store_code", "booked_day"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return daily_store_revenue(prepare_lines(stream, self.rules))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch)

    def read(self) -> DataFrame:
        return self.days.read()


class LiveLineStore(StreamJob):
    """Merges a change feed into the stored invoice lines. Populate ``store`` before starting."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = LineStore(spark, f"{folder}/lines")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.store.merge(batch)

    def read(self) -> DataFrame:
        return self.store.lines()
