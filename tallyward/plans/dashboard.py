"""Jobs that refresh, publish and export the customer dashboard."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyward.functions.numbers import total
from tallyward.invoices.changes import (
    LINES_PER_RANGE,
    CustomerIndexedLineStore,
    MergeCounts,
    get_pending_customers,
    apply_latest_changes,
)
from tallyward.invoices.dashboard import build_customer_dashboard, customer_revenue
from tallyward.invoices.lines import prepare_lines
from tallyward.invoices.rules import DEFAULT_RULES, InvoiceRules
from tallyward.plans.exports import WorkbookExport, export_workbooks
from tallyward.plans.extracts import CUTOFF, Extract, extract_csv
from tallyward.rulebook import pin_rules
from tallyward.session import CODEGEN_SETTINGS, configured
from tallyward.sources.catalog import PublishedTable
from tallyward.sources.csv_files import read_csv
from tallyward.sources.stored import StoredTable
from tallyward.sources.tables import Source
from tallyward.sources.versions import replacing
from tallyward.sources.workbooks import Headings, group_file_name, write_group_workbooks
from tallyward.workspace import materialize


@dataclass(frozen=True)
class RefreshResult:
    """Outputs of a full refresh other than the published table."""

    extract: Extract
    report: WorkbookExport


def refresh_dashboard(
    spark: SparkSession,
    source: Source,
    target: PublishedTable,
    output_dir: str,
    *,
    cutoff: datetime = CUTOFF,
    operation: str | None = None,
    mode: str = "update",
    rules: InvoiceRules = DEFAULT_RULES,
    strict: bool = False,
    headings: Headings = None,
) -> RefreshResult:
    """Extract invoice lines after the cutoff, build the dashboard and publish it as ``target``.

    The extract is staged as CSV in ``output_dir/extract``, so the source is read only once and the
    results can be traced to their input. The dashboard is also exported to ``output_dir/report``
    as a workbook. The table is updated last and atomically, so a failed run leaves it unchanged.
    With ``strict``, an unparseable number or timestamp fails the run instead of becoming null.
    """
    target.check(spark, mode)
    if operation is not None:
        rules = replace(rules, operation=operation)
    extract = extract_csv(spark, source, f"{output_dir}/extract", cutoff)
    lines = prepare_lines(read_csv(spark, extract.path), rules, strict=strict)
    with target.publishing(build_customer_dashboard(lines, rules), mode) as dashboard:
        report = export_workbooks(
            spark, dashboard, ["customerno"], f"{output_dir}/report", headings=headings
        )
    return RefreshResult(extract, report)


class IncrementalDashboard:
    """A persisted dashboard and its invoice lines, updated incrementally from line changes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: InvoiceRules = DEFAULT_RULES,
        range_lines: int = LINES_PER_RANGE,
    ):
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self.lines = CustomerIndexedLineStore(spark, folder, range_lines)
        self.table = StoredTable(spark, f"{folder}/dashboard", key=["customerno"])

    def load(self, raw_lines: DataFrame) -> None:
        """Rebuild the line store and the dashboard from a full extract."""
        pin_rules(self.spark, self.folder, self.rules)
        self.lines.load(raw_lines)
        with configured(self.spark, CODEGEN_SETTINGS):
            self.table.replace(self._dashboard(self.lines.lines()))

    def refresh(self, changes: DataFrame) -> MergeCounts:
        """Apply changes, recomputing only the old and new customers of the changed lines.

        The dashboard is committed before the lines. If the job fails between the two commits, the
        changes are still pending and a retry recomputes the same customers.
        """
        pending = materialize(self.lines.pending(changes))
        pin_rules(self.spark, self.folder, self.rules)
        affected_customers = materialize(get_pending_customers(pending))
        merged_lines = apply_latest_changes(
            self.lines.lines_of(affected_customers), pending
        )
        with configured(self.spark, CODEGEN_SETTINGS):
            self.table.upsert(
                self._dashboard(merged_lines), covering=affected_customers
            )
        return self.lines.apply(pending)

    def read(self) -> DataFrame:
        """Return the current dashboard."""
        return self.table.read()

    def _dashboard(self, raw_lines: DataFrame) -> DataFrame:
        return build_customer_dashboard(
            prepare_lines(raw_lines, self.rules), self.rules
        )


def write_store_workbooks(
    dashboard: DataFrame,
    output_dir: str,
    rules: InvoiceRules = DEFAULT_RULES,
    headings: Headings = None,
) -> DataFrame:
    """Write one workbook per store, replacing previous output, and return a summary of each."""
    df = materialize(dashboard)
    with replacing(df.sparkSession, output_dir) as path:
        manifest = write_group_workbooks(
            df, path, "store_code", ["customerno"], headings=headings
        )
    stores = df.groupBy("store_code").agg(
        total(customer_revenue(rules)).alias("revenue"),
        group_file_name(col("store_code")).alias("file_name"),
    )
    customers = col("data_rows").alias("customers")
    return stores.join(manifest, "file_name").select(
        "store_code", customers, "revenue", "file_name"
    )
