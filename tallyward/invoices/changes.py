"""Apply change data capture (CDC) records to stored invoice lines, avoiding a full re-extract.

A change has ``change_id`` (higher is later), ``line_id``, ``change_type`` and the full new line.
Type ``D`` deletes the line; any other type upserts it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    posexplode,
    spark_partition_id,
    when,
)

from tallyward.functions.text import empty_to_null
from tallyward.invoices.dashboard import build_customer_dashboard
from tallyward.invoices.lines import LINE_COLUMNS, LINE_SCHEMA, prepare_lines
from tallyward.invoices.rules import DEFAULT_RULES, InvoiceRules
from tallyward.operators.groups import latest_per_key
from tallyward.operators.joins import semi_join_keys, full_outer_join_all
from tallyward.operators.sketches import compute_range_boundaries, range_index
from tallyward.sources.stored import StoredTable
from tallyward.sources.tables import MAX_OPEN_FILES, use_concurrent_writers
from tallyward.workspace import materialize

CHANGE_SCHEMA = (
    f"change_id bigint, change_type string, changed_at timestamp_ntz, {LINE_SCHEMA}"
)
# Amounts that differ by no more than this count as unchanged.
TOLERANCE = 0.0001
LINES_PER_RANGE = 5_000_000
# Caps the number of partitions; a larger store gets wider ranges instead.
MAX_RANGES = 1_000
# A load repartitions if it would otherwise write more files than this per range on average.
FILES_PER_RANGE = 32

_RANGE_COLUMN = "id_range"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeCounts:
    """The number of lines inserted, updated and deleted by a merge."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest version of each changed line, with ``change_id`` and ``is_deleted``."""
    is_deleted = (col("change_type") == "D").alias("is_deleted")
    versions = changes.select(*LINE_COLUMNS, "change_id", is_deleted)
    return latest_per_key(versions, ["line_id"], "change_id")


def apply_latest_changes(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``latest_changes`` to raw ``lines``."""
    unchanged = lines.select(*LINE_COLUMNS).join(latest_changes, "line_id", "anti")
    return unchanged.unionByName(_drop_deleted_lines(latest_changes))


def _drop_deleted_lines(versions: DataFrame) -> DataFrame:
    return versions.filter(~col("is_deleted")).select(*LINE_COLUMNS)


def get_affected_customers(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the customers who own a changed line before or after ``latest_changes``."""
    changed_lines = semi_join_keys(
        lines, latest_changes.select("line_id"), spread_by=["line_id"]
    )
    return _distinct_customers(changed_lines.select("customerno"), latest_changes)


def get_pending_customers(pending: DataFrame) -> DataFrame:
    """Return the customers affected by :meth:`LineStore.pending` changes, without rescanning lines."""
    return _distinct_customers(
        pending.select(col("earlier_customerno").alias("customerno")), pending
    )


def _distinct_customers(
    previous_customers: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    current_customers = latest_changes.filter(~col("is_deleted")).select("customerno")
    customers = previous_customers.union(current_customers).select(
        empty_to_null(col("customerno")).alias("customerno")
    )
    return customers.dropna().distinct()


def _needs_repartition(with_range: DataFrame, num_ranges: int) -> bool:
    """Check whether writing without a shuffle would create too many files, per task or in total."""
    files = with_range.select(
        spark_partition_id().alias("task"), _RANGE_COLUMN
    ).distinct()
    max_task_files, total_files = (
        files.groupBy("task").count().agg(F.max("count"), F.sum("count")).first()
    )
    return (
        max_task_files >= MAX_OPEN_FILES or total_files > FILES_PER_RANGE * num_ranges
    )


class LineStore:
    """A stored copy of the raw invoice lines that merges changes idempotently and in any order.

    Each line records the id of its latest change, and deleted lines are kept as tombstones. A stale,
    out-of-order change is therefore ignored and never restores a deleted line.

    The table is range-partitioned by ``line_id``, targeting ``range_lines`` rows per partition at
    load time. Changes are compared only against the partitions they fall into.
    """

    def __init__(
        self, spark: SparkSession, path: str, range_lines: int = LINES_PER_RANGE
    ):
        self.range_lines = range_lines
        self.table = StoredTable(
            spark, path, key=[_RANGE_COLUMN, "line_id"], partition_by=[_RANGE_COLUMN]
        )

    def load(self, lines: DataFrame) -> None:
        """Overwrite the store with a full extract."""
        cdc_defaults = {"change_id": lit(None).cast("bigint"), "is_deleted": lit(False)}
        boundaries = compute_range_boundaries(
            lines, "line_id", min(-(-lines.count() // self.range_lines), MAX_RANGES)
        )
        rows = lines.select(*LINE_COLUMNS).withColumns(cdc_defaults)
        with_range = rows.withColumn(
            _RANGE_COLUMN, range_index(col("line_id"), boundaries)
        )
        if boundaries and _needs_repartition(with_range, len(boundaries) + 1):
            with_range = with_range.hint("rebalance", _RANGE_COLUMN)
        with use_concurrent_writers(lines.sparkSession):
            self.table.replace(with_range, {"cuts": boundaries})

    def lines(self) -> DataFrame:
        """Return the current lines, excluding tombstones."""
        return _drop_deleted_lines(self.table.read())

    def pending(self, changes: DataFrame) -> DataFrame:
        """Return each line's latest change if it is newer than the stored version.

        The ``existed`` and ``earlier_customerno`` columns describe the line's previous state.
        """
        id_range = range_index(col("line_id"), self.table.progress().get("cuts", []))
        versions = self.table.read_partitions_of(
            changes.select(id_range.alias(_RANGE_COLUMN))
        ).select(
            "line_id",
            col("change_id").alias("stored_change_id"),
            (~col("is_deleted")).alias("existed"),
            col("customerno").alias("earlier_customerno"),
        )
        stored = semi_join_keys(
            versions, changes.select("line_id"), spread_by=["line_id"]
        )
        is_newer = coalesce(col("change_id") > col("stored_change_id"), lit(True))
        newer_changes = (
            get_latest_changes(changes).join(stored, "line_id", "left").filter(is_newer)
        )
        return (
            newer_changes.drop("stored_change_id")
            .fillna(False, "existed")
            .withColumn(_RANGE_COLUMN, id_range)
        )

    def merge(self, changes: DataFrame) -> MergeCounts:
        """Apply changes in one commit, writing only the changed lines."""
        return self.apply(self.pending(changes))

    def apply(self, pending: DataFrame) -> MergeCounts:
        """Run the upsert step of :meth:`merge`, for callers that act on :meth:`pending` first."""
        existed = col("existed")
        is_deleted = col("is_deleted")
        observation = Observation()
        observed = pending.observe(
            observation,
            count_if(~existed & ~is_deleted).alias("inserted"),
            count_if(existed & ~is_deleted).alias("updated"),
            count_if(existed & is_deleted).alias("deleted"),
        )
        self.table.upsert(observed.drop("existed", "earlier_customerno"))
        merge_counts = MergeCounts(**observation.get)
        log.info("Merged changes into %s: %s", self.table.folder.path, merge_counts)
        return merge_counts


class CustomerIndexedLineStore(LineStore):
    """A line store with a secondary index for pruning partitions in customer lookups.

    The ``holdings`` index maps customers to ranges. It is append-only and written before the lines
    change, so after a failure it may list extra ranges but never misses one. A store with a single
    range needs no index.
    """

    def __init__(
        self, spark: SparkSession, folder: str, range_lines: int = LINES_PER_RANGE
    ):
        super().__init__(spark, f"{folder}/lines", range_lines)
        self.holdings = StoredTable(spark, f"{folder}/holdings")

    def load(self, lines: DataFrame) -> None:
        super().load(lines)
        if boundaries := self.table.progress()["cuts"]:
            self.holdings.replace(
                self._holdings_of(self.table.read()), {"cuts": boundaries}
            )

    def apply(self, pending: DataFrame) -> MergeCounts:
        if self._has_holdings():
            self.holdings.append(self._holdings_of(pending))
        return super().apply(pending)

    def lines_of(self, customers: DataFrame) -> DataFrame:
        """Return the current lines for the ``customerno`` values in ``customers``."""
        if self._has_holdings():
            customer_ranges = semi_join_keys(
                self.holdings.read(), customers, spread_by=["customerno"]
            )
            stored = self.table.read_partitions_of(customer_ranges)
        else:
            stored = self.table.read()
        return semi_join_keys(
            _drop_deleted_lines(stored), customers, spread_by=["line_id"]
        )

    def _has_holdings(self) -> bool:
        return self.holdings.progress().get("cuts") == self.table.progress().get(
            "cuts", []
        )

    @staticmethod
    def _holdings_of(versions: DataFrame) -> DataFrame:
        return versions.select("customerno", _RANGE_COLUMN).dropna().distinct()


def preview_changes(
    lines: DataFrame, changes: DataFrame, rules: InvoiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the dashboard amounts that ``changes`` would alter, by customer and category.

    The before and after amounts are computed only for affected customers.
    """
    latest_changes = get_latest_changes(changes)
    affected_customers = materialize(get_affected_customers(lines, latest_changes))
    customer_lines = semi_join_keys(lines, affected_customers, spread_by=["line_id"])

    def compute_amounts(raw_lines: DataFrame, alias: str) -> DataFrame:
        dashboard = build_customer_dashboard(prepare_lines(raw_lines, rules), rules)
        return dashboard.select(
            "customerno", array(*rules.category_columns.values()).alias(alias)
        )

    snapshots = [
        compute_amounts(customer_lines, "before"),
        compute_amounts(apply_latest_changes(customer_lines, latest_changes), "after"),
    ]
    status = when(isnull("before"), "added").when(isnull("after"), "removed")
    before = col("before")[col("index")]
    after = col("after")[col("index")]
    return (
        full_outer_join_all(snapshots, ["customerno"])
        .select(
            "*",
            posexplode(lit(list(rules.category_columns))).alias("index", "category"),
        )
        .filter(
            (before.isNull() != after.isNull()) | (F.abs(before - after) > TOLERANCE)
        )
        .select(
            "customerno",
            "category",
            status.otherwise("kept").alias("customer_status"),
            before.alias("amount_before"),
            after.alias("amount_after"),
        )
    )
