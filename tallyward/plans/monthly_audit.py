"""A persisted monthly audit, updated incrementally as deliveries of records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tallyward.functions.times import truncate_to_month
from tallyward.operators.joins import semi_join_keys
from tallyward.rulebook import pin_rules
from tallyward.sources.stored import StoredTable
from tallyward.transfusions.audit import (
    class_count_names,
    class_counts,
    summary_columns,
)
from tallyward.transfusions.findings import with_evidence_age
from tallyward.transfusions.rules import DEFAULT_RULES, AuditRules
from tallyward.workspace import materialize

HOSPITAL_MONTH_KEYS = ["hospital", "issue_month"]


class MonthlyAudit:
    """Audit counts per hospital and issue month; unparseable timestamps fall under a null month.

    Each delivery's per-patient counts are stored alongside the summary. This keeps the distinct
    patient count exact across deliveries without rereading any records. The counts are partitioned
    by month, and a delivery reads only the affected partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: AuditRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self.patients = StoredTable(
            spark, f"{folder}/patients", partition_by=["issue_month"]
        )
        self.summary = StoredTable(spark, f"{folder}/summary", key=HOSPITAL_MONTH_KEYS)

    def deliveries(self) -> list[str]:
        """Return the IDs of the deliveries already applied to the summary."""
        return self.summary.progress().get("deliveries", [])

    def add(self, delivery_id: str, records: DataFrame) -> bool:
        """Recompute the hospital months a delivery affects. Return False if already applied.

        Each table records the delivery ID in the same commit as its data, so a retry after a
        failure performs only the missing writes.
        """
        pin_rules(self.spark, self.folder, self.rules)
        applied_ids = self.deliveries()
        if delivery_id in applied_ids:
            return False
        appended_ids = self.patients.progress().get("deliveries", [])
        counts = materialize(self._count_by_patient(records))
        if delivery_id not in appended_ids:
            rebalanced = counts.hint("rebalance", "issue_month")
            self.patients.append(
                rebalanced, {"deliveries": [*appended_ids, delivery_id]}
            )
        patients = self.patients.read_partitions_of(counts)
        affected_keys = counts.select(*HOSPITAL_MONTH_KEYS)
        summary_updates = (
            semi_join_keys(patients, affected_keys, spread_by=["patient_id"])
            .groupBy(*HOSPITAL_MONTH_KEYS)
            .agg(
                *(F.sum(name).alias(name) for name in class_count_names(self.rules)),
                count_distinct("patient_id").alias("patients"),
            )
            .select(*HOSPITAL_MONTH_KEYS, *summary_columns(self.rules))
        )
        self.summary.upsert(
            summary_updates, {"deliveries": [*applied_ids, delivery_id]}
        )
        return True

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self.summary.read()

    def _count_by_patient(self, records: DataFrame) -> DataFrame:
        return (
            with_evidence_age(records)
            .withColumn("issue_month", truncate_to_month(col("issued_at")))
            .groupBy(*HOSPITAL_MONTH_KEYS, "patient_id")
            .agg(*class_counts(self.rules))
        )
