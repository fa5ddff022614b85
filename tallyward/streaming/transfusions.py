"""Streaming jobs that maintain audit results from transfusion records and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, isnotnull, lit, struct

from tallyward.functions.text import matching_labels
from tallyward.sources.folders import list_files, estimate_read_tasks
from tallyward.sources.stored import StoredTable
from tallyward.streaming.jobs import (
    StreamJob,
    cached,
    deduplicate_keys,
    write_batch_idempotently,
)
from tallyward.transfusions import audit, sheets
from tallyward.transfusions.findings import (
    FLAGS,
    PATIENT_KEYS,
    build_findings,
    lab_detail,
    with_evidence_age,
)
from tallyward.transfusions.rules import DEFAULT_RULES, AuditRules


class LiveAudit(StreamJob):
    """Maintains the audit summary per hospital, with zeros for expected ``hospitals`` with no data.

    Each batch's counts are added to the stored totals, and the state store tracks patients already
    seen. Batch cost is therefore independent of history size, and each patient is counted once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hospitals: DataFrame,
        rules: AuditRules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder, rules)
        self.hospitals = hospitals
        self.summary = StoredTable(spark, f"{folder}/summary", key=["hospital"])

    def transform(self, stream: DataFrame) -> DataFrame:
        """Union the records with one marker row, with a null product, for each new patient."""
        identified_df = stream.filter(isnotnull("patient_id"))
        new_patients_df = deduplicate_keys(
            identified_df, PATIENT_KEYS, ["unit_no", "issued_at"]
        ).withColumn("is_new", lit(True))
        return stream.unionByName(new_patients_df, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        agg_exprs = (*audit.class_counts(self.rules), count("is_new").alias("patients"))
        counts_df = with_evidence_age(batch).groupBy("hospital").agg(*agg_exprs)
        if self.summary.exists():
            previous_df = self.summary.read().select(
                "hospital", struct("*").alias("earlier")
            )
            running_totals = {
                name: col(name) + coalesce(col("earlier")[name], lit(0))
                for name in counts_df.columns[1:]
            }
            counts_df = counts_df.join(previous_df, "hospital", "left").withColumns(
                running_totals
            )
        updated_df = counts_df.select("hospital", *audit.summary_columns(self.rules))
        write_batch_idempotently(self.summary, updated_df, batch_id)

    def read(self) -> DataFrame:
        return audit.fill_missing_hospitals(self.summary.read(), self.hospitals)


class LiveAlerts(StreamJob):
    """Maintains an append-only log with one alert per patient, product class, day and reason.

    Alert keys stay in the state store indefinitely, so late-arriving records never raise a
    duplicate alert.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: AuditRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder, rules)
        self.log = StoredTable(spark, f"{folder}/alerts")

    def transform(self, stream: DataFrame) -> DataFrame:
        reasons = matching_labels({flag: col(flag) for flag in FLAGS})
        alerts_df = build_findings(stream, self.rules).withColumns(
            {"issue_day": col("issued_at").cast("date"), "reason": explode(reasons)}
        )
        keys = [*PATIENT_KEYS, "product_class", "issue_day", "reason"]
        return deduplicate_keys(alerts_df, keys, ["issued_at", "lab_value"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_idempotently(self.log, batch, batch_id)

    def read(self) -> DataFrame:
        return self.log.read()


def read_workbook_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream that emits one row per micro-batch with the ``folder`` to poll for files.

    Spark's built-in file source would skip some of the file names hospitals use and fail on others.
    """
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return reader.load().select(lit(str(folder)).alias("folder"))


class WorkbookIntake(StreamJob):
    """Audits each workbook in a watched folder once. Use :func:`read_workbook_stream` as input.

    Each batch records the new file names first, so a replay processes the same files. Senders
    should upload under a temporary name such as ``.draft`` and rename the file once it is complete.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: AuditRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder, rules)
        self.files = StoredTable(spark, f"{folder}/files")
        self.detail = StoredTable(spark, f"{folder}/lab_detail")
        self.rejected = StoredTable(spark, f"{folder}/rejected")
        self.summary = StoredTable(spark, f"{folder}/summary")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.files.progress().get("batch_id") != batch_id:
            new_files_df = self._new_files(batch.first()["folder"])
            if self.summary.exists() and new_files_df.isEmpty():
                return
            write_batch_idempotently(self.files, new_files_df, batch_id)
        files_df = self.files.last_appended()
        num_tasks = estimate_read_tasks(
            self.spark, files_df.agg(F.sum("size_bytes")).first()[0] or 0
        )
        with cached(sheets.read_sheets(files_df.repartition(num_tasks))) as sheets_df:
            records = sheets.extract_sheet_records(sheets_df)
            hospitals = sheets.build_file_inventory(sheets_df).filter(
                sheets.is_auditable()
            )
            write_batch_idempotently(
                self.detail, lab_detail(records, self.rules), batch_id
            )
            write_batch_idempotently(
                self.rejected, sheets.get_rejected_files(sheets_df), batch_id
            )
            write_batch_idempotently(
                self.summary,
                audit.hospital_audit(records, hospitals, self.rules),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.summary.read()

    def _new_files(self, folder: str) -> DataFrame:
        listing = list_files(self.spark, folder, sheets.WORKBOOK_SUFFIXES)
        files_df = self.spark.createDataFrame(listing)
        return (
            files_df.join(self.files.read(), "file_name", "anti")
            if self.files.exists()
            else files_df
        )
