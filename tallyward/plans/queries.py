"""Batch jobs exposed as predefined queries over a directory of Parquet tables.

Each query writes to a new directory under ``spark.checkpoint.dir`` and returns the job's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, inline

from tallyward.datasets import hospitals, load_raw_lines, read_table, records
from tallyward.invoices.lines import booking_order
from tallyward.invoices.queries import invoice_dashboard
from tallyward.plans.audit_reports import write_lab_detail, write_patient_lists
from tallyward.plans.dashboard import IncrementalDashboard, write_store_workbooks
from tallyward.plans.validation import validate_invoice_lines, validate_transfusions
from tallyward.sources.csv_files import read_csv
from tallyward.sources.tables import read_after
from tallyward.workspace import new_folder_path

RECORDS_WITH_REGIONS = """
    SELECT hospital, region_name, patient_id, product, history, ward,
        length(history) AS history_chars
    FROM {transfusions} LEFT JOIN {hospitals} USING (hospital)
"""


def store_workbook_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard as one workbook per store and return a summary of each."""
    output_dir = new_folder_path(spark, "store-workbooks")
    return write_store_workbooks(invoice_dashboard(spark, data_dir), output_dir)


def dashboard_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dashboard, apply the invoice changes incrementally and return the result."""
    dashboard = IncrementalDashboard(spark, new_folder_path(spark, "dashboard"))
    dashboard.load(load_raw_lines(spark, data_dir))
    dashboard.refresh(read_table(spark, data_dir, "invoice_changes"))
    return dashboard.read()


def invoice_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid columns of each quarantined invoice line."""
    result = validate_invoice_lines(
        load_raw_lines(spark, data_dir), new_folder_path(spark, "validation")
    )
    return result.quarantine.select("line_id", inline("problems"))


def transfusion_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors of each quarantined transfusion record."""
    result = validate_transfusions(
        records(spark, data_dir), new_folder_path(spark, "validation")
    )
    output_cols = [
        "hospital",
        "patient_id",
        "product",
        "issued_at",
        "unit_no",
        "copies",
    ]
    return result.quarantine.select(*output_cols, explode("problems").alias("problem"))


def transfusion_lab_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return transfusions with lab values from their history, partitioned by hospital."""
    return write_lab_detail(
        records(spark, data_dir), new_folder_path(spark, "lab-detail")
    )


def patient_transfusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each hospital's patients, ranked by transfusion count."""
    return write_patient_lists(
        records(spark, data_dir), new_folder_path(spark, "patient-lists")
    )
