"""Predefined transfusion queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.datasets import hospital_files, hospitals, read_table, records
from tallyward.operators.joins import union_sources
from tallyward.transfusions import audit, comparisons, quality, sheets, timelines
from tallyward.transfusions.findings import (
    FLAGS,
    PATIENT_KEYS,
    build_findings,
    with_issue_time,
)
from tallyward.transfusions.guidelines import audit_by_rule
from tallyward.transfusions.sampling import sample_findings_for_review


def transfusion_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfusion by class with its off-indication, no-evidence and stale flags."""
    unit_columns = [*PATIENT_KEYS, "ward", "unit_no", "product_class", "issued_at"]
    evidence_columns = ["lab_value", "evidence_at", "age_seconds"]
    return build_findings(records(spark, data_dir)).select(
        *unit_columns, *evidence_columns, *FLAGS
    )


def transfusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged and total transfusions per hospital and product class."""
    return audit.hospital_audit(records(spark, data_dir), hospitals(spark, data_dir))


def off_indication_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the off-indication rate per hospital and product class."""
    return audit.class_rates(records(spark, data_dir), hospitals(spark, data_dir))


def hospital_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, records and patients per hospital, including hospitals that sent no data."""
    return audit.record_counts(records(spark, data_dir), hospitals(spark, data_dir))


def audit_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit for each rule in the rule table, to compare stricter and looser criteria."""
    rule_table = read_table(spark, data_dir, "audit_rules")
    return audit_by_rule(records(spark, data_dir), rule_table)


def audit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up audit counts by region, hospital and ward, with subtotals and a grand total."""
    findings = transfusion_findings(spark, data_dir)
    return comparisons.regional_rollup(findings, hospitals(spark, data_dir))


def monthly_audit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and three-month off-indication rates per hospital and class."""
    return comparisons.monthly_rates(transfusion_findings(spark, data_dir))


def hospital_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hospitals whose off-indication count is an outlier for their volume."""
    return comparisons.detect_outliers(transfusion_findings(spark, data_dir))


def ward_adjusted_hospital_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's off-indication rate, adjusted for ward and product mix."""
    return comparisons.ward_adjusted_rates(transfusion_findings(spark, data_dir))


def evidence_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket lab evidence by age at issue, to show the audit's sensitivity to the age limit."""
    return comparisons.age_bands(transfusion_findings(spark, data_dir))


def approx_lab_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lab value at transfusion per hospital and product class."""
    return comparisons.lab_quantiles(transfusion_findings(spark, data_dir))


def audit_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 20 flagged transfusions per hospital and class for manual review."""
    return sample_findings_for_review(transfusion_findings(spark, data_dir))


def history_lab_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's lab values with their measurement times."""
    return timelines.extract_lab_readings(records(spark, data_dir))


def latest_lab_before_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each transfusion against the patient's latest prior lab result."""
    return timelines.assess_by_latest_lab(records(spark, data_dir))


def lab_follow_up_after_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize post-transfusion testing and the change in lab value for each hospital."""
    return timelines.summarize_follow_up(records(spark, data_dir))


def transfusion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's transfusions into episodes."""
    return timelines.group_into_episodes(records(spark, data_dir))


def peak_red_cell_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's peak 24-hour red cell usage and flag massive transfusions."""
    return timelines.compute_peak_usage(records(spark, data_dir))


def hospital_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize record delivery latency per hospital."""
    return quality.delivery_delays(records(spark, data_dir))


def reissued_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bag numbers recorded for multiple patients, which the audit counts more than once."""
    return quality.find_shared_bag_numbers(records(spark, data_dir))


def product_class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the audit classes each product name matches, to expose gaps and overlaps."""
    return quality.class_coverage(records(spark, data_dir))


def suggest_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for product names that match no class due to case or spelling."""
    return quality.suggest_products(records(spark, data_dir))


def lab_extraction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per hospital and lab, how often free-text extraction misses or may misparse a value."""
    return quality.extraction_gaps(records(spark, data_dir))


def audit_all_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all hospitals with records, combining the table and workbook sources."""
    files = hospital_files(spark, data_dir)
    sources = {
        "table": with_issue_time(records(spark, data_dir)),
        "workbook": sheets.extract_sheet_records(sheets.read_sheets(files)),
    }
    return audit.audit_by_keys(
        union_sources(sources, "channel"), ["channel", "hospital"]
    )


def workbook_folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each submitted file with its hospital and validation status."""
    files = hospital_files(spark, data_dir)
    return sheets.build_file_inventory(
        sheets.read_sheets(files, headers_only=True)
    ).drop("reason")
