"""Predefined model queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyward.datasets import prepared_lines
from tallyward.functions.text import any_of
from tallyward.functions.times import timestamp_ntz_literal
from tallyward.invoices.queries import invoice_dashboard
from tallyward.invoices.rules import DEFAULT_RULES
from tallyward.models.categories import suggest_categories, train_category_model
from tallyward.models.forecast import forecast_revenue
from tallyward.models.risk import score_risk, train_risk_model
from tallyward.models.segments import segment_customers
from tallyward.transfusions.queries import transfusion_findings
from tallyward.workspace import new_folder_path


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the dashboard's customers into five segments by revenue share per category."""
    return segment_customers(invoice_dashboard(spark, data_dir))


def off_indication_risk_model(
    spark: SparkSession, data_dir: str, learn_before: datetime = datetime(2021, 10, 1)
) -> DataFrame:
    """Train a risk model on transfusions issued before ``learn_before`` and score later ones."""
    findings = transfusion_findings(spark, data_dir).drop(
        "evidence_at", "age_seconds", "no_evidence", "stale"
    )
    is_training = col("issued_at") < timestamp_ntz_literal(learn_before)
    model_dir = new_folder_path(spark, "risk-model")
    train_risk_model(findings.filter(is_training), model_dir)
    return score_risk(findings.filter(~is_training), model_dir)


def line_category_suggestions(
    spark: SparkSession, data_dir: str, learn_before: datetime = datetime(2013, 10, 1)
) -> DataFrame:
    """Suggest a category for every billable line outside the training set.

    This covers lines that the rules leave uncategorised, plus lines booked from ``learn_before``
    onwards, which serve as a holdout set for evaluating the suggestions.
    """
    lines = prepared_lines(spark, data_dir).filter("is_billable")
    is_categorised = col("category") != DEFAULT_RULES.fallback_category
    is_training = any_of(
        [is_categorised & (col("booked_at") < timestamp_ntz_literal(learn_before))]
    )
    model_dir = new_folder_path(spark, "category-model")
    train_category_model(lines.filter(is_training), model_dir)
    suggestions = suggest_categories(lines.filter(~is_training), model_dir)
    return suggestions.select("line_id", "category", "suggested_category", "confidence")


def store_revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2013, 12, 4)
) -> DataFrame:
    """Return forecast and actual revenue per store for the four weeks from ``start``."""
    return forecast_revenue(prepared_lines(spark, data_dir), start)
