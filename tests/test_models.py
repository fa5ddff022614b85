"""Tests that evaluate the models on held-out data."""

from datetime import date, datetime

import numpy as np
from pyspark.sql.functions import col, lit, to_date

from tallyward.datasets import prepared_lines
from tallyward.invoices.dashboard import build_customer_dashboard
from tallyward.invoices.lines import LINE_SCHEMA, prepare_lines
from tallyward.invoices.rules import DEFAULT_RULES
from tallyward.models import queries
from tallyward.models.forecast import forecast_revenue
from tallyward.models.risk import score_risk, train_risk_model
from tallyward.models.segments import segment_customers
from tallyward.transfusions.queries import transfusion_findings
from tests.made_up import make_invoice_line
from tests.support import (
    assert_same_rows,
    get_dataset_path,
    collect_tuples,
    run_statement,
)


def test_segments_explain_most_variance(spark, usual_dir):
    customers = (
        queries.customer_segments(spark, usual_dir).toPandas().set_index("customerno")
    )
    shares = customers.drop(columns="segment")
    residuals = shares - shares.groupby(customers["segment"]).transform("mean")
    assert set(customers["segment"]) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.45 * (
        (shares - shares.mean()) ** 2
    ).sum().sum()


def test_shares_clip_negative_amounts_to_zero(spark, odd_dir):
    expected = []
    for row in run_statement("invoice_dashboard", odd_dir):
        amounts = [max(amount or 0.0, 0.0) for amount in list(row.values())[-5:]]
        if sum(amounts) > 0.0001:
            expected.append(
                (row["customerno"], *(amount / sum(amounts) for amount in amounts))
            )
    assert_same_rows(
        queries.customer_segments(spark, odd_dir).drop("segment"), expected
    )


def test_identical_share_vectors_produce_one_segment(spark):
    lines = [make_invoice_line(n, customerno=str(n), revenue=str(n)) for n in range(3)]
    dashboard = build_customer_dashboard(
        prepare_lines(spark.createDataFrame(lines, LINE_SCHEMA))
    )
    segments = segment_customers(dashboard).select("customerno", "segment")
    assert_same_rows(segments, [("1", 0), ("2", 0)])


def test_nearly_identical_share_vectors_produce_five_segments(spark):
    amounts = dict.fromkeys(DEFAULT_RULES.category_columns.values(), lit(1e6))
    customers = spark.range(150).toDF("customerno").withColumns(amounts)
    segments = segment_customers(customers.withColumn("other", 1e6 + col("customerno")))
    assert_same_rows(segments.select("segment").distinct(), zip(range(5)))


def test_risk_model_meets_auc_and_calibration_thresholds_on_holdout(spark, usual_dir):
    scored = queries.off_indication_risk_model(spark, usual_dir).toPandas()
    issue_times = [
        row["issued_at"] for row in run_statement("transfusion_findings", usual_dir)
    ]
    assert len(scored) == sum(
        ts is not None and ts >= datetime(2021, 10, 1) for ts in issue_times
    )
    labeled = scored.dropna(subset="lab_value")
    labels = labeled["off_indication"]
    ranks = labeled["risk"].rank()
    roc_auc = (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert roc_auc >= 0.70
    assert abs(labeled["risk"].mean() - labels.mean()) <= 0.06


def test_saved_model_scores_unseen_hospitals(spark, odd_dir, tmp_path):
    findings = transfusion_findings(spark, odd_dir)
    train_risk_model(findings.where("NOT off_indication"), tmp_path)
    unseen = findings.withColumn("hospital", lit("new")).drop(
        "lab_value", "off_indication"
    )
    assert (
        score_risk(unseen, tmp_path)
        .select("risk")
        .toPandas()["risk"]
        .between(0, 0.1)
        .all()
    )


def test_category_suggestions_meet_accuracy_threshold_on_holdout(spark, usual_dir):
    lines = queries.line_category_suggestions(spark, usual_dir).toPandas()
    held_out = lines[lines["category"] != "Other"]
    assert len(held_out) >= 1000
    assert (held_out["suggested_category"] == held_out["category"]).mean() >= 0.78


def test_every_billable_line_outside_training_set_gets_a_suggestion(spark, odd_dir):
    lines = queries.line_category_suggestions(spark, odd_dir).toPandas()
    assert sorted(lines["line_id"]) == sorted(
        row["line_id"]
        for row in run_statement("prepared_lines", odd_dir)
        if row["is_billable"]
        if row["category"] == "Other"
        or (row["booked_at"] or datetime.max) >= datetime(2013, 10, 1)
    )
    categories = {"SUPPLEMENT", "CONSUMABLES", "HOMEBUILD", "PROFESSIONAL"}
    assert set(lines["suggested_category"]) <= categories
    assert lines["confidence"].between(0.25, 1).all()


def test_forecast_beats_seasonal_naive_baseline(spark):
    forecast = queries.store_revenue_forecast(
        spark, get_dataset_path("sf0.1")
    ).toPandas()
    squared_errors = (
        forecast[["forecast", "baseline"]]
        .sub(forecast["actual"], axis="index")
        .pow(2)
        .sum()
    )
    assert squared_errors["forecast"] <= 0.9 * squared_errors["baseline"]


def test_forecast_covers_every_store_and_day_without_data_leakage(spark, odd_dir):
    start = date(2013, 12, 4)
    lines = prepared_lines(spark, odd_dir)
    daily_rows = run_statement("daily_store_revenue", odd_dir)
    actuals = {
        (row["store_code"], row["booked_day"].toordinal()): row["revenue"]
        for row in daily_rows
    }
    start_ordinal = start.toordinal()
    expected = [
        (store, date.fromordinal(start_ordinal + n))
        + (
            actuals.get((store, start_ordinal + n), 0.0),
            actuals.get((store, start_ordinal - 7 + n % 7), 0.0),
        )
        for store in {
            store for store, day in actuals if store is not None and day < start_ordinal
        }
        for n in range(28)
    ]
    forecast = forecast_revenue(lines, start)
    assert_same_rows(forecast.drop("forecast"), expected)
    assert np.isfinite(forecast.toPandas()["forecast"]).all()
    history_only_forecast = forecast_revenue(
        lines.where(to_date("booked_at") < start), start
    )
    assert_same_rows(
        history_only_forecast.drop("actual"), collect_tuples(forecast.drop("actual"))
    )
