"""Tests for the physical plan properties that the main jobs need in order to scale."""

import re

import pytest
from pyspark.sql.functions import least, lit

from tallyward.invoices import queries as invoices
from tallyward.sources.tables import write_by_group
from tallyward.transfusions import queries as transfusions
from tests.support import get_executed_plan


@pytest.fixture(autouse=True)
def as_if_tables_were_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def test_dashboard_uses_one_scan_and_two_aggregation_shuffles(spark, odd_dir):
    plan = get_executed_plan(invoices.invoice_dashboard(spark, odd_dir))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 2)
    assert not re.search("Join|Window|Python|Arrow|invoiceno|price_no_discount", plan)


def test_audit_scans_once_and_shuffles_by_patient_first(spark, odd_dir):
    plan = get_executed_plan(transfusions.transfusion_audit(spark, odd_dir))
    assert plan.count("transfusions.parquet") == 1
    assert re.search(r"hashpartitioning\(hospital#\d+, patient_id#\d+", plan)
    assert not re.search("Window|Python|Arrow|unit_no|received_at", plan)


def test_unbundling_aggregates_sessions_once_without_window(spark, odd_dir):
    plan = get_executed_plan(invoices.invoice_unbundle(spark, odd_dir))
    assert plan.count("FileScan") == 2
    assert "ReusedExchange" in plan and "Window" not in plan


def test_top_customers_applies_group_limit_before_shuffle(spark, odd_dir):
    plan = get_executed_plan(invoices.top_customers_per_store(spark, odd_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert plan.count("FileScan") == 1


def test_profile_conflicts_preaggregates_before_sorting(spark, odd_dir):
    plan = get_executed_plan(invoices.customer_profile_conflicts(spark, odd_dir))
    scan_stage = plan.rpartition("Exchange hashpartitioning")[2]
    assert plan.count("FileScan") == 1
    assert "HashAggregate" in scan_stage and not re.search("Sort|Expand", scan_stage)


def test_large_group_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    df = spark.range(30_000).withColumn("hospital", least("id", lit(2)))
    assert write_by_group(df, str(tmp_path / "out"), "hospital").count() == 30_000
    assert len(list(tmp_path.glob("out/hospital_folder=2-*/*.parquet"))) >= 4
