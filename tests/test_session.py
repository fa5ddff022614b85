"""Tests for Spark config overrides scoped to a single job step."""

from contextlib import ExitStack

from tallyward.session import configured


def test_config_is_restored_only_after_last_overlapping_job_exits(spark):
    config_key = "spark.sql.files.openCostInBytes"
    original_value = spark.conf.get(config_key)
    with ExitStack() as first, ExitStack() as second:
        for job in (first, second):
            job.enter_context(configured(spark, {config_key: "99m"}))
        first.close()
        assert spark.conf.get(config_key) == "99m"
    assert spark.conf.get(config_key) == original_value
