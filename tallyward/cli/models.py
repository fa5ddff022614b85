"""Commands that fit a model once and score later rows with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tallyward.cli.options import (
    LINES,
    OUTPUT,
    RECORDS,
    RULES,
    Arguments,
    Command,
    option,
    parquet,
    save,
    session,
)
from tallyward.invoices.lines import prepare_lines
from tallyward.models.categories import suggest_categories, train_category_model
from tallyward.models.risk import score_risk, train_risk_model
from tallyward.sources.versions import published
from tallyward.transfusions.findings import findings


def _train_risk(arguments: Arguments) -> str:
    """Learn which transfusions tend to be outside indication."""
    train_risk_model(_findings(arguments), arguments.model)
    return published(session(), arguments.model)


def _score_risk(arguments: Arguments) -> str:
    """Give the transfusions that have no lab value their risk of being outside indication."""
    unmeasured = _findings(arguments).filter(isnull("lab_value"))
    return save(score_risk(unmeasured, arguments.model), arguments.output)


def _train_categories(arguments: Arguments) -> str:
    """Learn the categories of invoice lines from their prices."""
    train_category_model(
        _billable_lines(arguments), arguments.model, arguments.rules.invoices
    )
    return published(session(), arguments.model)


def _suggest_categories(arguments: Arguments) -> str:
    """Suggest a category for the billable lines that the rules leave without one."""
    is_open = col("category") == arguments.rules.invoices.fallback_category
    suggested = suggest_categories(
        _billable_lines(arguments).filter(is_open), arguments.model
    )
    shown = ["line_id", "main_category_code", "suggested_category", "confidence"]
    return save(suggested.select(*shown), arguments.output)


def _findings(arguments: Arguments) -> DataFrame:
    return findings(parquet(arguments.records), arguments.rules.audit)


def _billable_lines(arguments: Arguments) -> DataFrame:
    return prepare_lines(parquet(arguments.lines), arguments.rules.invoices).filter(
        "is_billable"
    )


_MODEL = option("--model", "folder that keeps the model", required=True)

COMMANDS = (
    Command("train-risk", _train_risk, [RECORDS, RULES, _MODEL]),
    Command("score-risk", _score_risk, [RECORDS, RULES, _MODEL, OUTPUT]),
    Command("train-categories", _train_categories, [LINES, RULES, _MODEL]),
    Command("suggest-categories", _suggest_categories, [LINES, RULES, _MODEL, OUTPUT]),
)
