"""Tests for parsing JSON rules and pinning stored results to the rules they were built with."""

import json
import re

import pytest

from tallyward.invoices.rules import InvoiceRules, goods_rule
from tallyward.rulebook import (
    Rulebook,
    RulesError,
    rules_to_json,
    pin_rules,
    read_rulebook,
)
from tallyward.transfusions.rules import AuditRules, ProductClass


def test_default_rules_round_trip_through_json():
    assert read_rulebook(rules_to_json(Rulebook())) == read_rulebook("{}") == Rulebook()


def test_config_overrides_only_specified_fields():
    overrides = {
        "invoices": {
            "categories": [["GARDEN", {"codes": ["04", "119"], "min_tag": 3}]]
        },
        "audit": {
            "classes": [
                {"name": "blood", "terms": ["Kan"], "lab": "HGB", "off_above": 7}
            ]
        },
    }
    assert read_rulebook(json.dumps(overrides)) == Rulebook(
        InvoiceRules(categories=(("GARDEN", goods_rule("04 119", 3)),)),
        AuditRules((ProductClass("blood", ("Kan",), "HGB", off_above=7),)),
    )


@pytest.mark.parametrize(
    ("given", "message"),
    [
        ([], "rules takes only invoices, audit"),
        (
            {"audit": {"max_age": 48}},
            "rules.audit takes only classes, max_age_hours, labs",
        ),
        ({"audit": {"max_age_hours": True}}, "max_age_hours must be of type float"),
        ({"audit": {"classes": [{"name": "blood"}]}}, "classes[0]: "),
        ({"audit": {"classes": []}}, "at least one product class"),
        (
            {"invoices": {"depot_fee": {"codes": [4]}}},
            "depot_fee.codes[0] must be of type str",
        ),
        ({"invoices": {"unbilled_tags": "MS"}}, "unbilled_tags must be a list"),
        (
            {"invoices": {"store_names": [["only one"]]}},
            "store_names[0] must have 2 entries",
        ),
        ({"invoices": {"fallback_category": "Homebuild"}}, "same column"),
    ],
)
def test_invalid_rules_raise_error_with_field_path(given, message):
    with pytest.raises(RulesError, match=re.escape(message)):
        read_rulebook(json.dumps(given))


def test_pin_rules_rejects_changed_rules(spark, tmp_path):
    pin_rules(spark, tmp_path / "job", AuditRules())
    pin_rules(spark, tmp_path / "job", AuditRules(max_age_hours=24.0))
    with pytest.raises(RulesError, match="new folder"):
        pin_rules(spark, tmp_path / "job", AuditRules(max_age_hours=48))
