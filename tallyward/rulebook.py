"""JSON configuration for business rules, so they can be edited and reviewed without code changes.

A file specifies only overrides of the defaults; a list replaces the entire default list::

    {"invoices": {"depot_fee": {"codes": ["45", "46"]}}, "audit": {"max_age_hours": 48}}
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, is_dataclass
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from tallyward.invoices.rules import InvoiceRules
from tallyward.sources.filesystem import SharedPath
from tallyward.transfusions.rules import AuditRules

_PINNED_RULES_FILE = "_rules.json"


class RulesError(ValueError):
    """Raised when rules are malformed or differ from those used to build a persisted result."""


@dataclass(frozen=True)
class Rulebook:
    """Rules for the invoice jobs and the transfusion audit."""

    invoices: InvoiceRules = InvoiceRules()
    audit: AuditRules = AuditRules()


def rules_to_json(rules: Rulebook | InvoiceRules | AuditRules) -> str:
    """Serialize the rules to JSON, including default values."""
    return json.dumps(asdict(rules), indent=2, ensure_ascii=False)


def read_rulebook(text: str) -> Rulebook:
    """Parse a rulebook from JSON, raising ``RulesError`` on unknown keys or type mismatches."""
    return _deserialize_value(Rulebook, json.loads(text), "rules")


def pin_rules(
    spark: SparkSession, state_dir: str, rules: InvoiceRules | AuditRules
) -> None:
    """Persist an incremental job's rules on its first run and raise if they later change.

    Incremental jobs recompute only affected rows, so a rule change would mix old and new results.
    """
    path = SharedPath(spark, state_dir) / _PINNED_RULES_FILE
    rules_json = rules_to_json(rules)
    if not path.exists():
        path.create_with(rules_json)
    elif json.loads(path.read_text()) != json.loads(rules_json):
        raise RulesError(
            f"the rules differ from those in {path}; use a new folder for them"
        )


def _deserialize_value(target_type: Any, value: Any, key_path: str) -> Any:
    """Convert a parsed JSON value to ``target_type``. ``key_path`` identifies it in errors."""
    if is_dataclass(target_type):
        fields = get_type_hints(target_type)
        if not isinstance(value, dict) or value.keys() - fields:
            raise RulesError(
                f"{key_path} takes only {', '.join(fields)}, not {value!r}"
            )
        kwargs = {
            name: _deserialize_value(fields[name], value[name], f"{key_path}.{name}")
            for name in value
        }
        try:
            return target_type(**kwargs)
        except (TypeError, ValueError) as error:
            raise RulesError(f"{key_path}: {error}") from error
    if get_origin(target_type) is tuple:
        item_types = get_args(target_type)
        if not isinstance(value, list):
            raise RulesError(f"{key_path} must be a list, not {value!r}")
        if item_types[-1] is ...:
            item_types = item_types[:1] * len(value)
        if len(value) != len(item_types):
            raise RulesError(
                f"{key_path} must have {len(item_types)} entries, not {len(value)}"
            )
        return tuple(
            _deserialize_value(item_types[i], item, f"{key_path}[{i}]")
            for i, item in enumerate(value)
        )
    allowed_types = get_args(target_type) or (target_type,)
    if type(value) not in allowed_types and not (
        type(value) is int and float in allowed_types
    ):
        raise RulesError(
            f"{key_path} must be of type {allowed_types[0].__name__}, not {value!r}"
        )
    return value
