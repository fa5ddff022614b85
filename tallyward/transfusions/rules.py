"""Transfusion audit rules, passed to every job as a parameter."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from tallyward.functions.text import contains_any


@dataclass(frozen=True)
class ProductClass:
    """Products whose name contains any of ``terms``, and the ``lab`` result that justifies them.

    A value strictly below ``off_below`` or strictly above ``off_above`` is off-indication.
    """

    name: str
    terms: tuple[str, ...]
    lab: str
    off_below: float | None = None
    off_above: float | None = None

    def covers(self, product: Column) -> Column:
        """Return whether a product belongs to this class. The result is never null."""
        return contains_any(product, self.terms)


# Labs extracted from the history text, and product classes with their thresholds. Terms omit
# their first letter so that they match whether or not it is capitalized.
LABS = ("HGB", "PLT", "aPTT", "PT", "INR")
RED_CELLS = ProductClass("red_cell", ("ritrosit",), "HGB", off_above=10)
PLATELETS = ProductClass("platelet", ("rombosit", "PLT"), "PLT", off_above=100)
PLASMA = ProductClass("plasma", ("lazma",), "INR", off_below=1.5)


@dataclass(frozen=True)
class AuditRules:
    """Audit configuration: product ``classes``, which may overlap, and the maximum evidence age."""

    classes: tuple[ProductClass, ...] = (RED_CELLS, PLATELETS, PLASMA)
    max_age_hours: float = 24
    labs: tuple[str, ...] = LABS

    def __post_init__(self) -> None:
        names = [product_class.name for product_class in self.classes]
        if not names or len({"all", *map(str.lower, names)}) <= len(names):
            raise ValueError(
                f"give at least one product class, each with its own name other than 'all': {names}"
            )


DEFAULT_RULES = AuditRules()
