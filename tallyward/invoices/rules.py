"""Business rules for invoice lines, passed to every job as a parameter."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


@dataclass(frozen=True)
class LineRule:
    """A rule that matches lines by goods code (exact string match) and price tag range.

    The bounds are inclusive. A line with a null price tag matches only rules without bounds.
    """

    codes: tuple[str, ...]
    min_tag: int | None = None
    max_tag: int | None = None

    def matches(self) -> Column:
        """Return a non-null boolean column indicating whether a typed line matches this rule."""
        condition = col("main_category_code").isin(*self.codes)
        if self.min_tag is not None:
            condition &= col("price_tag") >= self.min_tag
        if self.max_tag is not None:
            condition &= col("price_tag") <= self.max_tag
        return coalesce(condition, lit(False))


def goods_rule(
    codes: str, min_tag: int | None = None, max_tag: int | None = None
) -> LineRule:
    """Build a rule from space-separated goods codes."""
    return LineRule(tuple(codes.split()), min_tag, max_tag)


# Goods codes and price tags that identify bundles, the two fees and each revenue category.
BUNDLES = (goods_rule("115 129 147 161"), goods_rule("44", min_tag=25))
SELLER_FEE = goods_rule("04", 1, 1)
DEPOT_FEE = goods_rule("45")
CATEGORIES = (
    (
        "SUPPLEMENT",
        goods_rule(
            "102 108 109 110 111 112 114 115 116 117 120 121 123 124 "
            "125 129 132 133 134 136 141 149 150 157 166 175 179 182"
        ),
    ),
    ("CONSUMABLES", goods_rule("113 122 128 145 163")),
    ("HOMEBUILD", goods_rule("103 118 135")),
    ("HOMEBUILD", goods_rule("04", 70, 70)),
    ("HOMEBUILD", goods_rule("04", 100, 100)),
    ("PROFESSIONAL", goods_rule("106 107 131 154 181")),
    ("PROFESSIONAL", goods_rule("04", 10, 60)),
)


@dataclass(frozen=True)
class InvoiceRules:
    """Rules for identifying bundles, components and fees, and for categorising and labelling lines.

    If several ``categories`` match a line, the last takes precedence. ``store_names`` maps exact
    store names to their replacements, and ``operation`` labels the business the lines belong to.
    """

    bundles: tuple[LineRule, ...] = BUNDLES
    categories: tuple[tuple[str, LineRule], ...] = CATEGORIES
    fallback_category: str = "Other"
    seller_fee: LineRule = SELLER_FEE
    depot_fee: LineRule = DEPOT_FEE
    component_tag: str = "P"
    unbilled_tags: tuple[str, ...] = ("M", "S", "X")
    store_names: tuple[tuple[str, str], ...] = (("Aadvark", "ADVRK"),)
    operation: str = "DHL"

    def __post_init__(self) -> None:
        columns = self.category_columns
        if len(set(columns.values())) < len(columns):
            raise ValueError(
                f"two categories would have the same column: {list(columns)}"
            )

    @property
    def category_columns(self) -> dict[str, str]:
        """Mapping from category to dashboard column name, in alphabetical order."""
        names = {self.fallback_category, *(name for name, _ in self.categories)}
        return {
            name: re.sub(r"\W+", "_", name.lower())
            for name in sorted(names, key=str.lower)
        }

    def category(self) -> Column:
        """Return a non-null column with the category of each typed line."""
        labels = [
            when(rule.matches(), name) for name, rule in reversed(self.categories)
        ]
        return coalesce(*labels, lit(self.fallback_category))


DEFAULT_RULES = InvoiceRules()
