"""Sample a corpus to target weights using iterative proportional fitting (raking) on DataFrames.

Token counts are aggregated per cell, where a cell is one combination of dimension values such as
source, language and topic. Each cell's sampling rate is then scaled iteratively, one dimension at
a time, until the expected token counts match the targets of all dimensions. Sampling is without
replacement, so rates above 1 are treated as 1 and the other cells make up the shortfall.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    create_map,
    element_at,
    greatest,
    least,
    lit,
    lower,
    struct,
    to_json,
    try_divide,
    when,
)

from tallyward.llm.expressions import let, temp_column_name, uniform_draw
from tallyward.operators.joins import join_group_aggregates, join_lookup
from tallyward.workspace import materialize

# Maximum number of cells to rake in a single task without shuffles. Larger tables use joins.
MAX_LOCAL_CELLS = 100_000

_SWEEPS_PER_CHECK = 4

# Keeps rates finite when conflicting targets increase them on every sweep.
_MAX_RATE = 1e12

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """Target token shares for the values of one dimension.

    Values not in ``shares``, including null, split the remainder in proportion to their token
    counts raised to ``exponent``: 1 preserves their proportions and 0 weights them equally. A value
    with too few tokens for its share is kept in full, and the others are scaled up proportionally.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("shares cannot be negative or add up to more than 1")


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture with a sampling ``probability`` for each ``cell``.

    ``gap`` is the maximum deviation from a target, as a fraction of the token budget. It stays
    above the tolerance when targets conflict, for example when one source contains all documents
    of a language and the two are given different shares.
    """

    dimensions: Sequence[str]
    probabilities: DataFrame
    gap: float


def keyword_topic(
    text: Column, keywords: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the topic with the most matching phrases, or ``default`` if none match.

    Matching is case-insensitive, and ties go to the first topic.
    """

    def select_topic(lower_text: Column) -> Column:
        def count_matches(phrases: Sequence[str]) -> Column:
            matches = (
                lower_text.contains(phrase.lower()).cast("int") for phrase in phrases
            )
            return sum(matches, lit(0))

        counts = array(lit(0), *map(count_matches, keywords.values()))
        position = let(counts, lambda arr: array_position(arr, array_max(arr)))
        return element_at(lit([default, *keywords]), position.cast("int"))

    return let(lower(coalesce(text, lit(""))), select_topic)


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    *,
    keep: float,
    tokens: str = "n_tokens",
    tolerance: float = 1e-4,
    max_sweeps: int = 40,
    local_cells: int = MAX_LOCAL_CELLS,
) -> Mixture:
    """Fit sampling rates to the targets, with the fraction ``keep`` of all ``tokens`` as budget.

    ``targets`` is keyed by column name. Null or negative token counts are treated as 0, and
    duplicate rows are all counted. A cell without tokens gets the rate implied by the other cells
    that share its dimension values.
    """
    if not targets or not 0 < keep <= 1:
        raise ValueError(
            "mixing needs a target, and a share to keep above 0 and at most 1"
        )
    axes = [f"axis_{i}" for i in range(len(targets))]
    axis_cols = [
        col(column).cast("string").alias(axis) for column, axis in zip(targets, axes)
    ]
    token_sum = (
        F.sum(greatest(col(tokens).cast("long"), lit(0))).cast("double").alias("tokens")
    )
    cells = materialize(docs.groupBy(*axis_cols).agg(token_sum))
    n_cells, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
    raking = _Raking(axes, keep * (total_tokens or 0.0), local=n_cells <= local_cells)

    rates = raking.with_targets(cells, list(targets.values())).withColumn(
        "rate", lit(keep)
    )
    gap = 1.0
    for _ in range(0, max_sweeps, _SWEEPS_PER_CHECK):
        for axis in axes * _SWEEPS_PER_CHECK:
            rates = raking.scale(rates, axis)
        rates = materialize(rates)
        if (gap := raking.gap(rates)) <= tolerance:
            break
    else:
        log.warning("The mixture misses a target by %.2f%% of its budget", 100 * gap)
    probabilities = rates.select(
        _cell_key(axes).alias("cell"), _sampling_probability().alias("probability")
    )
    return Mixture(list(targets), probabilities, gap)


def sample_mixture(
    docs: DataFrame, mixture: Mixture, *, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add a sampling ``probability`` and a ``selected`` flag to each row.

    The random draw depends only on ``key`` and ``seed``, so reruns are deterministic and rows with
    equal keys, including null, share a draw. Rows in cells unseen during fitting get probability 0.
    """
    cell_col = temp_column_name("cell")
    draw_col = temp_column_name("draw")
    keyed_docs = docs.withColumns(
        {
            cell_col: _cell_key(mixture.dimensions),
            draw_col: uniform_draw(seed, col(key)),
        }
    )
    nested_docs = keyed_docs.select(cell_col, draw_col, struct("*").alias("row"))
    lookup = mixture.probabilities.withColumnRenamed("cell", cell_col)
    joined = join_lookup(nested_docs, lookup, [cell_col], "left", spread_by=[draw_col])
    prob_col = temp_column_name("chance")
    return (
        joined.select("row.*", coalesce("probability", lit(0.0)).alias(prob_col))
        .withColumns(
            {"probability": col(prob_col), "selected": col(draw_col) < col(prob_col)}
        )
        .drop(cell_col, draw_col, prob_col)
    )


def _cell_key(columns: Sequence[str]) -> Column:
    return to_json(array(*(col(column).cast("string") for column in columns)))


def _sampling_probability() -> Column:
    return least("rate", lit(1.0))


@dataclass(frozen=True)
class _Raking:
    """Raking steps on the cell table, where ``<axis>_target`` is a value's target token count."""

    axes: Sequence[str]
    budget: float
    local: bool

    def with_targets(self, cells: DataFrame, targets: Sequence[Target]) -> DataFrame:
        """Add each value's target: its weight times a common factor, capped at its token count."""
        for axis, target in zip(self.axes, targets):
            cells = self._with_sums(cells, axis, available=col("tokens"))
            shares = chain.from_iterable(target.shares.items())
            explicit_share = create_map(*map(lit, shares)).cast("map<string,double>")[
                col(axis)
            ]
            size_weight = when(
                col("available") > 0, F.pow("available", target.exponent)
            )
            remainder = max(0.0, 1 - sum(target.shares.values()))
            (unlisted_weight,) = self._over_values(
                cells, when(explicit_share.isNull(), size_weight)
            )
            weight = coalesce(
                explicit_share,
                size_weight * remainder / (unlisted_weight or 1),
                lit(0.0),
            )
            target_tokens = least("available", weight * self._level(cells, weight))
            cells = cells.withColumn(f"{axis}_target", target_tokens).drop(
                "available", "n_cells"
            )
        return cells

    def scale(self, rates: DataFrame, axis: str) -> DataFrame:
        """Scale each value's rates toward its target. Only rates below 1 can add more tokens."""
        expected = col("tokens") * _sampling_probability()
        with_totals = self._with_sums(
            rates, axis, expected=expected, free=when(col("rate") < 1, expected)
        )
        shortfall = col(f"{axis}_target") - col("expected")
        scalable_tokens = when(shortfall > 0, col("free")).otherwise(col("expected"))
        factor = 1 + coalesce(try_divide(shortfall, scalable_tokens), lit(0.0))
        scaled_rate = least(col("rate") * factor, lit(_MAX_RATE))
        return with_totals.withColumn("rate", scaled_rate).drop(
            "expected", "free", "n_cells"
        )

    def gap(self, rates: DataFrame) -> float:
        """Return the maximum absolute deviation from any target, as a fraction of the budget."""
        rates = rates.withColumn("gap", lit(0.0))
        for axis in self.axes:
            with_totals = self._with_sums(
                rates, axis, expected=col("tokens") * _sampling_probability()
            )
            error = F.abs(col("expected") - col(f"{axis}_target"))
            rates = with_totals.withColumn("gap", greatest("gap", error)).drop(
                "expected", "n_cells"
            )
        return (rates.agg(F.max("gap")).first()[0] or 0.0) / (self.budget or 1)

    def _level(self, cells: DataFrame, weight: Column) -> float:
        """Find the water-filling level at which the capped targets sum to the budget."""
        level = 0.0
        while True:
            is_capped = weight * level >= col("available")
            capped_tokens, uncapped_weight = self._over_values(
                cells, when(is_capped, col("available")), when(~is_capped, weight)
            )
            if not uncapped_weight or (
                self.budget - capped_tokens
            ) / uncapped_weight <= level * (1 + 1e-12):
                return level
            level = (self.budget - capped_tokens) / uncapped_weight

    def _with_sums(self, cells: DataFrame, axis: str, **exprs: Column) -> DataFrame:
        """Add the sums of ``exprs`` and the cell count ``n_cells`` per ``axis`` value."""
        exprs["n_cells"] = lit(1)
        if self.local:
            window = Window.partitionBy(axis)
            sums = {name: F.sum(expr).over(window) for name, expr in exprs.items()}
            return cells.coalesce(1).withColumns(sums)
        totals = cells.groupBy(axis).agg(
            *(F.sum(expr).alias(name) for name, expr in exprs.items())
        )
        return materialize(
            join_group_aggregates(
                cells, totals, [axis], size="n_cells", spread_by=self.axes
            )
        )

    @staticmethod
    def _over_values(cells: DataFrame, *exprs: Column) -> list[float]:
        """Sum each expression, counting every axis value once regardless of its cell count."""
        sums = cells.agg(*(F.sum(expr / col("n_cells")) for expr in exprs)).first()
        return [total or 0.0 for total in sums]
