"""Quality rules as a short-circuit cascade, in DataFrame functions alone.

A document is rejected by the first rule it breaks, and later rules are not computed for it. The
order comes from a sample on which each rule is timed: next is always the rule that rejects the most
surviving documents per unit of time. The order changes the cost, never which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    java_method,
    lit,
    struct,
    when,
)

from tallyward.llm import text_measures as measures
from tallyward.llm.expressions import let, temp_column_name, split_words
from tallyward.llm.text_measures import Measure

SAMPLE_DOCUMENTS = 2_000


@dataclass(frozen=True)
class Rule:
    """``rejects`` builds the rule's condition from a function that gives any measure's value."""

    name: str
    rejects: Callable[[Callable[[Measure], Column]], Column]


def max_share_rule(
    name: str, part: Measure, percent: int, whole: Measure = measures.n_words
) -> Rule:
    """The rule that ``part`` must not exceed so many percent of ``whole``."""
    return Rule(name, lambda value: 100 * value(part) > percent * value(whole))


TOO_SHORT = Rule("too_short", lambda value: value(measures.n_words) < 20)
REPEATED_PASSAGES = max_share_rule("repeated_passages", measures.n_repeat_words, 30)
ODD_WORD_LENGTH = Rule(
    "odd_word_length",
    lambda value: let(
        value(measures.word_chars),
        lambda chars: ~chars.between(
            2 * value(measures.n_words), 15 * value(measures.n_words)
        ),
    ),
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    ODD_WORD_LENGTH,
    max_share_rule("symbols", measures.n_symbols, 10),
    max_share_rule("repeated_lines", measures.n_dup_lines, 50, measures.n_lines),
    max_share_rule("echoes", measures.n_echo_words, 25),
    max_share_rule("few_letters", measures.n_letterless_words, 40),
    max_share_rule("shouting", measures.n_shouted_words, 60),
)


@dataclass(frozen=True)
class Step:
    """A rule, its mean time on a sampled document, and the share it rejected of those it saw."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    sample_documents: int = SAMPLE_DOCUMENTS,
    text: str = "text",
) -> list[Step]:
    """Time every rule on about ``sample_documents`` rows from all over the table, and order them.

    With an empty table the rules keep their given order.
    """

    def trials(body: Column, words: Column) -> Column:
        return array(*(_timed(_violates_rule(rule, body, words, {})) for rule in rules))

    if not rules:
        return []
    sample = docs.select(text).sample(
        min(1.0, sample_documents / max(docs.count(), 1)), seed=0
    )
    times = array(*(F.sum(col("trials.time")[place]) for place in range(len(rules))))
    # One row for each combination of broken rules, so never more rows than the sample has.
    outcomes = (
        sample.select(_apply_to_words(text, trials).alias("trials"))
        .groupBy(col("trials.broken").alias("broken"))
        .agg(count("*").alias("documents"), times.alias("times"))
        .collect()
    )
    sampled = max(sum(row.documents for row in outcomes), 1)
    costs = [
        sum(row.times[place] for row in outcomes) / sampled
        for place in range(len(rules))
    ]
    return order_rules(
        rules, costs, {tuple(row.broken): row.documents for row in outcomes}
    )


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcomes: Mapping[tuple[bool, ...], int],
) -> list[Step]:
    """Order by rejections per cost. ``outcomes`` counts documents by which rules they break.

    A rule gets no credit for documents that an earlier one has rejected. Half a rejection is added
    to each, so that rules which rejected nothing in the sample go from cheap to dear.
    """
    steps, waiting = [], list(range(len(rules)))
    while waiting:
        hits = {
            at: sum(n for broken, n in outcomes.items() if broken[at]) for at in waiting
        }
        best = max(waiting, key=lambda at: (hits[at] + 0.5) / max(costs[at], 1))
        steps.append(
            Step(rules[best], costs[best], hits[best] / max(sum(outcomes.values()), 1))
        )
        outcomes = {broken: n for broken, n in outcomes.items() if not broken[best]}
        waiting.remove(best)
    return steps


def evaluate_quality(
    docs: DataFrame,
    cascade: Sequence[Step],
    *,
    report: Sequence[Measure] = (),
    text: str = "text",
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first rule broken) and a column per measure in ``report``.

    Reported measures are computed for every row and reused by the rules. A null or blank text has
    no words. A rule whose condition is null is not broken. Each row is judged by itself.
    """

    def verdict(body: Column, words: Column) -> Column:
        def decide(values: Column) -> Column:
            known = {measure: values[place] for place, measure in enumerate(report)}
            first = _first_violated_rule(cascade, body, words, known)
            return struct(values.alias("values"), first.alias("rejected_by"))

        return let(
            array(*(measure(body, words).cast("long") for measure in report)), decide
        )

    name = temp_column_name("verdict")
    result = col(name)
    columns = {
        measure.__name__: result["values"][place]
        for place, measure in enumerate(report)
    }
    columns |= {
        "rejected_by": result["rejected_by"],
        "kept": result["rejected_by"].isNull(),
    }
    # Spark moves no filter below a generator, so filtering on ``kept`` does not judge rows twice.
    judged = docs.withColumn(name, explode_outer(array(_apply_to_words(text, verdict))))
    return judged.withColumns(columns).drop(name)


def filter_by_quality(
    docs: DataFrame, cascade: Sequence[Step], *, text: str = "text"
) -> DataFrame:
    """The rows, unchanged, that break no rule."""
    first = _apply_to_words(
        text, lambda body, words: _first_violated_rule(cascade, body, words, {})
    )
    return docs.filter(first.isNull())


def _apply_to_words(
    text: str, expression: Callable[[Column, Column], Column]
) -> Column:
    body = coalesce(col(text).cast("string"), lit(""))
    return let(split_words(body), lambda words: expression(body, words))


def _violates_rule(
    rule: Rule, body: Column, words: Column, known: Mapping[Measure, Column]
) -> Column:
    def value(measure: Measure) -> Column:
        return known[measure] if measure in known else measure(body, words).cast("long")

    return coalesce(rule.rejects(value), lit(False))


def _first_violated_rule(
    cascade: Sequence[Step],
    body: Column,
    words: Column,
    known: Mapping[Measure, Column],
) -> Column:
    """``coalesce`` stops at its first value, which is what cuts the cascade short."""
    names = [
        when(_violates_rule(step.rule, body, words, known), step.rule.name)
        for step in cascade
    ]
    return coalesce(*names, lit(None).cast("string"))


def _timed(condition: Column) -> Column:
    """The condition's value and the nanoseconds it took, by the executor's own clock."""

    def now() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def since(began: Column) -> Column:
        elapsed = (now() - began).alias("time")
        return let(condition, lambda broken: struct(broken.alias("broken"), elapsed))

    return let(now(), since)
