"""Tests that raking matches all target marginals and sampling follows the fitted probabilities."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tallyward.llm.mixing import Target, fit_mixture, keyword_topic, sample_mixture
from tallyward.llm.queries import MIX_KEEP, mixed_documents
from tests.llm.support import collect_sorted, documents, table
from tests.support import get_executed_plan

SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"


def build_and_sample_mixture(spark, rows, targets, **options):
    docs_df = table(spark, SCHEMA, ((doc_id, *row) for doc_id, row in enumerate(rows)))
    mixture = fit_mixture(docs_df, targets, **options)
    return mixture, collect_sorted(sample_mixture(docs_df, mixture))


def sum_tokens_by(rows, dimension, weight_col="probability"):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row[weight_col] * (row["n_tokens"] or 0)
    return totals


def test_correlated_dimensions_converge_to_targets(spark):
    rng, rows = random.Random(0), []
    for _ in range(12_000):
        source = rng.choice(["hot"] * 4 + ["b", "c"])
        lang = rng.choice(["en", "de"] + ["en"] * 2 * (source == "hot"))
        topic = rng.choice(["x", "y"] + ["y"] * (lang == "de"))
        rows.append((source, lang, topic, rng.randint(1, 99)))
    targets = {
        "source": Target(exponent=0),
        "lang": Target({"de": 0.6}),
        "topic": Target({"x": 0.5, "y": 0.5}),
    }
    mixture, mixed_rows = build_and_sample_mixture(spark, rows, targets, keep=0.4)
    token_budget = 0.4 * sum(row[-1] for row in rows)
    expected_shares = {
        "source": dict.fromkeys(["hot", "b", "c"], 1 / 3),
        "lang": {"de": 0.6, "en": 0.4},
        "topic": {"x": 0.5, "y": 0.5},
    }
    assert mixture.gap < 1e-4 and max(row["probability"] for row in mixed_rows) == 1
    for dimension, shares in expected_shares.items():
        expected_tokens = {
            value: share * token_budget for value, share in shares.items()
        }
        assert sum_tokens_by(mixed_rows, dimension) == pytest.approx(
            expected_tokens, rel=1e-3
        )
        assert sum_tokens_by(mixed_rows, dimension, "selected") == pytest.approx(
            expected_tokens, rel=0.08
        )


@pytest.mark.parametrize("local_cells", [100, 0])
def test_handles_rare_missing_zero_share_and_null_categories(spark, local_cells):
    tokens_by_source = {"rare": 10, "a": 400, None: 400, "no": 190}
    rows = [(source, "", "", n_tokens) for source, n_tokens in tokens_by_source.items()]
    target = Target({"rare": 0.3, "absent": 0.1, "a": 0.4, "no": 0.0})
    _, mixed_rows = build_and_sample_mixture(
        spark, rows, {"source": target}, keep=0.31, local_cells=local_cells
    )
    assert sum_tokens_by(mixed_rows, "source") == pytest.approx(
        {"rare": 10, "a": 200, None: 100, "no": 0}
    )


def test_contradictory_targets_are_reported(spark, caplog):
    rows = [("a", "en", "", 100), ("b", "de", "", 100)]
    targets = {"source": Target({"a": 0.9}), "lang": Target({"en": 0.1})}
    mixture, _ = build_and_sample_mixture(spark, rows, targets, keep=0.5, max_sweeps=4)
    assert mixture.gap == pytest.approx(0.8)
    assert "misses a target by 80.00%" in caplog.text


def test_sampling_is_deterministic_by_key_and_preserves_other_columns(spark):
    rows = [(n // 2, "a", None, None, 5) for n in range(200)] + [
        (None, "a", None, None, None)
    ]
    docs_df = table(spark, SCHEMA, rows).withColumns(
        {"row": lit(1), "probability": lit("old")}
    )
    mixture = fit_mixture(docs_df, {"source": Target(), "lang": Target()}, keep=0.5)
    mixed_rows = collect_sorted(sample_mixture(docs_df, mixture))
    assert mixed_rows == collect_sorted(sample_mixture(docs_df.repartition(7), mixture))
    assert (
        mixed_rows[1::2] == mixed_rows[2::2]
        and 60 < sum(row["selected"] for row in mixed_rows) < 140
    )
    assert {(row["row"], row["probability"]) for row in mixed_rows} == {(1, 0.5)}
    unseen_source_df = docs_df.withColumn("source", lit("new"))
    assert sample_mixture(unseen_source_df, mixture).where("selected").count() == 0


@pytest.mark.parametrize("rows", [[], [("a", "en", "x", 0), (None, None, None, None)]])
def test_handles_empty_input_and_zero_tokens(spark, rows):
    mixture, mixed_rows = build_and_sample_mixture(
        spark, rows, {"source": Target({"a": 0.5})}, keep=0.5
    )
    assert mixture.gap == 0 and [row["probability"] for row in mixed_rows] == [
        0.5
    ] * len(rows)


def test_assigns_topics_by_keyword(spark):
    keywords = {"sea": ["ship", "Wave"], "land": ["road", "hill"]}
    cases = {
        "A SHIP": "sea",
        "road, ship": "sea",
        "wave road hill": "land",
        "": "-",
        None: "-",
    }
    topics_df = documents(spark, cases).withColumn(
        "t", keyword_topic(col("text"), keywords, "-")
    )
    assert [row["t"] for row in collect_sorted(topics_df)] == list(cases.values())


def test_mixed_documents(spark, usual_dir):
    result_df = mixed_documents(spark, usual_dir)
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_executed_plan(result_df)
    )
    mixed_rows = collect_sorted(result_df)
    lang_tokens = sum_tokens_by(mixed_rows, "lang")
    token_budget = MIX_KEEP * sum(row["n_tokens"] for row in mixed_rows)
    assert (lang_tokens.total(), lang_tokens["en"]) == pytest.approx(
        (token_budget, token_budget / 2), rel=1e-3
    )
