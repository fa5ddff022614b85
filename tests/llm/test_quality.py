"""Tests for quality metrics (by example and against SQL), rule ordering and short-circuiting."""

import re

import pytest
from pyspark.sql.functions import lit

from tallyward.llm import text_measures as measures
from tallyward.llm.quality import (
    DEFAULT_RULES,
    REPEATED_PASSAGES,
    TOO_SHORT,
    Rule,
    Step,
    evaluate_quality,
    filter_by_quality,
    order_rules,
    plan_cascade,
)
from tallyward.llm.queries import document_quality
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text
from tests.support import assert_matches_statement, get_executed_plan, read_table_rows

CLEAN_TEXT = generate_text("clean", 100)
# Synthetic low-quality texts, each violating only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text("short", 19),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "odd_word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", "# ", 11),
    "repeated_lines": CLEAN_TEXT + "\nread more" * 4,
    "echoes": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "few_letters": f"{CLEAN_TEXT} {' '.join(map(str, range(100, 200)))}",
    "shouting": CLEAN_TEXT.upper(),
}


def make_steps(*rules):
    return [Step(rule, 0, 0) for rule in rules]


def test_each_rule_rejects_its_low_quality_text_in_either_order(spark):
    docs_df = documents(
        spark, [CLEAN_TEXT, CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()]
    ).withColumn("kept", lit("clash"))
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        actual = collect_sorted(evaluate_quality(docs_df, make_steps(*rules)))
        assert [row["rejected_by"] for row in actual] == [
            None,
            None,
            *LOW_QUALITY_TEXTS,
        ]
        assert [row["kept"] for row in actual] == [True] * 2 + [False] * len(
            LOW_QUALITY_TEXTS
        )
    filtered_df = filter_by_quality(docs_df, make_steps(*DEFAULT_RULES))
    assert sorted(filtered_df.collect()) == [
        (0, CLEAN_TEXT, "clash"),
        (1, CLEAN_TEXT, "clash"),
    ]


def test_counts_repeated_ngram_words_and_duplicate_lines(spark):
    ngram = "a b c d e f g h"
    cases = {
        f"{ngram} x {ngram}": (16, 0),
        f"{ngram} i x y {ngram}\ti": (18, 0),
        f"{ngram[:-2]} x {ngram[:-2]}": (0, 0),
        "a " * 8: (0, 0),
        "a " * 9: (9, 0),
        "one\n\n \none\n \none \none\r\none": (0, 2),
    }
    metrics = (measures.n_repeat_words, measures.n_dup_lines)
    actual = collect_sorted(
        evaluate_quality(documents(spark, cases), [], report=metrics)
    )
    assert [(row["n_repeat_words"], row["n_dup_lines"]) for row in actual] == list(
        cases.values()
    )


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "trap", lambda get_metric: 1 / (get_metric(measures.n_words) - 3) > 1
    )
    docs_df = documents(spark, ["just three words", CLEAN_TEXT])
    assert filter_by_quality(docs_df, make_steps(TOO_SHORT, raising_rule)).count() == 1
    assert (
        evaluate_quality(docs_df, make_steps(TOO_SHORT, raising_rule))
        .where("kept")
        .count()
        == 1
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        filter_by_quality(docs_df, make_steps(raising_rule, TOO_SHORT)).count()


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcome_counts = {
        (True, True, False): 50,
        (False, False, True): 10,
        (False, False, False): 40,
    }
    steps = order_rules(["shadowed", "cheap", "dear"], [20, 10, 100], outcome_counts)
    assert [(step.rule, step.rejected_share) for step in steps] == [
        ("cheap", 0.5),
        ("dear", 0.2),
        ("shadowed", 0.0),
    ]


def test_equally_selective_rules_are_ordered_by_measured_cost(spark):
    max_words_rule = Rule(
        "long", lambda get_metric: get_metric(measures.n_words) > 1_000
    )
    docs_df = documents(spark, [f"{CLEAN_TEXT} " * 200, CLEAN_TEXT] * 5)
    first_step, second_step = plan_cascade(docs_df, [REPEATED_PASSAGES, max_words_rule])
    assert (first_step.rule, first_step.rejected_share) == (max_words_rule, 0.5)
    assert 0 < first_step.nanoseconds < second_step.nanoseconds


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [
            *EDGE_CASE_TEXTS,
            *LOW_QUALITY_TEXTS.values(),
            generate_text("long", 3_000) * 2,
        ],
    ],
)
def test_document_quality_matches_sql_on_synthetic_documents(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = document_quality(spark, str(tmp_path))
    assert_matches_statement(result_df, "document_quality", str(tmp_path))


def test_detects_repetition_at_end_of_very_long_text(spark):
    text = " ".join(f"w{n}" for n in range(300_000)) + " w0 w1 w2 w3 w4 w5 w6 w7"
    result_df = evaluate_quality(
        documents(spark, [text]), [], report=[measures.n_repeat_words]
    )
    assert result_df.select("n_repeat_words").first() == (16,)


def test_document_quality_matches_sql_and_labels(spark, usual_dir):
    result_df = document_quality(spark, usual_dir)
    assert_matches_statement(result_df, "document_quality", usual_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))
    predictions = {
        row.doc_id: row.kept for row in result_df.collect() if not row.base_failed
    }
    labels = [
        row
        for row in read_table_rows(usual_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)
