"""Tests for URL rules, and for character n-gram models against a pure-Python reference."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tallyward.llm.queries import URL_RULES, page_url_verdicts
from tallyward.llm.url_filter import fit_url_model, classify_urls, score_urls
from tests.llm.support import collect_sorted, generate_text, table
from tests.support import get_executed_plan, read_table_rows

# Synthetic test cases: (URL, host, path, matching rule, rule verdict).
CASES = [
    (
        "ftp://WWW.Example.COM/en/A?x=/",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.b.example.com/en/#f",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("x://net/es/\n?u=http://a.com/", "net", "/es/\n", "net/es/", "block"),
    (
        "http://É.net/fr/" + "long/" * 20_000,
        "É.net",
        "/fr/" + "long/" * 20_000,
        "net/fr/",
        "block",
    ),
    ("http://example.com", "example.com", "", None, None),
    ("http://example.com:80/", "example.com:80", "/", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def log_likelihood(url, training_urls, order):
    def extract_ngrams(text):
        padded = "<" * order + re.sub("[1-9]", "0", text.lower()) + ">"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, char in (
        ngram for text in training_urls for ngram in extract_ngrams(text)
    ):
        for context_length in range(order + 1):
            counts_by_context[context[order - context_length :]][char] += 1
    total_log_prob = 0
    for context, char in extract_ngrams(url):
        prob = 1 / 42
        for context_length in range(order + 1):
            if counts := counts_by_context[context[order - context_length :]]:
                prob = (counts[char] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        total_log_prob += math.log(prob)
    return total_log_prob


def test_scores_match_reference_witten_bell_model(spark):
    allowed = ["news.org/a1", "news.org/b22", "wiki.org/"]
    blocked = ["bets.biz/win", "win.biz/777"]
    rows = [(url, url in blocked) for url in allowed + blocked + allowed] + [
        ("unlabelled", None)
    ]
    training_df = table(spark, "url string, rejected boolean", rows)
    model = fit_url_model(training_df, order=2, held_out_share=0)
    urls = ["NEWS.biz/9", "win", "zzz", ""]
    expected = {
        url: (log_likelihood(url, blocked, 2) - log_likelihood(url, allowed, 2))
        / (len(url) + 1)
        for url in urls
    }
    scores_df = score_urls(table(spark, "url string", zip(urls)), model).select(
        "url", "score"
    )
    assert dict(scores_df.collect()) == pytest.approx(expected)


def test_classifies_unseen_urls_with_high_confidence(spark):
    def generate_labelled_urls(seeds):
        vocabularies = ("news art sci edu lib", "bet win xxx slot cash")
        return [
            (
                f"http://{generate_text(n, 1, vocabularies[n % 4 == 0])}.test/{n}",
                n % 4 == 0,
            )
            for n in seeds
        ]

    schema = "url string, rejected boolean"
    model = fit_url_model(table(spark, schema, generate_labelled_urls(range(400))))
    predictions = score_urls(
        table(spark, schema, generate_labelled_urls(range(400, 600))), model
    ).collect()
    assert (
        sum(abs(row.block_probability - row.rejected) for row in predictions)
        / len(predictions)
        < 0.02
    )


def test_rules_handle_edge_case_urls_duplicates_and_conflicting_columns(spark):
    cases = [*CASES, CASES[0]]
    pages_df = table(
        spark, "page_id long, url string", enumerate(case[0] for case in cases)
    )
    pages_df = pages_df.withColumns(
        {name: lit(1) for name in ("host", "row", "n_pages", "score")}
    )
    for row, (url, host, path, rule, rule_verdict) in zip(
        collect_sorted(classify_urls(pages_df, URL_RULES), "page_id"),
        cases,
        strict=True,
    ):
        assert (row["url"], row["host"], row["path"], row["rule"]) == (
            url,
            host,
            path,
            rule,
        )
        model_verdict = "block" if row["block_probability"] > 0.5 else "allow"
        assert row["verdict"] == (rule_verdict or model_verdict)
        assert row["row"] == row["n_pages"] == row["score"] == 1


@pytest.mark.parametrize("urls", [[], ["http://a.com/", "http://b.org/"]])
def test_allows_all_urls_without_rejected_examples(spark, urls):
    verdicts_df = classify_urls(
        table(spark, "page_id long, url string", enumerate(urls)), URL_RULES
    )
    assert [row.verdict for row in verdicts_df.collect()] == ["allow"] * len(urls)


def test_page_url_verdicts_cover_all_pages_without_python_udfs(spark, usual_dir):
    verdicts_df = page_url_verdicts(spark, usual_dir)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(verdicts_df))
    classified_df = verdicts_df.where(col("verdict").isin("allow", "block"))
    assert classified_df.count() == len(read_table_rows(usual_dir, "pages"))
