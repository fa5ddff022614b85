"""Tests that each pipeline stage takes effect, preserves columns and handles edge cases."""

from pyspark.sql.functions import lit

import corpus_pipeline
from tallyward.workspace import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    count_gapless_sequences,
    generate_text,
    table,
)

CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "topic",
    "n_tokens",
    "probability",
    "selected",
    "row",
    "id",
    "length",
)


def test_each_stage_filters_expected_documents(spark):
    valid_rows = [
        (n, generate_text(n, 100), "aa", "hot" if n % 3 else f"s{n % 2}", 0)
        for n in range(60)
    ]
    valid_rows += [(60, generate_text("long", 60_000), None, None, None)]
    valid_rows += [(None, generate_text("key", 50), "aa", "s0", 0)]
    duplicate_rows = [valid_rows[0], (70, valid_rows[1][1] + " more", "aa", "s1", 0)]
    edge_case_rows = [
        (100 + n, text, "aa", None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = table(spark, DOCUMENT_SCHEMA, valid_rows + duplicate_rows + edge_case_rows)
    docs = docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
    input_rows = docs.collect()

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    stage_outputs = {}
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, ""))
        stage_outputs[name] = collect_sorted(docs)
        assert docs.columns == list(input_rows[0].asDict()) and set(
            docs.collect()
        ) <= set(input_rows)

    n_texts_with_letters = sum(
        any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    )
    assert (
        len(stage_outputs["language_id"])
        == len(valid_rows + duplicate_rows) + n_texts_with_letters
    )
    assert len(stage_outputs["quality_rules"]) == len(valid_rows + duplicate_rows)
    assert [row["doc_id"] for row in stage_outputs["near_dedup"]] == [None, *range(61)]
    assert 0 < len(stage_outputs["mixing"]) <= len(valid_rows)
    chunks = collect_sorted(pack_stage(spark, docs, ""))
    assert {chunk["doc_id"] for chunk in chunks} == {
        row["doc_id"] for row in stage_outputs["mixing"]
    }
    count_gapless_sequences(chunks, 1024)


def test_language_id_keeps_texts_with_letters_in_unlabeled_corpus(spark):
    texts = [generate_text(0, 50), "中文", "12 + 3", "", None]
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(n, text, None, "s", 0) for n, text in enumerate(texts)],
    )
    output_rows = collect_sorted(corpus_pipeline.identify_language(spark, docs, ""))
    assert [row["text"] for row in output_rows] == texts[:2]


def test_returns_empty_result_when_first_stage_drops_all_rows(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, [(None,) * 5]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
