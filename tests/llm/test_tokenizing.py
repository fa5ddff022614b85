"""Tests that per-word encoding and token counts match the tokenizer library's full-text output."""

import json
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models

from tallyward.llm.batches import slice_by_size
from tallyward.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, document_token_counts
from tallyward.llm.token_counts import count_tokens, find_whole_tokens
from tallyward.llm.tokenizing import (
    WordTokenizer,
    read_tokenizer_definition,
    resolve_tokenizer_path,
)
from tallyward.llm.words import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.support import read_table_rows

TOKENIZERS = [BYTE_TOKENIZER, WORD_TOKENIZER]
FRAGMENTS = [
    *"  \n\n\t\r\x1c\x85\xa0\u1680\u2003\u3000aZ7'.,`é\u0301Σ中»",
    "'s",
    "<|endoftext|>",
]


@cache
def word_tokenizer(name):
    return WordTokenizer(read_tokenizer_definition(resolve_tokenizer_path(name)))


def encode(tokenizer, texts):
    token_ids, offsets = tokenizer.encode(pa.array(texts, pa.string()), 2)
    return [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_reference_token_ids(name, texts):
    assert word_tokenizer(name).by_word
    assert encode(word_tokenizer(name), texts) == [
        [*reference_token_ids(name, text), 2] for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(
        read_tokenizer_definition(resolve_tokenizer_path(BYTE_TOKENIZER))
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = WordTokenizer(json.dumps(definition))
    assert not tokenizer.by_word
    assert encode(tokenizer, ["one\ntwo"]) == [
        [*tokenizer.library.encode("one\ntwo").ids, 2]
    ]


@pytest.mark.parametrize(("max_bytes", "computed"), [(10**6, 3), (0, 4)])
def test_cache_computes_each_word_once_while_under_capacity(max_bytes, computed):
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    word_cache = WordCache(max_bytes)
    for words in (["a", "bb", "a"], ["ccc", "bb", "ccc"]):
        values, indices = word_cache.values(pa.array(words), compute_lengths)
        assert values.take(indices).to_pylist() == list(map(len, words))
    assert len(cache_misses) == computed


def test_cache_eviction_retains_recurring_words():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    word_cache = WordCache(max_bytes=200)
    for i in range(100):
        values, indices = word_cache.values(
            pa.array([str(i), "often"]), compute_lengths
        )
        assert values.take(indices).to_pylist() == [len(str(i)), 5]
    word_cache.values(pa.array(["0"]), compute_lengths)
    assert (cache_misses.count("often"), cache_misses.count("0")) == (1, 2)


def test_oversized_item_gets_its_own_batch():
    batches = slice_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_whole_tokens_exclude_entries_unreachable_by_bpe_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert find_whole_tokens(tokenizer.to_str()) == {"a", "b", "c", "bc", "ab"}


@pytest.mark.parametrize("name", TOKENIZERS)
def test_count_tokens_handles_edge_case_and_very_long_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 1_000) * 300]
    docs_df = documents(spark, texts).withColumns(
        {"N_TOKENS": lit("old"), "result": lit(7)}
    )
    rows = collect_sorted(count_tokens(docs_df, resolve_tokenizer_path(name)))
    assert [row["n_tokens"] for row in rows] == [
        len(reference_token_ids(name, text)) for text in texts
    ]
    assert [row["n_bytes"] for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert rows[texts.index("Same text twice.")]["n_whole_tokens"] == 4
    assert all(row["result"] == 7 and "N_TOKENS" not in row for row in rows)


def test_invalid_utf8_counts_as_replacement_character(spark):
    docs_df = spark.sql("SELECT CAST(X'6120FF' AS STRING) AS text")
    counts_df = count_tokens(docs_df, resolve_tokenizer_path(WORD_TOKENIZER)).select(
        "n_tokens"
    )
    assert counts_df.first() == (len(reference_token_ids(WORD_TOKENIZER, "a \ufffd")),)


def test_count_tokens_handles_empty_input(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
        ).collect()
        == []
    )


def test_document_token_counts(spark, usual_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(usual_dir, "documents")
    }
    expected = {
        doc_id: len(reference_token_ids(WORD_TOKENIZER, text))
        for doc_id, text in texts.items()
    }
    actual = document_token_counts(spark, usual_dir).collect()
    assert {row.doc_id: row.n_tokens for row in actual} == expected
    assert all(row.over_limit == (row.n_tokens > 2048) for row in actual)
