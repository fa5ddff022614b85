"""Tests comparing the lattice to brute-force segmentation and predictions to held-out labels."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyward.llm.language import identify_languages, filter_by_language_score
from tallyward.llm.lattice import PieceTrie
from tallyward.llm.queries import document_languages, train_language_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    table,
)
from tests.support import read_table_rows

PIECES = [b"a", b"b", b"c", b"ab", b"ba", b"aba", b"bab", b"abab", b"cca"]
WORDS = ["a", "ababab", "abcab", "ccabac", "cc"]
# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ka lo mi ten ur", "bb": "schw öß zin ge pf"}


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(10)
    ]
    rows += [(None, "aa"), ("123", "digits"), ("unlabelled text", None)]
    return train_language_model(table(spark, "text string, lang string", rows))


def test_forward_backward_matches_brute_force_segmentation():
    log_probs = np.log(np.random.default_rng(0).random((len(PIECES), 3)))
    ((_, lattice),) = PieceTrie(PIECES).lattices(pa.array(WORDS), 3)
    likelihoods, reference_counts = [], Counter()
    for word in WORDS:
        paths = [
            (path, np.exp(log_probs[path].sum(axis=0)))
            for path in segmentations(word.encode())
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            for piece_id in path:
                reference_counts[piece_id] += weight[0] / likelihoods[-1][0]
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    posterior_counts = np.bincount(
        lattice.piece, lattice.posteriors(log_probs[lattice.piece, 0])
    )
    assert posterior_counts == pytest.approx(
        [reference_counts[piece_id] for piece_id in range(len(PIECES))]
    )


def test_training_uses_only_labelled_texts_with_letters(model):
    assert model.languages == ["aa", "bb"]
    assert model.log_priors == pytest.approx([math.log(0.5)] * 2)
    assert np.exp(model.log_probabilities.astype(float)).sum(axis=0) == pytest.approx(
        [1, 1]
    )


def test_edge_case_texts_get_a_language_unless_they_have_no_letters(spark, model):
    for text, row in zip(
        EDGE_CASE_TEXTS,
        collect_sorted(identify_languages(documents(spark, EDGE_CASE_TEXTS), model)),
    ):
        if any(map(str.isalpha, text or "")):
            assert row["lang_pred"] in model.languages and 0.5 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_prediction_uses_full_text_and_handles_uppercase_and_missing_spaces(
    spark, model
):
    aa_text, bb_text = (
        generate_text("new", 2_000, syllables) for syllables in SYLLABLES.values()
    )
    texts = [
        f"{aa_text} " * 20 + f"{bb_text} " * 200,
        aa_text.upper(),
        bb_text.replace(" ", "") * 10,
    ]
    predictions = collect_sorted(identify_languages(documents(spark, texts), model))
    assert [row["lang_pred"] for row in predictions] == ["bb", "aa", "bb"]


def test_filter_preserves_conflicting_columns_and_duplicate_rows(spark, model):
    rows = [(1, "kalomi ten", "mine", "own")] * 2 + [
        (2, "42", "x", "y"),
        (None, None, None, None),
    ]
    docs_df = table(spark, "doc_id long, text string, score string, row string", rows)
    assert filter_by_language_score(docs_df, model).collect() == rows[:2]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = table(spark, "text string, lang string", [])
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).collect() == []
    assert identify_languages(documents(spark, ["hello"]), empty_model).first()[2:] == (
        "und",
        0,
    )


def test_held_out_accuracy(spark, usual_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(usual_dir, "documents")
    }
    held_out = document_languages(spark, usual_dir).filter("held_out").collect()
    assert 0.2 < len(held_out) / len(labels) < 0.3
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.98
