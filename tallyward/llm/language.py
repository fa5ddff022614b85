"""Language identification with unigram models that sum over all segmentations of a text.

Each language has its own distribution over the pieces of a fixed, byte-level vocabulary, fitted
by expectation maximisation (EM) on the word counts of all labelled documents. Pieces never cross
a word boundary, so a text's likelihood is exactly the product of its word likelihoods, and each
distinct word only needs to be scored once.
"""

from __future__ import annotations

import base64
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct

from tallyward.llm.batches import (
    cache_per_worker,
    segment_sums,
    iter_text_slices,
    use_small_batches,
    with_text_columns,
)
from tallyward.llm.expressions import to_valid_utf8
from tallyward.llm.lattice import PieceTrie
from tallyward.llm.words import WORD_END, WordCache, split_words_with_whitespace
from tallyward.workspace import materialize

UNDETERMINED = "und"

# Limits the size of the broadcast model, which takes 4 bytes per (language, piece) pair.
MAX_LANGUAGES = 256

# Smoothing weights for the cross-language mean and the uniform distribution over pieces.
_POOLED_WEIGHT = 0.01
_UNIFORM_WEIGHT = 0.001

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageModel:
    """Language log priors, and log probabilities by piece (row) and language (column)."""

    languages: list[str]
    pieces: list[bytes]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def read_pieces(path: str) -> list[bytes]:
    """Read a ``.tiktoken`` rank file, adding all single bytes so any text can be segmented."""
    tokens = {
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    }
    pieces = tokens | {bytes([byte]) for byte in range(256)}
    return sorted(piece for piece in pieces if piece and not WORD_END.search(piece))


def fit_language_model(
    docs: DataFrame,
    pieces: list[bytes],
    *,
    iterations: int = 3,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on the full text of all labelled rows containing a letter, including duplicates.

    The input is scanned once. EM iterations run over the distinct words of each language.
    """
    use_small_batches(docs.sparkSession)
    labelled_df = docs.select(col(label).cast("string"), to_valid_utf8(text))
    labelled_df = labelled_df.toDF("lang", "text").filter(col("lang").isNotNull())
    partial_counts = labelled_df.mapInArrow(
        _count_words, "lang string, word string, n long"
    )
    word_counts = materialize(
        partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )

    doc_counts = word_counts.filter(isnull("word")).select("lang", "n")
    n_docs = dict(sorted(doc_counts.limit(MAX_LANGUAGES + 1).collect()))
    if len(n_docs) > MAX_LANGUAGES:
        raise ValueError(f"column {label} names more than {MAX_LANGUAGES} languages")
    languages = list(n_docs)
    log_priors = np.log([n / sum(n_docs.values()) for n in n_docs.values()])
    uniform = np.full((len(pieces), len(languages)), -np.log(len(pieces)), np.float32)
    model = LanguageModel(languages, pieces, log_priors, uniform)
    for _ in range(iterations if languages else 0):
        expected = _expected_counts(word_counts.filter(isnotnull("word")), model)
        model = LanguageModel(
            languages, pieces, log_priors, _smoothed_log_probabilities(expected)
        )
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its posterior ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has
    no languages. Ties go to the language that sorts first. Scoring is case-insensitive.
    """
    get_scorer = cache_per_worker(
        docs.sparkSession, lambda fields: _Scorer(LanguageModel(**fields)), vars(model)
    )
    output_schema = "lang_pred string, score double"
    return with_text_columns(
        docs, text, output_schema, lambda texts: get_scorer().predict(texts)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, *, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the input rows whose language is identified with a score of at least ``min_score``.

    A model with no languages cannot score texts, so in that case every text with a letter is kept.
    """
    if not model.languages:
        log.warning(
            "No language was learned, so only texts without a letter are dropped"
        )
        return docs.filter(to_valid_utf8(text).rlike(r"\p{L}"))
    nested_df = docs.select(struct("*").alias("row"), col(text).alias("text"))
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return identify_languages(nested_df, model).filter(is_identified).select("row.*")


def _has_letter(texts: pa.StringArray) -> pa.BooleanArray:
    return pc.match_substring_regex(texts, r"\pL")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts per slice and language. The null-word row holds the document count."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            mask = _has_letter(texts)
            labels = batch["lang"][rows].filter(mask)
            texts = pc.utf8_lower(texts.filter(mask))
            for language in labels.unique():
                lang_texts = texts.filter(pc.equal(labels, language))
                words, counts = (
                    split_words_with_whitespace(lang_texts)[0].value_counts().flatten()
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(words) + 1),
                        "word": pa.concat_arrays([words, pa.nulls(1, pa.string())]),
                        "n": np.append(counts, len(lang_texts)),
                    }
                )


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute expected piece counts per language over all segmentations under ``model``."""
    shape = model.log_probabilities.shape
    get_scorer = cache_per_worker(
        word_counts.sparkSession,
        lambda fields: _Scorer(LanguageModel(**fields)),
        vars(model),
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(get_scorer().expected_counts(batch) for batch in batches)
        cells = np.flatnonzero(totals)
        if len(cells):
            yield pa.record_batch({"cell": cells, "n": totals[cells]})

    totals_df = (
        word_counts.mapInArrow(run_e_step, "cell long, n double")
        .groupBy("cell")
        .sum("n")
    )
    cells, counts = (column.to_numpy() for column in totals_df.toArrow().columns)
    return np.bincount(cells, counts, shape[0] * shape[1]).reshape(shape)


def _smoothed_log_probabilities(expected_counts: np.ndarray) -> np.ndarray:
    probs = expected_counts / expected_counts.sum(axis=0)
    smoothing = _POOLED_WEIGHT * probs.mean(
        axis=1, keepdims=True
    ) + _UNIFORM_WEIGHT / len(probs)
    return np.log((1 - _POOLED_WEIGHT - _UNIFORM_WEIGHT) * probs + smoothing).astype(
        np.float32
    )


class _Scorer:
    def __init__(self, model: LanguageModel):
        self._model = model
        self._trie = PieceTrie(model.pieces)
        self._memo = WordCache()

    def expected_counts(self, word_counts: pa.RecordBatch) -> np.ndarray:
        """Return the batch's expected counts as a flattened piece-by-language matrix."""
        log_probs = self._model.log_probabilities
        lang_ids = pc.index_in(
            word_counts["lang"], pa.array(self._model.languages)
        ).to_numpy()
        counts = word_counts["n"].to_numpy()
        totals = np.zeros(log_probs.size)
        for rows, lattice in self._trie.lattices(
            word_counts["word"].cast(pa.string()), 1
        ):
            cells = lattice.piece * log_probs.shape[1] + lang_ids[rows][lattice.word]
            edge_counts = (
                lattice.posteriors(log_probs.ravel()[cells])
                * counts[rows][lattice.word]
            )
            totals += np.bincount(cells, edge_counts, log_probs.size)
        return totals

    def predict(self, texts: pa.StringArray) -> Sequence[np.ndarray]:
        languages = np.array(self._model.languages, object)
        valid = _has_letter(texts).to_numpy(zero_copy_only=False)
        if not len(languages) or not valid.any():
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        words, offsets = split_words_with_whitespace(pc.utf8_lower(texts))
        word_scores, indices = self._memo.values(words, self._log_likelihoods)
        scores_by_lang = word_scores.flatten().to_numpy().reshape(-1, len(languages)).T
        joint = np.array(
            [segment_sums(scores[indices], offsets) for scores in scores_by_lang]
        ).T
        joint += self._model.log_priors
        posterior = 1 / np.exp(joint - joint.max(axis=1, keepdims=True)).sum(axis=1)
        return (
            np.where(valid, languages[joint.argmax(axis=1)], UNDETERMINED),
            posterior * valid,
        )

    def _log_likelihoods(self, words: pa.StringArray) -> pa.Array:
        log_probs = self._model.log_probabilities
        parts = [
            lattice.log_likelihoods(log_probs)
            for _, lattice in self._trie.lattices(words, log_probs.shape[1])
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.concatenate(parts).ravel(), log_probs.shape[1]
        )
