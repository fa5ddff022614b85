"""Exact token counting that skips BPE merges for pre-tokens known to encode as a single token."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyward.llm.batches import cache_per_worker, segment_sums, with_text_columns
from tallyward.llm.tokenizing import WordTokenizer, read_tokenizer_definition
from tallyward.llm.words import WordCache


def find_whole_tokens(definition: str) -> frozenset[str]:
    """Return the pre-tokens verified to encode as exactly one token.

    Vocabulary membership is not enough: an earlier merge may consume characters the entry needs,
    and if the model uses an end-of-word suffix, an entry without it cannot end a word. Each entry
    is therefore tokenized once. The model handles pre-tokens independently, so the result holds
    in any text.
    """
    tokenizer = Tokenizer.from_str(definition)
    model = tokenizer.model
    suffix = getattr(model, "end_of_word_suffix", None) or ""
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    candidates = {entry.removesuffix(suffix) for entry in vocab}
    return frozenset(entry for entry in candidates if len(model.tokenize(entry)) == 1)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` (tokens that skipped the merge loop).

    Counts match the ``tokenizers`` library on the full text, without truncation or added BOS/EOS
    tokens. A special token within a text counts as one token. Null and empty texts count as 0.
    Rows are counted independently, with no deduplication or shuffle.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    counter_args = (definition, find_whole_tokens(definition))
    get_counter = cache_per_worker(
        docs.sparkSession, lambda args: _TokenCounter(*args), counter_args
    )
    schema = "n_bytes long, n_tokens long, n_whole_tokens long"
    return with_text_columns(
        docs, text, schema, lambda texts: get_counter().count(texts)
    )


class _TokenCounter:
    def __init__(self, definition: str, whole_tokens: frozenset[str]):
        self._tokenizer = WordTokenizer(definition)
        self._whole = whole_tokens
        self._memo = WordCache()
        backend = self._tokenizer.library
        self._special = [
            token.content for token in backend.get_added_tokens_decoder().values()
        ]
        self._normalizer = backend.normalizer
        self._splitter = backend.pre_tokenizer
        self._merge = backend.model.tokenize

    def count(self, texts: pa.StringArray) -> Sequence[np.ndarray]:
        words, offsets = self._tokenizer.words(texts)
        word_counts, indices = self._memo.values(words, self._count_words)
        counts = word_counts.flatten().to_numpy().reshape(-1, 2).T
        byte_lengths = pc.binary_length(texts).to_numpy()
        return byte_lengths, *(
            segment_sums(count[indices], offsets) for count in counts
        )

    def _count_words(self, words: pa.StringArray) -> pa.Array:
        return pa.array(
            list(map(self._count_word, words.to_pylist())), pa.list_(pa.int64(), 2)
        )

    def _count_word(self, word: str) -> tuple[int, int]:
        """Return the word's token count and how many of those tokens are whole pre-tokens."""
        normalized = (
            word if self._normalizer is None else self._normalizer.normalize_str(word)
        )
        if any(special in word or special in normalized for special in self._special):
            return (
                len(self._tokenizer.library.encode(word, add_special_tokens=False)),
                0,
            )
        if self._splitter is None:
            pre_tokens = [normalized]
        else:
            pre_tokens = [
                pre_token
                for pre_token, _ in self._splitter.pre_tokenize_str(normalized)
            ]
        to_merge = [
            pre_token for pre_token in pre_tokens if pre_token not in self._whole
        ]
        n_whole = len(pre_tokens) - len(to_merge)
        return (
            n_whole + sum(len(self._merge(pre_token)) for pre_token in to_merge),
            n_whole,
        )
