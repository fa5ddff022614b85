"""Lossless word splitting and caching, so expensive work runs once per distinct word."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyward.llm.batches import get_bytes_and_offsets

WORD_CACHE_BYTES = 32 * 2**20

# Matches every boundary at which ``split_words_with_whitespace`` may split.
WORD_END = re.compile(rb"[^\x00-\x20][ \n]|[A-Za-z][,.]")

# UTF-8 lead bytes of non-ASCII whitespace: C2 for two-byte sequences, E1 to E3 for three-byte ones.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE3)


def split_words_with_whitespace(
    texts: pa.StringArray,
) -> tuple[pa.StringArray, np.ndarray]:
    """Return all words with their leading whitespace, and each text's offsets into the words.

    Splits before a space or newline that follows a character guaranteed not to be whitespace, and
    between an ASCII letter and a comma or period. Concatenating a text's words reproduces the
    original text.
    """
    data, offsets = get_bytes_and_offsets(texts)
    space_positions = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(space_positions - lag, mode="clip") for lag in (1, 2, 3)
    )
    min_lead, max_lead = _THREE_BYTE_SPACE_LEADS
    ends_word = (
        (prev1 > ord(" "))
        & (prev2 != _TWO_BYTE_SPACE_LEAD)
        & ((prev3 < min_lead) | (prev3 > max_lead))
    )
    punct_positions = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    prev_lower = data.take(punct_positions - 1, mode="clip") | ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[ends_word]] = True
    is_boundary[
        punct_positions[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


class WordCache:
    """Cache of a function's result for each word.

    Once the cache exceeds ``max_bytes``, it evicts words with no hits since the last eviction.
    """

    def __init__(self, max_bytes: int = WORD_CACHE_BYTES):
        self._max_bytes = max_bytes
        self._known: pa.RecordBatch | None = None
        self._reused = np.zeros(0, bool)

    def values(
        self, words: pa.StringArray, compute: Callable[[pa.StringArray], pa.Array]
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the values for the distinct ``words`` and each input word's index into them."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        while self._known is not None and self._known.nbytes > self._max_bytes:
            self._start_with(
                self._known.filter(self._reused) if self._reused.any() else None
            )
        if self._known is None:
            self._start_with(
                pa.record_batch(
                    {"word": distinct_words, "value": compute(distinct_words)}
                )
            )
            return self._known["value"], encoded.indices.to_numpy()

        input_indices = pc.index_in(self._known["word"], distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        self._reused[cache_indices[cache_indices >= 0]] = True
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            new_entries = pa.record_batch(
                {"word": new_words, "value": compute(new_words)}
            )
            self._known = pa.concat_batches([self._known, new_entries])
            self._reused = np.append(self._reused, np.zeros(len(misses), bool))
        return self._known["value"].take(cache_indices), encoded.indices.to_numpy()

    def _start_with(self, entries: pa.RecordBatch | None) -> None:
        self._known, self._reused = entries, np.zeros(
            0 if entries is None else len(entries), bool
        )
