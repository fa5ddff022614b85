"""Text quality metrics, implemented as column expressions.

Each metric takes a non-null text and its words, and runs in O(n) or O(n log n) in the text length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    lit,
    octet_length,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyward.llm.expressions import WHITESPACE_CHARS, let

Measure = Callable[[Column, Column], Column]

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8


def n_words(text: Column, words: Column) -> Column:
    """Count all words."""
    return size(words)


def word_chars(text: Column, words: Column) -> Column:
    """Count the code points in all words."""
    return F.length(concat_ws("", words))


def n_symbols(text: Column, words: Column) -> Column:
    """Count occurrences of the characters in ``SYMBOLS``."""
    stripped_lengths = [octet_length(replace(text, lit(symbol))) for symbol in SYMBOLS]
    return sum(octet_length(text) - length for length in stripped_lengths)


def n_letterless_words(text: Column, words: Column) -> Column:
    """Count words that contain no Unicode letter."""
    return size(F.filter(words, lambda word: ~word.rlike(r"\p{L}")))


def n_shouted_words(text: Column, words: Column) -> Column:
    """Count words that start with two uppercase letters and contain no lowercase letter."""
    all_caps_pattern = rf"(?<![^{WHITESPACE_CHARS}])\p{{Lu}}{{2}}[^\p{{Ll}}{WHITESPACE_CHARS}]*+(?![^{WHITESPACE_CHARS}])"
    return regexp_count(text, lit(all_caps_pattern))


def n_echo_words(text: Column, words: Column) -> Column:
    """Count words that repeat the previous word."""
    return size(F.filter(words, lambda word, i: word == get(words, i - 1)))


def n_lines(text: Column, words: Column) -> Column:
    """Count non-blank lines."""
    return size(_non_blank_lines(text))


def n_dup_lines(text: Column, words: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    return let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def n_repeat_words(text: Column, words: Column) -> Column:
    """Count words covered by any repeated 8-gram, including its first occurrence.

    Most texts have no repeated 8-gram, so the fast path returns 0 when all hashes are distinct.
    Otherwise the n-grams are compared directly.
    """
    starts = sequence(lit(1), size(words) - (WINDOW_WORDS - 1))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
        return struct(ngram_text.alias("words"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def span_length(start: Column, i: Column) -> Column:
            return least(lit(WINDOW_WORDS), get(duplicate_starts, i + 1) - start)

        return aggregate(
            transform(duplicate_starts, span_length), lit(0), lambda total, n: total + n
        )

    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(size(array_distinct(hashes)) == size(words) - (WINDOW_WORDS - 1), 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
