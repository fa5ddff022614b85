"""Word shingling and MinHash signatures for full texts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# False negative rate of the signature comparison for a pair exactly at the similarity threshold.
_SIGNATURE_MISS_PROBABILITY = 1e-7
_SHINGLE_BATCH_SIZE = 256
# Odd, with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and the MinHash LSH parameters used to find candidate pairs.

    With the default bands, a pair shares no band with probability 3e-6 at a similarity of 0.8, and
    7e-9 at 0.85.
    """

    similarity: Fraction = Fraction(4, 5)
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "similarity", Fraction(self.similarity).limit_denominator(10**6)
        )
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "similarity must be above 0 and at most 1, and all sizes positive"
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """The minimum number of signature values near duplicates share, with high probability."""
        n, p = self.hashes, self.similarity
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k for k, prob in enumerate(cdf) if prob > _SIGNATURE_MISS_PROBABILITY
        )

    def shingle_sets(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer
        than ``shingle_words`` words yields one shingle of all its words, or none if it has no words.
        """
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        offsets = np.append(0, np.cumsum(is_word))[tokens.offsets.to_numpy()]
        encoded = tokens.values.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        # Zero-pad each text so that a short text still produces one full-width shingle.
        width = self.shingle_words
        padded = np.insert(
            word_hashes[encoded.indices.to_numpy()[is_word]],
            offsets[1:].repeat(width),
            0,
        )
        window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for i in range(width):
            window_hashes = (
                window_hashes ^ padded[i:][: len(window_hashes)]
            ) * _HASH_MULTIPLIER
            window_hashes ^= window_hashes >> np.uint64(32)
        starts = offsets[:-1] + width * np.arange(len(texts))
        n_words = np.diff(offsets)
        stops = starts + np.maximum(n_words - width + 1, n_words > 0)
        return [
            _sorted_unique(window_hashes[start:stop])
            for start, stop in zip(starts, stops)
        ]

    def full_sets(self, texts: pa.StringArray) -> tuple[list[np.ndarray], list[bytes]]:
        """Return each text's shingle set and a 128-bit digest of that set."""
        sets = self.shingle_sets(texts)
        return sets, list(map(xxh3_128_digest, sets))

    def sketch(self, texts: pa.StringArray) -> Sequence[list]:
        """Return each text's shingle count, shingle set digest and MinHash signature.

        Signatures use multiply-add-shift hashing, a strongly universal family, on the upper
        32 bits of each shingle hash.
        """
        rng = np.random.default_rng(self.seed)
        multipliers, addends = rng.integers(0, 2**64, (2, self.hashes), np.uint64)
        (sets, digests), signatures = self.full_sets(texts), []
        for shingles in sets:
            keys = (shingles.view(np.uint64) >> np.uint64(32))[:, None]
            min_hashes = np.full(self.hashes, np.iinfo(np.uint64).max)
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                values = keys[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                values += addends
                np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
            signatures.append((min_hashes >> np.uint64(32)).astype(np.int32))
        return list(map(len, sets)), digests, signatures


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes).view(np.int64)
    return np.append(
        sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]
    )
