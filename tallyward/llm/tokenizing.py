"""Encode text as token ids using a Hugging Face ``tokenizers`` file.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyward.llm.words import WORD_END, WordCache, split_words_with_whitespace

ID_TYPE = np.dtype("<u4")

# Encoding objects are large, so limit how many are held in memory at once.
_WORDS_PER_CALL = 4096

# Normalizer and pre-tokenizer steps known never to cross a word boundary. Those in
# ``_WORD_SPLITTERS`` also end a pre-token at each boundary.
_WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file. Only the driver reads it; executors receive a copy of the contents."""
    return Path(path).read_text(encoding="utf-8")


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack token ids into a binary array with one value per pair of consecutive offsets."""
    byte_offsets = (offsets * ID_TYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class WordTokenizer:
    """Tokenizer that caches the encoding of each distinct word, with no truncation or padding.

    This matches encoding full texts as long as every tokenizer step respects word boundaries. For
    any other tokenizer, it falls back to treating each text as a single word.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.by_word = _respects_word_boundaries(json.loads(definition))
        self._memo = WordCache()

    def words(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Return segments that can be encoded independently, and each text's offsets into them."""
        return (
            split_words_with_whitespace(texts)
            if self.by_word
            else (texts, np.arange(len(texts) + 1))
        )

    def encode(
        self, texts: pa.StringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and the text offsets."""
        words, word_offsets = self.words(texts)
        distinct_word_ids, indices = self._memo.values(words, self._encode_words)
        word_ids = distinct_word_ids.take(indices)
        offsets = word_ids.offsets.to_numpy()[word_offsets].astype(np.int64)
        ids = np.insert(word_ids.values.to_numpy(), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        ids = [
            encoding.ids
            for batch in batched(words.to_pylist(), _WORDS_PER_CALL)
            for encoding in self.library.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


def _respects_word_boundaries(definition: dict) -> bool:
    def matches_any(step: dict, known_steps: tuple[dict, ...]) -> bool:
        return any(settings.items() <= step.items() for settings in known_steps)

    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := definition.get(stage):
            steps += step.get(sequence_key, [step])
    added_tokens_are_word_local = all(
        token["content"].split() == [token["content"]]
        and not WORD_END.search(token["content"].encode())
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )
    return (
        added_tokens_are_word_local
        and any(matches_any(step, _WORD_SPLITTERS) for step in steps)
        and all(
            matches_any(step, _WORD_SPLITTERS + _WORD_LOCAL_STEPS) for step in steps
        )
    )
