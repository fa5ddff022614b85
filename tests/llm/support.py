"""Synthetic texts and Python reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallyward.llm.tokenizing import resolve_tokenizer_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic edge cases: blanks, unusual whitespace, special tokens, accents and long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "word",
    "Same text twice.",
    "Same text twice.",
    "  leading and trailing  \n",
    "it's they'll  DON'T 's '",
    "a\u00a0 b\u2003 c\u3000\nd\u0085 e\x1c f\x0b\x0cg\u2028 h",
    "before<|endoftext|> after \n\n <|startoftext|> <|ENDOFTEXT|>",
    "e\u0301 \u0301é İstanbul ΟΔΟΣ ǅ ß 😀 中文没有空格 \x00",
    "12345 3.14 #*$%&|<> ...",
    "x" * 5_000,
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from tuples and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts, using each text's index as its ``doc_id``."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts sorted by ``key``, nulls first."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is not None, row[key])
    )


def generate_text(
    seed: object, n_words: int, syllables: str = "ka lo mi ten ur sa ve don pe rix"
) -> str:
    """Generate reproducible random words from the given syllables."""
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    )


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Encode the full text with the tokenizer library and return its token IDs."""
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def checksum(token_ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def count_gapless_sequences(chunks: Iterable[dict], capacity: int) -> int:
    """Count sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
