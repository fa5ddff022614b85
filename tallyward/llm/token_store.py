"""Store a corpus as a flat array of token ids, in binary shards with Elias-Fano document offsets.

A store is a directory containing ``shards/*.tokens`` and a Parquet ``manifest`` that lists each
shard with its global token offset. The manifest is written last, so an interrupted job leaves no
readable store. Each shard has the following little-endian layout:

1. concatenated token ids, 2 bytes each if the vocabulary fits, otherwise 4;
2. document offsets into that array, Elias-Fano encoded;
3. document keys relative to the minimum key, Elias-Fano encoded;
4. a footer (``_FOOTER_FORMAT``).
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split, xxhash64
from tokenizers import Tokenizer

from tallyward.llm.batches import (
    slice_by_size,
    cache_per_worker,
    iter_text_slices,
    use_small_batches,
)
from tallyward.llm.elias_fano import EliasFano, encode
from tallyward.llm.expressions import to_valid_utf8
from tallyward.llm.tokenizing import (
    WordTokenizer,
    pack_token_ids,
    read_tokenizer_definition,
)
from tallyward.sources.filesystem import SharedPath, task_filesystem, task_output
from tallyward.sources.tables import write_parquet
from tallyward.workspace import materialize

SHARD_TOKENS = 2**27

# Fields: bytes per id, offset index size in bytes, key index size in bytes, minimum key, magic.
_FOOTER_FORMAT = "<BIIq4s"
_MAGIC_BYTES = b"TEF1"
_TOKENS_PER_READ = 2**20

# (document keys, concatenated token ids, document offsets into the ids)
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write token ids to a new ``folder`` in ascending document key order and return the manifest.

    Each document ends with ``end_id``, which is the only token for a null or empty text. Null keys
    sort first. Rows with duplicate keys are all stored, ordered by text hash. A shard is closed
    soon after it reaches ``shard_tokens`` tokens, and documents never span shards. Task retries
    write the same files again.
    """
    spark = docs.sparkSession
    store = SharedPath(spark, folder)
    if store.exists() and store.names():
        raise FileExistsError(f"{store} is not empty")
    shard_folder = str(store / "shards")
    definition = read_tokenizer_definition(tokenizer_path)
    max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    bytes_per_id = 2 if max_id < 2**16 else 4
    use_small_batches(spark)
    get_tokenizer = cache_per_worker(spark, WordTokenizer, definition)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        encoded = (
            (
                pa.concat_arrays([batch["key"][row_slice]]),
                *get_tokenizer().encode(texts, end_id),
            )
            for batch in batches
            for row_slice, texts in iter_text_slices(batch["text"])
        )
        for shard_index, first_batch in enumerate(encoded):
            name = f"{partition_id:07}-{shard_index:05}.tokens"
            with task_output(shard_folder, name) as file:
                n_docs, n_tokens = _write_shard(
                    file, chain([first_batch], encoded), bytes_per_id, shard_tokens
                )
            shard = {
                "shard": name,
                "start": token_offset,
                "n_docs": n_docs,
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([{**shard, "part": partition_id}])
            token_offset += n_tokens

    sort_keys = ("key", xxhash64("text"))
    keyed_docs = docs.select(col(key).cast("long"), to_valid_utf8(text)).toDF(
        "key", "text"
    )
    shards = materialize(
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition,
            "shard string, start long, n_docs long, n_tokens long, part long",
        )
    )
    return write_parquet(_with_global_offsets(shards), str(store / "manifest"))


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    store = SharedPath(spark, folder)
    shard_folder = str(store / "shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = task_filesystem(shard_folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['shard']}") as file:
                yield from Shard(file).batches(entry["start"])

    manifest = spark.read.parquet(str(store / "manifest"))
    n_partitions = min(
        manifest.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return manifest.repartition(max(n_partitions, 1)).mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class Shard:
    """Reader for an open shard file, with random access to documents by index."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_start = file.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(struct.calcsize(_FOOTER_FORMAT), max(footer_start, 0))
        if footer_start < 0 or not footer.endswith(_MAGIC_BYTES):
            raise ValueError("not a complete token shard")
        self._width, offsets_size, keys_size, self._smallest_key, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        index = file.read_at(
            offsets_size + keys_size, footer_start - offsets_size - keys_size
        )
        self._borders = EliasFano(index[:offsets_size])
        self._keys = EliasFano(index[offsets_size:])

    def __len__(self) -> int:
        return len(self._borders) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``."""
        return self._ids(*self._borders.select(index, index + 2).tolist())

    def batches(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches bounded by token count."""
        all_offsets = self._borders.select(0, len(self) + 1).astype(np.int64)
        non_null_keys = (
            self._keys.select(0, len(self._keys)).view(np.int64) + self._smallest_key
        )
        keys = pa.concat_arrays(
            [
                pa.nulls(len(self) - len(non_null_keys), pa.int64()),
                pa.array(non_null_keys),
            ]
        )
        for row_slice in slice_by_size(np.diff(all_offsets), _TOKENS_PER_READ):
            offsets = all_offsets[row_slice.start : row_slice.stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": keys[row_slice],
                    "start": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack_token_ids(
                        self._ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )

    def _ids(self, start: int, stop: int) -> np.ndarray:
        buffer = self._file.read_at((stop - start) * self._width, start * self._width)
        return np.frombuffer(buffer, f"<u{self._width}")


def _write_shard(
    file: pa.NativeFile,
    encoded: Iterable[_EncodedBatch],
    bytes_per_id: int,
    shard_tokens: int,
) -> tuple[int, int]:
    """Write documents until the shard is full and return the document and token counts."""
    keys = []
    offset_chunks = [np.zeros(1, np.int64)]
    n_tokens = 0
    for batch_keys, ids, offsets in encoded:
        file.write(ids.astype(f"<u{bytes_per_id}").tobytes())
        keys.append(batch_keys)
        offset_chunks.append(n_tokens + offsets[1:])
        n_tokens += len(ids)
        if n_tokens >= shard_tokens:
            break
    non_null_keys = pa.concat_arrays(keys).drop_null().to_numpy()
    min_key = int(non_null_keys[0]) if len(non_null_keys) else 0
    index = encode(np.concatenate(offset_chunks)), encode(
        (non_null_keys - min_key).view(np.uint64)
    )
    file.write(
        b"".join(index)
        + struct.pack(
            _FOOTER_FORMAT, bytes_per_id, *map(len, index), min_key, _MAGIC_BYTES
        )
    )
    return sum(map(len, keys)), n_tokens


def _with_global_offsets(shards: DataFrame) -> DataFrame:
    """Convert partition-local offsets to global offsets using a prefix sum of partition totals."""
    totals = dict(shards.groupBy("part").sum("n_tokens").collect())
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    partition_offsets = split(
        lit(",".join(map(str, accumulate(ordered_totals, initial=0)))), ","
    )
    start = partition_offsets.cast("array<long>")[col("part").cast("int")] + col(
        "start"
    )
    return shards.withColumn("start", start).drop("part")
