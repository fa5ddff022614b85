"""Pack documents into training sequences using hierarchical best-fit bin packing.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit
decreasing. Nearly full bins are final. Underfull bins are promoted up a tree, where bins from
several partitions are repacked as indivisible items. These steps use only the lengths; token ids
are shuffled once, after every piece's placement is known.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyward.llm.batches import cache_per_worker, iter_text_slices, use_small_batches
from tallyward.llm.expressions import temp_column_name, to_valid_utf8
from tallyward.llm.tokenizing import (
    WordTokenizer,
    pack_token_ids,
    read_tokenizer_definition,
)
from tallyward.workspace import materialize

# ``residue`` is a bin's total length, set on its first item if the bin is promoted up the tree.
_PLACEMENT_SCHEMA = "node long, item long, bin long, offset long, residue long"


@dataclass(frozen=True)
class PackingConfig:
    """Settings for the sequence length and the shape of the packing tree.

    Each node packs about ``node_items`` items and has ``fan_in`` children. A bin is final once it
    is filled to the fraction ``nearly_full`` of ``capacity``.
    """

    capacity: int = 1024
    nearly_full: float = 0.99
    node_items: int = 65_536
    fan_in: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 2 <= self.fan_in <= self.node_items:
            raise ValueError(
                "capacity must be positive, and fan_in between 2 and node_items"
            )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = PackingConfig.capacity,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids``. Only a document's first piece may be shorter than ``capacity``. A null
    or empty text yields one piece containing the end id. Each row is split independently, even if
    its key is null or duplicated.
    """
    use_small_batches(docs.sparkSession)
    get_tokenizer = cache_per_worker(
        docs.sparkSession, WordTokenizer, read_tokenizer_definition(tokenizer_path)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    *get_tokenizer().encode(texts, end_id),
                    capacity,
                )

    texts = docs.select(col(key).cast("long"), to_valid_utf8(text)).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is 1 to ``config.capacity``.

    A sequence's pieces are contiguous from offset 0. Duplicate rows are separate pieces, and pieces
    of equal length are placed in input order. Rows with a null or out-of-range length are returned
    with a null ``sequence_id`` and ``offset``.
    """
    item_col = temp_column_name("item")
    # Materialize the generated ids so they stay stable across task retries.
    indexed_pieces = materialize(
        pieces.withColumn(item_col, monotonically_increasing_id())
    )
    items = indexed_pieces.filter(col("length").between(1, config.capacity)).select(
        col(item_col).alias("item"), col("length").cast("long")
    )
    n_leaves = max(1, math.ceil(items.count() / config.node_items))
    leaf_items = items.withColumn("node", pmod(xxhash64("item"), lit(n_leaves)))
    placements = _pack_tree(leaf_items, n_leaves, config).toDF(
        item_col, "sequence_id", "offset"
    )
    return (
        indexed_pieces.drop("sequence_id", "offset")
        .join(placements, item_col, "left")
        .drop(item_col)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin, identified by the index of the bin's first item, and its offset in it.
    """
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit r is set if some bin has exactly r free slots.
    free_space_mask = 0
    bins, offsets = [], []
    for index, length in enumerate(lengths):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, index
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _split_into_pieces(
    keys: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(doc_offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    remaining_pieces = (
        np.cumsum(piece_counts)[doc_indices] - 1 - np.arange(len(doc_indices))
    )
    piece_offsets = np.append(
        0, doc_offsets[doc_indices + 1] - remaining_pieces * capacity
    )
    return pa.record_batch(
        {
            "doc_id": keys.take(doc_indices),
            "piece": (piece_counts[doc_indices] - 1 - remaining_pieces).astype(
                np.int32
            ),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "ids": pack_token_ids(token_ids, piece_offsets),
        }
    )


def _pack_tree(items: DataFrame, n_nodes: int, config: PackingConfig) -> DataFrame:
    """Return each ``item``'s final ``bin`` and ``offset``, recursing up from ``n_nodes`` nodes."""
    placements = items.groupBy("node").applyInArrow(
        lambda table: _pack_node(table, config), _PLACEMENT_SCHEMA
    )
    if n_nodes == 1:
        return placements.select("item", "bin", "offset")
    placements = materialize(placements)
    underfull_bins = placements.filter(col("residue").isNotNull()).select(
        "item",
        col("residue").alias("length"),
        floor(col("node") / config.fan_in).alias("node"),
    )
    merged_bins = _pack_tree(underfull_bins, math.ceil(n_nodes / config.fan_in), config)
    return placements.join(
        merged_bins.toDF("bin", "outer_bin", "shift"), "bin", "left"
    ).select(
        "item",
        coalesce("outer_bin", "bin").alias("bin"),
        (col("offset") + coalesce("shift", lit(0))).alias("offset"),
    )


def _pack_node(items: pa.Table, config: PackingConfig) -> pa.Table:
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = items["length"].to_numpy()
    bins, offsets = pack_best_fit(lengths.tolist(), config.capacity)
    bin_loads = np.bincount(bins, lengths, len(items)).astype(np.int64)
    underfull_bins = np.flatnonzero(
        (bin_loads > 0) & (bin_loads < config.nearly_full * config.capacity)
    )
    # After best fit, all but one of a node's bins are over half full and cannot merge with each
    # other. Promote the emptiest bins, up to this node's quota in the parent; the rest are final.
    sorted_bins = underfull_bins[np.argsort(bin_loads[underfull_bins], kind="stable")]
    is_final = np.ones(len(items), bool)
    is_final[sorted_bins[: config.node_items // config.fan_in]] = False
    return pa.table(
        {
            "node": items["node"],
            "item": items["item"],
            "bin": items["item"].take(bins),
            "offset": offsets,
            "residue": pa.array(bin_loads, mask=is_final),
        }
    )
