"""Connect similar sets within groups of any size, without enumerating all pairs.

Each task takes a block of sets and returns a spanning forest of its similar pairs, so it emits at
most one edge per set. Most groups fit in one block. Larger groups are split into blocks with a few
anchor sets replicated to each, and members that reach the same anchor are connected without a
direct comparison. This handles a large group of near duplicates in linear time. The remaining
(loose) members are then compared with all others, block by block, so no connection is missed. Only
that step can be quadratic, and only for large groups of sets that consist almost entirely of
shared items but are not connected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    mode,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyward.operators.joins import join_lookup
from tallyward.workspace import materialize

BLOCK_ITEMS = 2**19

_ANCHORS = 8
# Added to each set's item count when sizing blocks, to limit the number of tiny sets per block.
_PER_SET_OVERHEAD = 100
# Above this many blocks of loose members, it is worth pruning members that cannot match.
_FEW_BLOCKS = 4
_ROWS_PER_BATCH = 10_000
_FOREST_COLUMNS = ("group", "id", "root", "anchor")


def find_spanning_edges(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return edges (``id``, ``root``) with the same connectivity as each group's similar pairs.

    ``members`` has distinct rows of ``group``, ``id`` and set ``size``, and ``sets`` has the
    distinct ``items`` for each ``id``. Both are read multiple times. A pair is similar if its
    Jaccard similarity is at least ``threshold``.
    """
    groups = members.groupBy("group").agg(
        _block_count(col("size"), block_items).alias("blocks")
    )
    large_groups = materialize(groups.filter(col("blocks") > 1))
    if large_groups.isEmpty():
        assignments = members.withColumns({"block": lit(0), "is_anchor": lit(False)})
        return _forest_edges(_build_spanning_forests(assignments, sets, threshold))

    with_block_counts = _join_groups(members, large_groups, "left").fillna(1, "blocks")
    large_group_members = with_block_counts.filter(col("blocks") > 1)
    anchor_buckets = large_group_members.groupBy(
        "group", "blocks", _hash_block_id(lit(_ANCHORS))
    )
    anchors = anchor_buckets.agg(F.min("id").alias("id"))
    assignments = (
        with_block_counts.select(
            "group", "id", _hash_block_id(col("blocks")), lit(False)
        )
        .union(anchors.select("group", "id", _explode_range("blocks"), lit(True)))
        .toDF("group", "id", "block", "is_anchor")
    )
    forests = materialize(_build_spanning_forests(assignments, sets, threshold))
    flagged_members = _flag_loose_members(large_group_members, forests)
    if flagged_members.filter("is_loose").isEmpty():
        return _forest_edges(forests)
    comparison_blocks = _build_comparison_blocks(
        flagged_members, sets, threshold, block_items
    )
    return _forest_edges(forests).union(
        _forest_edges(_build_spanning_forests(comparison_blocks, sets, threshold))
    )


def cluster_similar_sets(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return the smallest index in each non-empty set's connected component of similar sets.

    Only sets outside the current largest component are compared with the others, since every
    missing edge has an endpoint among them. Sets with too few shared items are skipped.
    """
    sizes = np.array([len(items) for items in sets])
    _, codes, item_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    set_indices = np.repeat(np.arange(len(sets)), sizes)
    is_shared = item_counts[codes] > 1
    n_shared = np.bincount(set_indices[is_shared], minlength=len(sets))
    is_pending = n_shared * threshold.denominator >= sizes * threshold.numerator
    is_relevant = is_shared & is_pending[set_indices]
    codes = codes[is_relevant]
    set_indices = set_indices[is_relevant]
    roots = np.arange(len(sets))

    needs_comparison = is_pending
    while needs_comparison.any():
        current = needs_comparison.argmax()
        is_pending[current] = False
        in_current_set = np.zeros(len(item_counts), bool)
        in_current_set[
            codes[slice(*np.searchsorted(set_indices, [current, current + 1]))]
        ] = True
        overlap = np.bincount(set_indices[in_current_set[codes]], minlength=len(sets))
        union = sizes + sizes[current] - overlap
        is_similar = overlap * threshold.denominator >= union * threshold.numerator
        merge_mask = np.zeros(len(sets), bool)
        merge_mask[roots[is_similar]] = merge_mask[roots[current]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
        needs_comparison = is_pending & (roots != np.bincount(roots).argmax())
    return roots


def _hash_block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("group", "id"), n_blocks)


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _join_groups(df: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    return join_lookup(df, groups, ["group"], how, spread_by=["id"])


def _block_count(size: Column, block_items: int) -> Column:
    return least(ceil(F.sum(size + _PER_SET_OVERHEAD) / block_items), count(size))


def _forest_edges(forests: DataFrame) -> DataFrame:
    return forests.filter(col("id") != col("root")).select("id", "root")


def _build_spanning_forests(
    assignments: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the smallest id and smallest anchor reachable from each member of each ``block``."""

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            *columns, items = batch.columns
            arrays = items.to_numpy(zero_copy_only=False)
            yield from zip(*(column.to_pylist() for column in columns), arrays)

    def iter_forest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (group, _), block in groupby(iter_rows(batches), lambda row: row[:2]):
            _, _, ids, anchor_flags, items = zip(*block)
            roots = cluster_similar_sets(items, threshold).tolist()
            anchors: dict[int, int] = {}
            for member, root, is_anchor in zip(ids, roots, anchor_flags):
                if is_anchor:
                    anchors.setdefault(root, member)
            yield from (
                (group, member, ids[root], anchors.get(root))
                for member, root in zip(ids, roots)
            )

    def iter_forest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_forest_rows(batches), _ROWS_PER_BATCH):
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.record_batch(columns, names=_FOREST_COLUMNS)

    return (
        assignments.join(sets, "id")
        .select("group", "block", "id", "is_anchor", "items")
        .repartition("group", "block")
        .sortWithinPartitions("group", "block", "id")
        .mapInArrow(
            iter_forest_batches, ", ".join(f"`{name}` long" for name in _FOREST_COLUMNS)
        )
    )


def _flag_loose_members(members: DataFrame, forests: DataFrame) -> DataFrame:
    """Set ``is_loose`` for members that are not connected to their group's most common anchor."""
    anchored = forests.filter(isnotnull("anchor"))
    core_anchors = materialize(
        anchored.groupBy("group").agg(mode("anchor", True).alias("core"))
    )
    core_members = _join_groups(anchored, core_anchors, "inner").filter(
        col("anchor") == col("core")
    )
    joined = members.join(
        core_members.dropDuplicates(["group", "id"]), ["group", "id"], "left"
    )
    return materialize(
        joined.select("group", "id", "size", isnull("core").alias("is_loose"))
    )


def _build_comparison_blocks(
    flagged_members: DataFrame, sets: DataFrame, threshold: Fraction, block_items: int
) -> DataFrame:
    """Assign blocks so that each loose member shares one with every other member of its group."""

    def compute_grid_sizes(members: DataFrame) -> DataFrame:
        loose_size = when(col("is_loose"), col("size"))
        dimensions = members.groupBy("group").agg(
            _block_count(col("size"), block_items).alias("rows"),
            _block_count(loose_size, block_items).alias("columns"),
        )
        return materialize(dimensions.filter(col("columns") > 0))

    grid_sizes = compute_grid_sizes(flagged_members)
    wide_grids = grid_sizes.filter(col("columns") > _FEW_BLOCKS)
    if not wide_grids.isEmpty():
        unmatchable = _find_unmatchable_members(
            _join_groups(flagged_members, wide_grids, "inner"), sets, threshold
        )
        flagged_members = materialize(
            flagged_members.join(unmatchable, ["group", "id"], "anti")
        )
        grid_sizes = compute_grid_sizes(flagged_members)
    members = _join_groups(flagged_members, grid_sizes, "inner")
    by_row = members.withColumns(
        {"row": _hash_block_id(col("rows")), "column": _explode_range("columns")}
    )
    by_column = members.filter("is_loose").withColumns(
        {"row": _explode_range("rows"), "column": _hash_block_id(col("columns"))}
    )
    block_id = col("row") * col("columns") + col("column")
    return by_row.unionByName(by_column).withColumns(
        {"block": block_id, "is_anchor": lit(False)}
    )


def _find_unmatchable_members(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return members that share too few items with their group to reach ``threshold``."""
    items = members.join(sets, "id").select(
        "group", "id", "size", explode("items").alias("item")
    )
    item_counts = items.groupBy("group", "item").agg(
        count("*").alias("uses"), F.min("id").alias("id"), F.min("size").alias("size")
    )
    unshared_counts = (
        item_counts.filter(col("uses") == 1).groupBy("group", "id", "size").count()
    )
    n_shared = col("size") - col("count")
    below_threshold = (
        n_shared * threshold.denominator < col("size") * threshold.numerator
    )
    return unshared_counts.filter(below_threshold).select("group", "id")
