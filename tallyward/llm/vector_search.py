"""Exact top-k maximum inner product search, using dual-tree search between blocks.

Queries and data are each hash-partitioned into blocks of bounded size, and every block is indexed
once as a cover tree. A task processes a tile of several query trees and data trees. Each query tree
searches the tile's data trees in turn, using its best scores so far for pruning, and the per-tile
candidates are then merged. Nothing is broadcast, and duplicate vectors cause no skew because blocks
are partitioned by id. Pruning depends on the data: it is effective for clustered vectors and
negligible for vectors spread uniformly over many dimensions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tallyward.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from tallyward.operators.groups import top_per_group
from tallyward.workspace import materialize

# Average number of vector components per block, e.g. 16,384 vectors of 64 dimensions.
BLOCK_COMPONENTS = 2**20
# Maximum blocks per tile side. Reduces the shuffle volume of trees and candidates by this factor.
TILE_BLOCKS = 16


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "vector",
    block_components: int = BLOCK_COMPONENTS,
    tile_blocks: int = TILE_BLOCKS,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors must hold integers. Ties go to the smaller key. A query never matches its own key, and
    returns fewer than ``k`` rows if ``data`` has too few candidates. Rows with a null key, vector
    or component are dropped. Duplicate keys keep the lexicographically smallest vector. Shorter
    vectors are zero-padded, and scores are clamped to the 64-bit range.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    query_trees, n_query_blocks = _build_index(queries, key, vector, block_components)
    data_trees, n_data_blocks = _build_index(data, key, vector, block_components)
    # Cap the tile size to keep at least one tile per shuffle partition where possible.
    n_partitions = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_size = max(
        1, min(tile_blocks, math.isqrt(n_query_blocks * n_data_blocks // n_partitions))
    )
    n_tile_rows = math.ceil(n_query_blocks / tile_size)
    n_tile_cols = math.ceil(n_data_blocks / tile_size)

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_tile(left["tree"], right["tree"], k)

    def group_by_tile(trees: DataFrame, row: Column, column: Column) -> GroupedData:
        tiled_trees = trees.select(row.alias("row"), column.alias("column"), "tree")
        # An explicit partition count stops AQE from coalescing these small but compute-heavy tiles.
        return tiled_trees.repartition(n_partitions, "row", "column").groupBy(
            "row", "column"
        )

    candidates = (
        group_by_tile(
            query_trees, col("block") % n_tile_rows, explode_range(n_tile_cols)
        )
        .cogroup(
            group_by_tile(
                data_trees, explode_range(n_tile_rows), col("block") % n_tile_cols
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    top_k = top_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _build_index(
    df: DataFrame, key: str, vector: str, block_components: int
) -> tuple[DataFrame, int]:
    """Materialize one cover tree per block and return the trees and the block count."""
    typed_df = df.select(col(key).cast("long"), col(vector).cast("array<long>"))
    valid_df = typed_df.toDF("id", "vector").filter(
        isnotnull("id") & forall("vector", isnotnull)
    )
    n_components = valid_df.agg(F.sum(greatest(size("vector"), lit(1)))).first()[0] or 1
    n_blocks = math.ceil(n_components / block_components)
    partitioned_df = valid_df.withColumn(
        "block", pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    )
    trees = partitioned_df.groupBy("block").applyInArrow(
        _build_tree, "block int, tree binary"
    )
    return materialize(trees), n_blocks


def _build_tree(block: pa.Table) -> pa.Table:
    lengths = pc.list_value_length(block["vector"]).to_numpy()
    rows = np.zeros((len(block), 1 + lengths.max()), np.int64)
    rows[:, 0] = block["id"]
    rows[:, 1:][np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        block["vector"]
    )
    rows = rows[np.lexsort(rows.T[::-1])]
    ids, first_indices = np.unique(rows[:, 0], return_index=True)
    tree = CoverTree.build(ids, rows[first_indices, 1:])
    return pa.table({"block": block["block"][:1], "tree": [tree.to_bytes()]})


def _search_tile(
    query_blobs: pa.ChunkedArray, data_blobs: pa.ChunkedArray, k: int
) -> pa.Table:
    """Find each query's top ``k`` matches in a tile. A side is empty if its blocks have no rows."""
    data_trees = [CoverTree.from_bytes(blob.as_py()) for blob in data_blobs]
    results = [np.zeros((3, 0), np.int64)]
    for blob in query_blobs if data_trees else ():
        query_tree = CoverTree.from_bytes(blob.as_py())
        search = DualTreeSearch(
            query_tree, data_trees[0], min(k, sum(len(tree.ids) for tree in data_trees))
        )
        for data_tree in data_trees[1:]:
            search.extend(data_tree)
        matches = np.nonzero(search.scores != NO_SCORE)
        results.append(
            np.stack(
                [
                    query_tree.ids[matches[0]],
                    search.ids[matches],
                    search.scores[matches],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])
