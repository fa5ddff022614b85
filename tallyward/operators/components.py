"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length. After every step, each task also collapses the
edges in its own partition, so the algorithm often converges in the first iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tallyward.operators.joins import join_group_aggregates
from tallyward.workspace import materialize

# Number of Arrow batches a task collapses at a time: one million edges with Spark's defaults.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected node with its component's root (smallest node) and size.

    ``edges`` has two columns of one orderable type. The result has ``node``, ``root`` and ``size``.
    """
    endpoints = edges.columns
    graph = _materialize_canonical_edges(
        edges.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
        )
    )
    while not _is_star_forest(graph):
        graph = _materialize_canonical_edges(
            _small_star(_materialize_canonical_edges(_large_star(graph)))
        )
    sizes = graph.groupBy("root").agg((count("*") + 1).alias("size"))
    members = join_group_aggregates(
        graph, sizes, ["root"], size="size", spread_by=["node"]
    )
    return members.unionByName(sizes.withColumn("node", col("root")))


def _materialize_canonical_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate, locally collapse and materialize edges, each pointing to a smaller node."""
    distinct_edges = edges.filter(col("node") != col("root")).distinct()
    return materialize(
        distinct_edges.mapInArrow(collapse_in_task, distinct_edges.schema)
    )


def count_neighbours(edges: DataFrame) -> DataFrame:
    """Count the smaller (``leaders``) and larger (``followers``) neighbours of each ``id``."""
    endpoints = array(
        struct(col("node").alias("id"), col("root").alias("smaller")),
        struct(col("root").alias("id"), lit(None).alias("smaller")),
    )
    return (
        edges.select(inline(endpoints))
        .groupBy("id")
        .agg(
            F.min("smaller").alias("lowest"),
            count_if(isnull("smaller")).alias("followers"),
            count("smaller").alias("leaders"),
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single edge to its root."""
    out_degree = col("leaders")
    not_converged = (out_degree > 1) | ((out_degree == 1) & (col("followers") > 0))
    return count_neighbours(edges).filter(not_converged).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    stats = count_neighbours(edges).select(
        col("id").alias("root"), "lowest", "followers"
    )
    joined = join_group_aggregates(
        edges, stats, ["root"], size="followers", spread_by=["node"]
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    stats = edges.groupBy("node").agg(
        F.min("root").alias("lowest"), count("*").alias("leaders")
    )
    joined = join_group_aggregates(
        edges, stats, ["node"], size="leaders", spread_by=["root"]
    )
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(child.alias("node"), col("lowest").alias("root"))


def collapse_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse edges into star graphs in bounded chunks, preserving connectivity."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        nodes, roots = pa.Table.from_batches(chunk).columns
        ids = pc.unique(pa.chunked_array(nodes.chunks + roots.chunks)).sort()
        root_indices = _find_component_roots(
            pc.index_in(nodes, ids).to_numpy(),
            pc.index_in(roots, ids).to_numpy(),
            len(ids),
        )
        leaves = np.flatnonzero(root_indices != np.arange(len(ids)))
        yield pa.record_batch(
            {"node": ids.take(leaves), "root": ids.take(root_indices[leaves])}
        )


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each node index to the smallest index in its component, using union-find."""
    parents = np.arange(num_nodes)
    while not np.array_equal(src_roots := parents[src], dst_roots := parents[dst]):
        np.minimum.at(
            parents, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents
