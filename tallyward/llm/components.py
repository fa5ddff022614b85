"""Connected components of a document graph, using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Edges always point
from a ``node`` to a ``root`` with a smaller id. Each iteration is materialized to shared storage,
so losing an executor requires recomputing at most part of one iteration.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallyward.operators.components import collapse_in_task, count_neighbours
from tallyward.operators.joins import join_group_aggregates
from tallyward.workspace import materialize

# Target average number of a node's edges to smaller neighbours per window partition.
WINDOW_EDGES = 100_000


def find_component_roots(
    edges_df: DataFrame, window_links: int = WINDOW_EDGES
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    ``edges_df`` has two id columns. Duplicates, self-loops and edges with a null id are ignored.
    """
    id_cols = edges_df.columns
    edges_df = edges_df.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges_df = edges_df.filter(col("node") != col("root"))
    out_degree = col("leaders")
    is_in_star = (out_degree == 0) | ((out_degree == 1) & (col("followers") == 0))
    while True:
        # Drop redundant edges within each task before the shuffle, like a map-side combiner.
        combined_df = materialize(edges_df).mapInArrow(
            collapse_in_task, edges_df.schema
        )
        edges_df = materialize(combined_df.distinct())
        node_stats_df = materialize(count_neighbours(edges_df))
        n_unconverged, max_out_degree = node_stats_df.agg(
            count_if(~is_in_star), F.max(out_degree)
        ).first()
        if not n_unconverged:
            return edges_df
        edges_df = small_star(
            large_star(edges_df, node_stats_df),
            math.ceil(max_out_degree / window_links),
        )


def large_star(edges_df: DataFrame, node_stats_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    ``node_stats_df`` is the output of ``count_neighbours``. Edges of the highest-degree nodes stay
    distributed across partitions to avoid skew.
    """
    root_stats_df = node_stats_df.select(col("id").alias("root"), "lowest", "followers")
    joined_df = join_group_aggregates(
        edges_df, root_stats_df, ["root"], size="followers", spread_by=["node"]
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def small_star(edges_df: DataFrame, n_buckets: int = 1) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them.

    If ``n_buckets`` is above 1, the neighbours are hashed into buckets and processed independently.
    The node keeps one edge per bucket, and the next iteration merges them.
    """
    bucket = pmod(xxhash64("root"), lit(n_buckets))
    with_min_df = edges_df.withColumn(
        "lowest", F.min("root").over(Window.partitionBy("node", bucket))
    )
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return with_min_df.select(source_node.alias("node"), col("lowest").alias("root"))
