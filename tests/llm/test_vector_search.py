"""Tests that cover tree invariants hold and search results match brute-force scoring."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyward.llm.cover_tree import BASE, NO_SCORE, CoverTree, DualTreeSearch
from tallyward.llm.queries import nearest_embeddings
from tallyward.llm.vector_search import quantize, top_inner_products
from tests.llm.support import collect_sorted, table
from tests.support import assert_matches_statement

RANDOM = np.random.default_rng(0)
CENTRES = RANDOM.integers(-999, 999, (40, 24))
SHAPES = {
    "even": RANDOM.integers(-99, 99, (900, 48)),
    "flat": RANDOM.integers(-999, 999, (2_000, 2)),
    "clustered": CENTRES.repeat(80, 0) + RANDOM.integers(0, 9, (3_200, 24)),
    "ties": RANDOM.integers(-1, 2, (700, 3)),
    "all equal": np.ones((100, 4), int),
    "mixed norms": RANDOM.integers(-9, 9, (600, 5))
    * 10 ** RANDOM.integers(0, 5, (600, 1)),
    "just within floats": 1_668 + RANDOM.integers(0, 4, (200, 3)),
    "beyond floats": 2**12 + RANDOM.integers(0, 4, (200, 3)),
    "beyond doubles": 2**30 + RANDOM.integers(0, 4, (200, 3)),
    "fewer than k": RANDOM.integers(-9, 9, (3, 2)),
}


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_k = sorted(pair for pair in scored if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def search(points, query_stride):
    ids = np.arange(len(points))
    query_tree = CoverTree.build(ids[::query_stride], points[::query_stride])
    return query_tree, DualTreeSearch(query_tree, CoverTree.build(ids, points), 5)


@pytest.mark.parametrize("shape", SHAPES)
def test_dual_tree_search_matches_brute_force(shape):
    query_tree, result = search(SHAPES[shape], 17)
    actual = [
        (query_tree.ids[row], rank + 1, result.ids[row, rank], result.scores[row, rank])
        for row, rank in zip(*np.nonzero(result.scores != NO_SCORE))
    ]
    vectors = list(enumerate(SHAPES[shape].tolist()))
    assert sorted(actual) == brute_force_top_k(vectors[::17], vectors, 5)


@pytest.mark.parametrize("shape", ["flat", "clustered"])
def test_prunes_most_pairs_on_low_dimensional_or_clustered_data(shape):
    _, result = search(SHAPES[shape], 1)
    assert result.n_scored < 0.25 * len(SHAPES[shape]) ** 2


@pytest.mark.parametrize("shape", SHAPES)
def test_incremental_search_matches_single_tree_search(shape):
    points = SHAPES[shape]
    ids = np.arange(len(SHAPES[shape]))
    query_tree, expected = search(points, 17)
    first_tree, *remaining_trees = (
        CoverTree.build(ids[shard::3], points[shard::3]) for shard in range(3)
    )
    incremental_search = DualTreeSearch(query_tree, first_tree, 5)
    for tree in remaining_trees:
        incremental_search.extend(tree)
    assert (incremental_search.scores == expected.scores).all()
    assert (incremental_search.ids == expected.ids)[expected.scores != NO_SCORE].all()


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(np.arange(2_000), SHAPES["flat"])
    assert sorted(tree.ids) == list(range(2_000))
    for node, centre_index in enumerate(tree.first_point):
        radius = np.linalg.norm(
            tree.points[tree.rows(node)] - tree.points[centre_index], axis=1
        ).max()
        assert radius == pytest.approx(tree.radius[node])
        if len(children := tree.children(np.array([node]))):
            centres = tree.points[tree.first_point[children]]
            min_separation = min(
                np.linalg.norm(a - b) for a, b in combinations(centres, 2)
            )
            assert tree.first_point[children[0]] == centre_index
            assert tree.n_points[children].sum() == tree.n_points[node]
            assert min_separation > max(
                tree.radius[children].max(), 0.999 * radius / BASE
            )


@pytest.mark.parametrize(("components", "tile_blocks"), [(120, 1), (20, 16)])
def test_multi_block_search_handles_ragged_invalid_and_duplicate_rows(
    spark, components, tile_blocks
):
    valid_rows = [
        *enumerate(SHAPES["ties"][:150].tolist()),
        (200, []),
        (201, [1]),
        (202, [1, 1, 1, 9]),
    ]
    invalid_rows = [(None, [9, 9, 9]), (300, None), (301, [9, None, 9])]
    duplicates = [valid_rows[0], (201, [2])]
    vectors_df = table(
        spark, "vec_id long, vector array<long>", valid_rows + invalid_rows + duplicates
    )
    vectors_df = vectors_df.withColumns({"score": lit("clash"), "block": lit("clash")})
    result_df = top_inner_products(
        vectors_df, vectors_df, 3, block_components=components, tile_blocks=tile_blocks
    )
    assert sorted(result_df.collect()) == brute_force_top_k(valid_rows, valid_rows, 3)


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = table(spark, "vec_id long, vector array<long>", [(1, [1])])
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []
    assert top_inner_products(vectors_df.limit(0), vectors_df, 5).collect() == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001],
        [1e30],
        [float("nan")],
        [1.0, float("-inf")],
        [None, 1.0],
        None,
    ]
    vectors_df = table(spark, "vec_id long, vector array<float>", enumerate(vectors))
    actual = collect_sorted(
        vectors_df.withColumn("vector", quantize(col("vector"), 256)), "vec_id"
    )
    assert [row["vector"] for row in actual] == [
        [128, -1],
        [2**63 - 1],
        None,
        None,
        None,
        None,
    ]


def test_nearest_embeddings(spark, usual_dir):
    assert_matches_statement(
        nearest_embeddings(spark, usual_dir), "nearest_embeddings", usual_dir
    )
