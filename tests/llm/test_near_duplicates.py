"""Tests that near-duplicate groups match a brute-force pairwise comparison of full shingle sets."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm.components import find_component_roots, large_star, small_star
from tallyward.llm.minhash import MinHash
from tallyward.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallyward.llm.queries import near_duplicate_groups
from tallyward.llm.set_links import cluster_similar_sets, find_spanning_edges
from tallyward.operators.components import count_neighbours
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    table,
)
from tests.support import assert_matches_statement, assert_same_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def components(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        if min_root != max_root:
            roots = [min_root if root == max_root else root for root in roots]
    return roots


def brute_force_clusters(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]
    return components(len(sets), edges)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_minhash_counts_shingles_and_estimates_jaccard_similarity():
    base_text = generate_text("base", 2_000)
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        base_text,
        apply_random_edits(base_text, 0, 60),
    ]
    shingle_counts, _, signatures = MinHash(bands=200).sketch(pa.array(texts))
    assert shingle_counts == [len(shingles(text)) for text in texts]
    left, right = map(shingles, texts[-2:])
    estimated_jaccard = np.mean(signatures[-1] == signatures[-2])
    assert estimated_jaccard == pytest.approx(
        len(left & right) / len(left | right), abs=0.05
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=14))
def test_clustering_with_pruned_comparisons_matches_brute_force(sets):
    actual = cluster_similar_sets(
        [np.array(list(items)) for items in sets], Fraction(3, 5)
    )
    assert actual.tolist() == brute_force_clusters(sets, Fraction(3, 5))


def test_multi_block_group_clusters_match_brute_force(spark):
    common = set(range(10))
    clique = [common | {100 + n} for n in range(60)]
    chain = [set(range(200 + n, 210 + n)) for n in range(30)]
    isolated = [common | set(range(1_000 * n, 1_000 * n + 9)) for n in range(1, 40)]
    sets = [*isolated, *chain, *clique]
    sets_df = table(spark, "id long, items array<long>", enumerate(map(list, sets)))
    members_df = sets_df.selectExpr("7L AS group", "id", "size(items) AS size")
    edges = find_spanning_edges(
        members_df, sets_df, Fraction(4, 5), block_items=1_200
    ).collect()
    assert components(len(sets), edges) == brute_force_clusters(sets, Fraction(4, 5))


def test_large_star_and_small_star_return_expected_edges(spark):
    edges_df = table(spark, "node long, root long", [(5, 1), (5, 3), (8, 5), (9, 8)])
    assert_same_rows(
        large_star(edges_df, count_neighbours(edges_df)),
        [(5, 1), (5, 3), (8, 1), (9, 5)],
    )
    assert_same_rows(small_star(edges_df), [(5, 1), (3, 1), (8, 5), (9, 8)])


def test_connected_components_of_shuffled_chain_and_hub_with_largest_id(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*pairwise(chain), *((n, 99) for n in range(50, 99)), (45, 45), (46, None)]
    roots_df = find_component_roots(
        table(spark, "one long, other long", edges * 2), window_links=2
    )
    assert_same_rows(
        roots_df, [(n, 0) for n in range(1, 40)] + [(n, 50) for n in range(51, 100)]
    )


def test_groups_match_brute_force_for_edge_case_borderline_and_long_texts(spark):
    base_text = generate_text("base", 150)
    passage = generate_text("passage", 80)
    long_text = generate_text("long", 200_000)
    unique_words = [f"w{n}" for n in range(24)]
    texts = [
        *EDGE_CASE_TEXTS,
        "SAME\ttext  twice.",
        "École",
        "école",
        *(" ".join(unique_words[:count]) for count in (24, 21, 18)),
        *[base_text] * 30,
        *(apply_random_edits(base_text, n, n % 5) for n in range(60)),
        *(f"{passage} {generate_text(n, 5 + n)}" for n in range(30)),
        long_text,
        apply_random_edits(long_text, 0, 500),
        long_text[: len(long_text) // 2],
    ]
    shingle_sets = list(map(shingles, texts))
    threshold = Fraction(85, 100)
    actual = collect_sorted(
        find_near_duplicates(documents(spark, texts), MinHash(threshold))
    )
    assert [row["n_shingles"] for row in actual] == list(map(len, shingle_sets))
    assert [row["component_id"] for row in actual] == brute_force_clusters(
        shingle_sets, threshold
    )
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in actual)
    at_threshold_index = texts.index(" ".join(unique_words[:21]))
    assert [row["kept"] for row in actual[at_threshold_index:][:2]] == [False, True]


def test_deduplication_keeps_one_row_per_group_and_null_key_rows(spark):
    text = generate_text("text", 200)
    expected = [
        (1, text, "a", 1),
        (3, None, None, 1),
        (4, None, "d", 1),
        (None, text, "e", 1),
    ]
    duplicates = [(1, text, "a", 1), (2, apply_random_edits(text, 0, 1), "b", 1)]
    duplicates += [(n, text, "c", 1) for n in range(5, 1_500)]
    docs_df = table(
        spark, "doc_id long, text string, kept string, id int", expected + duplicates
    )
    assert_same_rows(drop_near_duplicates(docs_df), expected)


def test_near_duplicate_groups(spark, usual_dir):
    result_df = near_duplicate_groups(spark, usual_dir)
    assert_matches_statement(result_df, "near_duplicate_groups", usual_dir)
