"""Tests that sequence packing preserves all tokens, leaves no gaps and wastes little capacity."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm.packing import (
    PackingConfig,
    pack_best_fit,
    tokenize_and_split,
    assemble_sequences,
    pack_pieces,
)
from tallyward.llm.queries import BYTE_TOKENIZER, packed_documents
from tallyward.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    checksum,
    count_gapless_sequences,
    documents,
    unpack_token_ids,
    reference_token_ids,
    generate_text,
    table,
)
from tests.support import read_table_rows


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_enough_capacity(lengths):
    bin_loads = {}
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, 20)):
        best_fit_load = max(
            (load for load in bin_loads.values() if load + length <= 20), default=0
        )
        assert offset == bin_loads.get(bin_id, 0) == best_fit_load
        bin_loads[bin_id] = offset + length


def test_document_tokens_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 20_000),
        " a" * 15,
        " a" * 16,
        " a" * 31,
    ]
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    pieces_df = tokenize_and_split(
        documents(spark, texts), tokenizer_path, end_id=2, capacity=16
    )
    packed_df = pack_pieces(pieces_df, PackingConfig(capacity=16))
    pieces = collect_sorted(packed_df, "piece")
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert count_gapless_sequences(pieces, 16) == len(sequences)

    restored = [[] for _ in texts]
    for piece in pieces:
        token_ids = restored[piece["doc_id"]]
        assert piece["start"] == len(token_ids) and (
            piece["piece"] == 0 or piece["length"] == 16
        )
        token_ids += sequences[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ]
    assert restored == [
        [*reference_token_ids(BYTE_TOKENIZER, text), 2] for text in texts
    ]


def test_tree_merge_combines_underfull_bins_across_partitions(spark):
    pieces_df = table(spark, "length long", [(1,)] * 60)
    packed_df = pack_pieces(
        pieces_df, PackingConfig(capacity=64, node_items=8, fan_in=3)
    )
    assert count_gapless_sequences(collect_sorted(packed_df, "offset"), 64) == 1


def test_multi_partition_packing_is_near_optimal(spark):
    lengths = random.Random(1).choices(range(1, 700), k=6_000)
    packed_df = pack_pieces(
        table(spark, "length long", zip(lengths)), PackingConfig(node_items=750)
    )
    pieces = collect_sorted(packed_df, "length")
    assert [piece["length"] for piece in pieces] == sorted(lengths)
    assert count_gapless_sequences(pieces, 1024) <= 1.01 * sum(lengths) / 1024


def test_handles_invalid_lengths_and_conflicting_columns(spark):
    rows = [
        (None, "a", 9, 9),
        (0, "b", 9, 9),
        (3, "c", 9, 9),
        (3, "c", 9, 9),
        (5, "d", 9, 9),
    ]
    pieces_df = table(spark, "length long, item string, offset int, bin int", rows)
    pieces = collect_sorted(pack_pieces(pieces_df, PackingConfig(capacity=4)), "item")
    assert [row["offset"] for row in pieces] == [None, None, 0, 0, None]
    assert (
        pieces[2]["sequence_id"] != pieces[3]["sequence_id"] and pieces[0]["bin"] == 9
    )


@pytest.mark.parametrize("rows", [[], [(None, "a"), (1, "a"), (1, "a")]])
def test_handles_empty_input_and_null_or_duplicate_keys(spark, rows):
    docs_df = table(spark, "doc_id long, text string", rows)
    pieces = collect_sorted(
        pack_pieces(
            tokenize_and_split(
                docs_df, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=2
            )
        )
    )
    assert [row["doc_id"] for row in pieces] == [doc_id for doc_id, _ in rows]
    assert count_gapless_sequences(pieces, 1024) == bool(rows)


def test_packed_documents(spark, usual_dir):
    token_ids_by_doc = {
        row["doc_id"]: [*reference_token_ids(BYTE_TOKENIZER, row["text"]), 2]
        for row in read_table_rows(usual_dir, "documents")
    }
    pieces = collect_sorted(packed_documents(spark, usual_dir))
    for piece in pieces:
        expected_ids = token_ids_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == checksum(expected_ids)
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert count_gapless_sequences(pieces, 1024) <= 1.01 * total_tokens / 1024
