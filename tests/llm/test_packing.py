"""Tests that packing places each token once and uses about as few sequences as global best fit."""

import random
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartcast.llm.jobs import BYTE_TOKENIZER, sequence_packing
from cartcast.llm.packing import (
    PackingTree,
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack_pieces,
)
from cartcast.llm.vocabulary import get_tokenizer_path
from cartcast.operators.reshape import report
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    add_extra_columns,
)
from tests.support import assert_rows_equal, assert_tables_equal, to_pandas


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return report(spark, rows, "doc_id bigint, piece int, length int")


def brute_force_best_fit(lengths, capacity):
    """Return the sorted bin loads of best-fit decreasing, scanning every bin for each item."""
    bin_loads = np.zeros(len(lengths), int)
    for length in sorted(lengths, reverse=True):
        bin_loads[
            np.where(bin_loads + length <= capacity, bin_loads, -1).argmax()
        ] += length
    return sorted(bin_loads[bin_loads > 0])


def validate_and_count_sequences(layout, capacity):
    """Assert that each sequence is contiguous and within ``capacity``, then return the sequence count."""
    layout = layout.sort_values(["sequence_id", "offset", "length"])
    end_offsets = layout.groupby("sequence_id").length.cumsum()
    assert (
        layout.offset + layout.length == end_offsets
    ).all() and end_offsets.max() <= capacity
    return layout.sequence_id.nunique()


def test_single_node_matches_brute_force_best_fit():
    lengths = sorted(random.Random(0).choices(range(1, 101), k=500), reverse=True)
    bin_ids, _ = np.array(list(pack_best_fit(lengths, 100))).T
    bin_loads = np.bincount(bin_ids, lengths)
    assert sorted(bin_loads[bin_loads > 0]) == brute_force_best_fit(lengths, 100)


def test_deep_tree_approximates_global_best_fit_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(1)
    lengths = [min(256, 1 + int(rng.lognormvariate(4.2, 0.8))) for _ in range(8000)] + [
        77
    ] * 4000
    tree = PackingTree(node_items=600, fan_in=3)
    packed_df = pack_pieces(make_pieces_df(spark, lengths), 256, tree)
    layout = to_pandas(packed_df)
    assert sorted(layout.doc_id) == list(range(len(lengths)))
    assert validate_and_count_sequences(layout, 256) <= 1.002 * len(
        brute_force_best_fit(lengths, 256)
    )
    assert_tables_equal(
        pack_pieces(make_pieces_df(spark, lengths).repartition(5), 256, tree), packed_df
    )


@pytest.mark.parametrize("capacity, sequences", [(32, 2), (24, 3)])
def test_parent_nodes_merge_underfull_bins_without_splitting(
    spark, capacity, sequences
):
    # The 12 leaves emit bins of 4 tokens, and their 3 parents emit bins of 16.
    packed_df = pack_pieces(
        make_pieces_df(spark, [1] * 48), capacity, PackingTree(node_items=4, fan_in=4)
    )
    assert validate_and_count_sequences(to_pandas(packed_df), capacity) == sequences


def test_unmergeable_bins_are_preserved(spark):
    packed_df = pack_pieces(
        make_pieces_df(spark, [6] * 100), 10, PackingTree(node_items=20, fan_in=5)
    )
    assert validate_and_count_sequences(to_pandas(packed_df), 10) == 100


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("kind, form", [("array<int>", list), ("binary", as_bytes)])
def test_assembled_sequences_preserve_all_document_tokens(spark, kind, form):
    rows = [
        (1, list(range(10, 20))),
        (2, [7, 8, 9]),
        (3, None),
        (4, []),
        (None, [5]),
        (None, [5]),
    ]
    rows = [(doc_id, None if ids is None else form(ids)) for doc_id, ids in rows]
    encoded_df = add_extra_columns(
        report(spark, rows, f"doc_id bigint, token_ids {kind}"), "piece", "ids"
    )
    pieces_df = add_extra_columns(
        split_into_pieces(encoded_df, 4, 0), "offset", "name", "row", "bin"
    )
    packed_df = pack_pieces(pieces_df, 4)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id"]
    expected = [
        ([10, 11, 12, 0], [1, 3], [0, 3]),
        ([13, 14, 15, 16], [1], [0]),
        ([17, 18, 19, 0], [1], [0]),
        ([7, 8, 9, 0], [2], [0]),
        ([5, 0, 5, 0], [None, None], [0, 2]),
        ([0], [4], [0]),
    ]
    expected = [(form(ids), *metadata) for ids, *metadata in expected]
    assert_rows_equal(assemble_sequences(packed_df).drop("sequence_id"), expected)


def test_handles_empty_input_invalid_lengths_and_oversized_pieces(spark):
    assert_rows_equal(pack_pieces(make_pieces_df(spark, []), 4), [])
    packed_df = pack_pieces(make_pieces_df(spark, [None, 3, -1]), 4)
    assert_rows_equal(
        packed_df.select("doc_id", "sequence_id", "offset"),
        [(0, 1, 3), (1, 1, 0), (2, 1, 3)],
    )
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(make_pieces_df(spark, [5]), 4)


def test_job_pieces_match_reference_token_ids(spark, sample, tmp_path):
    rows = read_sample_table(sample, "documents")[["doc_id", "text"]].values.tolist()
    rows += enumerate(
        [
            *EDGE_CASE_TEXTS,
            " a" * 1023,
            " a" * 1024,
            generate_text(random.Random(2), 50_000),
        ],
        -20,
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -1024))):
            piece_ids = ids[max(stop - 1024, 0) : stop]
            checksum = zlib.crc32(as_bytes(piece_ids))
            expected.append(
                (doc_id, piece_index, stop - len(piece_ids), len(piece_ids), checksum)
            )
    packed_df = sequence_packing(spark, str(tmp_path))
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    layout = to_pandas(packed_df)
    assert validate_and_count_sequences(layout, 1024) == len(
        brute_force_best_fit(layout.length, 1024)
    )
