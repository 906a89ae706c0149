import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hiretally.llm import plans
from hiretally.llm.bin_search import best_fit_decreasing, improve_packing
from hiretally.llm.packing import tokenize_into_pieces, assemble_sequences, pack_pieces
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, reference_token_ids


def check_sequence_fills(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the token count of each."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    fills = []
    for pieces in map(sorted, sequences.values()):
        fills.append(0)
        for offset, length in pieces:
            assert offset == fills[-1]
            fills[-1] += length
    assert max(fills) <= capacity
    return fills


@pytest.mark.parametrize(
    "bins, expected",
    [
        pytest.param([[6], [4]], [[4, 6]], id="move"),
        pytest.param([[5, 4], [5, 3]], [[3, 4], [5, 5]], id="one for one"),
        pytest.param([[5, 2, 2], [5, 3]], [[2, 2, 3], [5, 5]], id="two for one"),
    ],
)
def test_moves_and_swaps_fill_the_fuller_bin(bins, expected):
    sizes = [size for pieces in bins for size in pieces]
    piece_indices = iter(range(9))
    improved_bins = improve_packing(
        [[next(piece_indices) for _ in pieces] for pieces in bins], sizes, 10
    )
    assert sorted(
        sum(sizes[piece] for piece in pieces) for pieces in improved_bins
    ) == sorted(map(sum, expected))


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = [51, 27, 26, 23, 23] * 12
    initial_bins = best_fit_decreasing(sizes, 100)
    assert len(improve_packing(initial_bins, sizes, 100)) < len(initial_bins)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_local_search_preserves_pieces_and_never_decreases_squared_fill(sizes):
    initial_bins = best_fit_decreasing(sizes, 30)
    improved_bins = improve_packing(initial_bins, sizes, 30)
    fills_before, fills_after = (
        [sum(sizes[piece] for piece in pieces) for pieces in bins]
        for bins in (initial_bins, improved_bins)
    )
    assert sorted(piece for pieces in improved_bins for piece in pieces) == list(
        range(len(sizes))
    )
    assert all(0 < fill <= 30 for fill in fills_after)
    assert sum(fill**2 for fill in fills_after) >= sum(fill**2 for fill in fills_before)


def optimal_bin_count(sizes, capacity):
    """Return the minimum bin count using dynamic programming over subsets, trying each piece as the last one packed."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        candidates = (
            (*best[subset ^ 1 << piece], size)
            for piece, size in enumerate(sizes)
            if subset >> piece & 1
        )
        best.append(
            min(
                (n_bins, fill + size) if fill + size <= capacity else (n_bins + 1, size)
                for n_bins, fill, size in candidates
            )
        )
    return best[-1][0]


def test_local_search_is_near_optimal():
    rng = random.Random(0)
    cases = [[rng.randint(15, 60) for _ in range(10)] for _ in range(200)]
    extra_bins = [
        len(improve_packing(best_fit_decreasing(sizes, 100), sizes, 100))
        - optimal_bin_count(sizes, 100)
        for sizes in cases
    ]
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 4


def test_underfilled_sequences_are_repacked_across_groups(spark):
    rng = random.Random(3)
    lengths = [min(500, 1 + int(rng.lognormvariate(4.3, 0.9))) for _ in range(3000)]
    pieces_df = spark.createDataFrame(
        [(length,) for length in lengths], "length bigint"
    )
    fills = check_sequence_fills(
        pack_pieces(pieces_df, capacity=500, group_pieces=100).collect(), 500
    )
    assert sum(fills) == sum(lengths)
    assert len(fills) <= math.ceil(sum(lengths) / 500) + 1


def test_packing_terminates_when_no_pieces_fit_together(spark):
    pieces_df = spark.range(200).select(F.lit(6).alias("length"))
    assert (
        check_sequence_fills(
            pack_pieces(pieces_df, capacity=10, group_pieces=20).collect(), 10
        )
        == [6] * 200
    )


def test_edge_case_documents_round_trip_through_sequences(odd_docs, word_tokenizer):
    packed_df = pack_pieces(
        tokenize_into_pieces(odd_docs, word_tokenizer, capacity=256, end_id=1),
        capacity=256,
    )
    expected = [
        (doc_id, start // 256, start, tuple([*ids, 1][start : start + 256]))
        for (doc_id, _), ids in zip(
            EDGE_CASE_ROWS,
            reference_token_ids(word_tokenizer, [text for _, text in EDGE_CASE_ROWS]),
        )
        for start in range(0, len(ids) + 1, 256)
    ]
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    check_sequence_fills(rows, 256)
    assert_rows_equal(
        [
            (
                r.doc_id,
                r.piece,
                r.start,
                tuple(sequences[r.sequence_id][r.offset :][: r.length]),
            )
            for r in rows
        ],
        expected,
    )


def test_preserves_extra_columns_and_leaves_invalid_lengths_unassigned(spark):
    pieces_df = spark.createDataFrame(
        [(4, "a", 9), (None, "b", 9), (0, "c", 9), (11, "d", 9)],
        "length int, key string, offset int",
    )
    result_df = pack_pieces(pieces_df, capacity=10).selectExpr(
        "key", "offset", "sequence_id IS NULL"
    )
    assert_rows_equal(
        result_df,
        [("a", 0, False), ("b", None, True), ("c", None, True), ("d", None, True)],
    )


def test_empty_input_returns_no_rows(no_docs, word_tokenizer):
    assert (
        pack_pieces(
            tokenize_into_pieces(no_docs, word_tokenizer, capacity=8, end_id=1),
            capacity=8,
        ).count()
        == 0
    )


def test_plan_reaches_lower_bound_with_correct_checksums_on_sample(
    spark, sample_dir, word_tokenizer
):
    docs = plans.read_table(spark, sample_dir, "documents").collect()
    pieces_df = plans.packed_pieces(spark, sample_dir)
    expected = [
        (
            doc.doc_id,
            start,
            zlib.crc32(np.array([*ids, 1][start : start + 4096], "<u4")),
        )
        for doc, ids in zip(
            docs, reference_token_ids(word_tokenizer, [doc.text for doc in docs])
        )
        for start in range(0, len(ids) + 1, 4096)
    ]
    assert_rows_equal(pieces_df.select("doc_id", "start", "ids_crc32"), expected)
    fills = check_sequence_fills(pieces_df.collect(), 4096)
    assert len(fills) == math.ceil(sum(fills) / 4096)
