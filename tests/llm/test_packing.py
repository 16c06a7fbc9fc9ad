import struct
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.packing import (
    PackingPattern,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
    reduce_by_dominance,
)
from clickloom.llm.tokens import BroadcastTokenizer
from tests.helpers import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    generate_text,
)

TOKENIZER_NAME = "word_bpe_49k.json"


def brute_force_min_bins(lengths, capacity, residuals=()):
    """Return the minimum number of bins by trying every bin for every piece."""
    if not lengths:
        return len(residuals)
    longest, *remaining = sorted(lengths, reverse=True)
    bin_indices = [
        residuals.index(residual) for residual in set(residuals) if residual >= longest
    ]
    candidates = [
        (*residuals[:index], residuals[index] - longest, *residuals[index + 1 :])
        for index in bin_indices
    ]
    return min(
        brute_force_min_bins(remaining, capacity, candidate)
        for candidate in [*candidates, (*residuals, capacity - longest)]
    )


def expand_patterns_to_bins(patterns):
    return [
        lengths for lengths, num_sequences in patterns for _ in range(num_sequences)
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(3, 30), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_patterns, remaining_counts = reduce_by_dominance(Counter(lengths), 30)
    bins = expand_patterns_to_bins(fixed_patterns)
    assert all(sum(bin_lengths) <= 30 for bin_lengths in bins) and sum(
        map(Counter, bins), remaining_counts
    ) == Counter(lengths)
    assert len(bins) + brute_force_min_bins(
        list(remaining_counts.elements()), 30
    ) == brute_force_min_bins(lengths, 30)


@pytest.mark.parametrize(
    ("lengths", "first"),
    [
        ([99, 5, 5], (99,)),
        ([70, 30, 1, 1, 1], (70, 30)),
        ([70, 25, 20], (70, 25)),
        ([70, 28, 12, 13], (70, 28)),
        ([50, 25, 20, 19], (50, 25, 20)),
    ],
)
def test_dominance_reduction_finds_each_kind_of_dominant_set(lengths, first):
    assert reduce_by_dominance(Counter(lengths), 100)[0][0] == PackingPattern(first, 1)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    bins = expand_patterns_to_bins(best_fit_decreasing(Counter(lengths), 20))
    assert sorted(map(sum, bins)) == sorted(loads) and sum(
        map(Counter, bins), Counter()
    ) == Counter(lengths)


def test_plan_for_a_trillion_pieces_is_compact_and_near_optimal():
    counts = {length: 10**12 // (length + 50) for length in range(1, 2049)}
    fixed_patterns, remaining_counts = reduce_by_dominance(counts, 2048)
    patterns = fixed_patterns + best_fit_decreasing(remaining_counts, 2048)
    lower_bound = sum(length * count for length, count in counts.items()) / 2048
    assert (
        len(patterns) < 4 * 2048
        and sum(pattern.sequences for pattern in patterns) < 1.001 * lower_bound
    )


def test_packed_sequences_round_trip_every_document(large):
    rows = (
        [(n, generate_text(n, n)) for n in range(60)]
        + [(100 + n, "a " * n) for n in (62, 63, 64, 127, 128)]
        + EDGE_CASE_ROWS
    )
    pieces_df = pack_documents(
        create_documents_df(large, rows),
        BroadcastTokenizer.load(large, TOKENIZER_NAME),
        capacity=64,
        with_ids=True,
    )
    expected = []
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(TOKENIZER_NAME, text), 0]
        for piece_index, start in enumerate(range(0, len(token_ids), 64)):
            piece_tokens = token_ids[start : start + 64]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens)),
                    piece_tokens,
                )
            )
    assert_rows_equal(pieces_df.drop("sequence_id", "offset"), expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == row.ids
        for row in pieces_df.collect()
    )
    assert len(sequences) <= sum(row[3] for row in expected) / 64 + 3


def test_empty_corpus_has_no_pieces(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, []), BroadcastTokenizer.load(spark, TOKENIZER_NAME)
    )
    assert pieces_df.isEmpty() and [dtype for _, dtype in pieces_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
