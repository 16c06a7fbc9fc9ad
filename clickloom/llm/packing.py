"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence capacity.

Pieces of equal length are interchangeable, so the bin packing problem for any corpus reduces to a histogram of piece
lengths. The dominance reduction of Martello and Toth (1990) first fixes sequences that are guaranteed to be part of an
optimal packing, and best-fit decreasing packs the rest. Both operate on counts, so their running time is independent
of corpus size. Spark then ranks the pieces by length and joins them to their slots.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from clickloom.llm.corpus import text_or_empty
from clickloom.llm.texts import chunk_texts
from clickloom.llm.tokens import BroadcastTokenizer
from clickloom.plans.lookup import broadcast_if_small
from clickloom.plans.ordering import add_row_numbers
from clickloom.plans.storage import ScratchTable
from clickloom.sources.tables import create_local_df

_PIECE_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
)
_SLOT_SCHEMA = "length BIGINT, first_rank BIGINT, end_rank BIGINT, first_sequence BIGINT, copies BIGINT, first_offset BIGINT"
_PLACEMENT_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` and the number of ``sequences`` that use it."""

    lengths: tuple[int, ...]
    sequences: int


def pack_documents(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    capacity: int = 2048,
    eos_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack the result into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the ``piece`` index, its ``start`` in the document, its ``length``, the
    CRC-32 of its token ids as little-endian 32-bit integers, its ``sequence_id``, its ``offset`` in that sequence and,
    if ``with_ids`` is set, the token ``ids``. Sequences are numbered from 0 and have no gaps.

    A null or empty text produces a single piece containing ``eos_id``. Rows with a null or duplicate id are each
    packed. Pieces of equal length are assigned to slots in ``doc_id`` order. Other columns are ignored, and empty
    input gives an empty result.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], 6 << 20):
                piece_batch = _split_into_pieces(
                    batch["doc_id"][chunk],
                    tokenizer.encode(batch["text"][chunk]),
                    capacity,
                    eos_id,
                )
                yield piece_batch if with_ids else piece_batch.drop_columns("ids")

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    pieces = texts.mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA + (", ids ARRAY<INT>" if with_ids else "")
    )
    # The generated row id is a safe join key because it is materialized before anything reads it.
    materialized = ScratchTable(
        pieces.withColumn("row", monotonically_increasing_id()), "pieces"
    ).rows
    assigned = assign_pieces_to_sequences(
        materialized.drop("ids"), capacity, ["doc_id", "piece", "ids_crc32", "row"]
    )
    return (
        assigned.join(materialized.select("row", "ids"), "row").select(
            *_PLACEMENT_COLUMNS, "ids"
        )
        if with_ids
        else assigned[_PLACEMENT_COLUMNS]
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces with token ids into one row per sequence: ``ids``, ``doc_ids`` and their start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, order_by: list[str]
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``. The input must be materialized, have ``length`` and be unique on ``order_by``."""
    fixed_patterns, remaining_counts = reduce_by_dominance(
        dict(pieces.groupBy("length").count().collect()), capacity
    )
    slots = create_local_df(
        pieces.sparkSession,
        _assign_slots(fixed_patterns + best_fit_decreasing(remaining_counts, capacity)),
        _SLOT_SCHEMA,
    )
    # Row numbers are assigned over evenly sized range partitions, so the many full-length pieces do not cause skew.
    return (
        add_row_numbers(pieces, ["length", *order_by], "rank")
        .join(broadcast_if_small(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            *pieces.columns,
            expr("first_sequence + (rank - first_rank) DIV copies").alias(
                "sequence_id"
            ),
            expr("first_offset + (rank - first_rank) % copies * length").alias(
                "offset"
            ),
        )
    )


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], Counter]:
    """Return the patterns that can be fixed without losing optimality, and the remaining piece counts.

    Removing pieces only eliminates alternatives, so a dominant set stays dominant until its pieces are exhausted.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    fixed_patterns: list[PackingPattern] = []
    while True:
        previous_count = len(fixed_patterns)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while (
                remaining[length]
                and (partners := _find_dominant_partners(remaining, length)) is not None
            ):
                required = Counter((length, *partners))
                num_sequences = min(
                    int(remaining[size]) // copies for size, copies in required.items()
                )
                remaining[list(required)] -= num_sequences * np.array(
                    list(required.values())
                )
                fixed_patterns.append(
                    PackingPattern((length, *partners), num_sequences)
                )
        if len(fixed_patterns) == previous_count:
            return fixed_patterns, Counter(
                {
                    length: int(remaining[length])
                    for length in np.flatnonzero(remaining).tolist()
                }
            )


def _find_dominant_partners(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return the lengths of a dominant set of up to two pieces to pack with this one, or None if none is found.

    A set is dominant if every other feasible set can be partitioned into groups that are each no longer than a
    corresponding piece of the dominant set.
    """
    free_space = len(counts) - 1 - length
    sizes = np.arange(free_space + 1)
    # Lengths of the other pieces that fit, in ascending order. No check below needs more than three of each length.
    candidates = sizes.repeat(
        np.minimum(counts[: free_space + 1] - (sizes == length), 3)
    )
    if len(candidates) == 0:
        return ()
    longest = int(candidates[-1])
    if (
        longest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return (longest,)
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    # Two more pieces fit but three do not. Pair each candidate with the longest later candidate that fits.
    partner_indices = (
        np.searchsorted(candidates, free_space - candidates, side="right") - 1
    )
    feasible_pairs = np.flatnonzero(partner_indices > np.arange(len(candidates)))
    longer_pairs = feasible_pairs[
        candidates[feasible_pairs] + candidates[partner_indices[feasible_pairs]]
        > longest
    ]
    if len(longer_pairs) == 0:
        return (longest,)
    second_length = int(candidates[longer_pairs[-1]])
    return (longest, second_length) if longest + second_length <= free_space else None


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing on groups of identical sequences. Each length adds at most two patterns.

    The best-fitting sequence remains the best fit until it has no space for another piece of the same length, so it
    is assigned as many as fit in a single step.
    """
    # Sorted by free space. The last group holds enough empty sequences that it is never exhausted.
    groups = [(capacity, PackingPattern((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, (lengths, num_sequences) = groups.pop(
                bisect.bisect_left(groups, length, key=lambda group: group[0])
            )
            copies = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // copies)
            remaining -= num_filled * copies
            bisect.insort(
                groups,
                (
                    free_space - copies * length,
                    PackingPattern(lengths + (length,) * copies, num_filled),
                ),
            )
            if num_filled < num_sequences:
                bisect.insort(
                    groups,
                    (free_space, PackingPattern(lengths, num_sequences - num_filled)),
                )
    return [pattern for _, pattern in groups if pattern.lengths]


def _assign_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a range of piece ranks for each length in each pattern, with pieces ranked by ascending length."""
    slot_groups, first_sequence = [], 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, copies in Counter(lengths).items():
            slot_groups.append((length, first_sequence, num_sequences, copies, offset))
            offset += length * copies
        first_sequence += num_sequences
    rank = 0
    for length, first_sequence, num_sequences, copies, offset in sorted(slot_groups):
        yield length, rank, rank + num_sequences * copies, first_sequence, copies, offset
        rank += num_sequences * copies


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    token_ids = np.insert(
        encoded.flatten().to_numpy(), token_counts.cumsum(), eos_id
    ).astype("<i4", copy=False)
    piece_counts = token_counts // capacity + 1
    doc_indices = np.arange(len(token_counts)).repeat(piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (piece_counts.cumsum() - piece_counts)[doc_indices]
    )
    lengths = np.minimum(
        token_counts[doc_indices] + 1 - piece_indices * capacity, capacity
    )
    offsets = np.append(0, lengths.cumsum())
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids_crc32": pa.array(
                [
                    zlib.crc32(token_ids[start:end])
                    for start, end in zip(offsets, offsets[1:])
                ],
                pa.int64(),
            ),
            "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids),
        }
    )
