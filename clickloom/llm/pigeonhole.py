"""Hamming-distance self-join of 64-bit fingerprints using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m parts and assign each a threshold of at least -1, such that the thresholds sum to
``distance - m + 1``. Two fingerprints within the distance are then within the threshold in at least one part. Any such
allocation finds every match, so each fingerprint uses the one that generates the fewest candidates: it skips (-1) parts
where its value is common and uses a larger radius in the others. Correlated bits are grouped into the same part, which
confines skew to a few parts.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from clickloom.llm.corpus import get_num_partitions
from clickloom.llm.texts import chunk_by_size
from clickloom.llm.tiles import Tiling
from clickloom.plans.storage import materialize
from clickloom.plans.workers import ship_package

FINGERPRINT_BITS = 64

# Each probe is a shuffled row, which costs about as much as this many candidate comparisons.
_PROBE_COST = 50
# Histograms are exact over segments of at most this many bits; a part's segments are assumed to be independent.
_SEGMENT_BITS = 13
_FINGERPRINTS_PER_TASK = 1_000_000
_ROWS_PER_CHUNK = 1 << 19

Part = tuple[int, ...]


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    parts: int | None = None,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return the connected components of fingerprints that are within ``max_distance`` of each other.

    The result has one row per distinct ``fingerprint`` with a match, as ``node``, and its component's ``root``.

    ``parts`` defaults to the part count with the lowest estimated cost for the input size. Buckets larger than
    ``tile_rows`` are split into tiles that together cover all of their pairs. Neither setting changes the result.
    Tasks emit a spanning forest of their verified matches, never the individual pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    spark = fingerprints.sparkSession
    ship_package(spark)
    distinct_df = materialize(fingerprints.select("fingerprint").distinct())
    count = distinct_df.count()
    distinct_df = distinct_df.coalesce(
        get_num_partitions(spark, count, _FINGERPRINTS_PER_TASK)
    )
    planner = spark.sparkContext.broadcast(
        ThresholdPlanner.fit(distinct_df, count, max_distance, parts)
    )

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from planner.value.signatures(_to_uint64(batch["fingerprint"]))

    signatures_df = distinct_df.mapInArrow(
        generate_signatures, "part INT, value BIGINT, probe BOOLEAN, fingerprint BIGINT"
    )
    buckets_df = signatures_df.select(
        xxhash64("part", "value").alias("bucket"), "probe", "fingerprint"
    )
    return Tiling(max_distance, tile_rows).components(buckets_df)


@dataclass(frozen=True)
class ThresholdPlanner:
    """Chooses per-fingerprint thresholds from statistics whose size is independent of the corpus size.

    ``shells[segment][value, d]`` is the fraction of all fingerprints that differ from ``value`` in exactly d of the
    segment's bits.
    """

    count: int
    max_distance: int
    parts: list[Part]
    shells: dict[Part, np.ndarray]

    @classmethod
    def fit(
        cls,
        fingerprints: DataFrame,
        count: int,
        max_distance: int,
        parts: int | None = None,
    ) -> ThresholdPlanner:
        cooccurrences = _aggregate_counts(
            fingerprints, _count_bit_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS
        ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
        bit_groups = group_correlated_bits(
            cooccurrences / max(count, 1),
            parts or choose_part_count(count, max_distance),
        )
        segments = [
            segment for part in bit_groups for segment in _split_into_segments(part)
        ]

        def compute_histograms(values: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    np.bincount(
                        _extract_bits(values, bits), minlength=1 << _SEGMENT_BITS
                    )
                    for bits in segments
                ]
            )

        frequencies = _aggregate_counts(
            fingerprints, compute_histograms, len(segments) << _SEGMENT_BITS
        ) / max(count, 1)
        by_segment = zip(segments, frequencies.reshape(len(segments), -1))
        shells = {
            bits: _compute_hamming_shells(histogram, len(bits), max_distance)
            for bits, histogram in by_segment
        }
        return cls(count, max_distance, bit_groups, shells)

    def candidates(self, fingerprints: np.ndarray, part: Part) -> np.ndarray:
        """Estimate each fingerprint's candidate count in ``part`` for every threshold from 0 to ``max_distance``."""
        num_distances = self.max_distance + 1
        pmf, *other_pmfs = (
            self.shells[bits][_extract_bits(fingerprints, bits)]
            for bits in _split_into_segments(part)
        )
        for other_pmf in other_pmfs:
            pmf = np.column_stack(
                [
                    (pmf[:, : d + 1] * other_pmf[:, d::-1]).sum(axis=1)
                    for d in range(num_distances)
                ]
            )
        return self.count * pmf.cumsum(axis=1)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        costs = np.zeros((len(self.parts), len(fingerprints), self.max_distance + 2))
        for cost, part in zip(costs, self.parts):
            cost[:, 1:] = _PROBE_COST * _hamming_ball_sizes(
                len(part), self.max_distance
            ) + self.candidates(fingerprints, part)
        return allocate_thresholds(costs)[0]

    def signatures(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """For each part, yield an index entry per fingerprint and a probe for every value within its threshold."""
        for part_index, (part, thresholds) in enumerate(
            zip(self.parts, self.thresholds(fingerprints))
        ):
            yield _build_signatures(fingerprints, part_index, part, 0, probe=False)
            for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                selected = fingerprints[thresholds == threshold]
                for chunk in chunk_by_size(
                    np.full(len(selected), len(_bit_flip_masks(part, threshold))),
                    _ROWS_PER_CHUNK,
                ):
                    yield _build_signatures(
                        selected[chunk], part_index, part, threshold, probe=True
                    )


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost thresholds by part and row, and each row's total cost, using dynamic programming.

    ``costs[part, row, units]`` is the cost of the threshold ``units - 1``. Each row's units sum to the largest index
    of the last axis.
    """
    num_parts, num_rows, width = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, budget::-1] + cost[:, : budget + 1] for budget in range(width)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    units = np.zeros((num_parts, num_rows), np.int64)
    units[0] = width - 1
    for part in range(num_parts - 1, 0, -1):
        units[part] = choices[part - 1][np.arange(num_rows), units[0]]
        units[0] -= units[part]
    return units - 1, min_costs[:, -1]


def choose_part_count(count: int, max_distance: int) -> int:
    """Return the number of parts with the lowest estimated cost for ``count`` fingerprints.

    Wider parts need more probes but produce fewer false positives, so they pay off as the corpus grows.
    """

    def estimate_cost(parts: int) -> float:
        costs = [
            np.append(
                0,
                _hamming_ball_sizes(width, max_distance)
                * (_PROBE_COST + count / 2**width),
            )
            for width in _widths(FINGERPRINT_BITS, parts)
        ]
        return allocate_thresholds(np.array(costs)[:, None])[1][0]

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(cooccurrence_rates: np.ndarray, parts: int) -> list[Part]:
    """Greedily group correlated bits into parts of near-equal width.

    Each part starts from the most correlated unassigned bit and repeatedly adds the bit most correlated with the part.
    ``cooccurrence_rates[i, j]`` is the fraction of fingerprints that have both bits set.
    """
    bit_means = cooccurrence_rates.diagonal()
    stddev_products = np.sqrt(
        np.outer(bit_means * (1 - bit_means), bit_means * (1 - bit_means))
    )
    correlation = np.abs(
        cooccurrence_rates - np.outer(bit_means, bit_means)
    ) / np.maximum(stddev_products, 1e-12)
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    bit_groups = []
    for width in _widths(FINGERPRINT_BITS, parts):
        part: list[int] = []
        while len(part) < width:
            part.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, part or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        bit_groups.append(tuple(part))
    return bit_groups


def _widths(total: int, parts: int) -> list[int]:
    return [(total + i) // parts for i in range(parts)]


def _split_into_segments(part: Part) -> list[Part]:
    return [
        tuple(bits.tolist())
        for bits in np.array_split(part, math.ceil(len(part) / _SEGMENT_BITS))
    ]


def _hamming_ball_sizes(width: int, radius: int) -> np.ndarray:
    return np.cumsum(
        [float(math.comb(width, distance)) for distance in range(radius + 1)]
    )


@cache
def _bit_flip_masks(part: Part, radius: int) -> np.ndarray:
    bit_combinations = (
        itertools.combinations(part, distance) for distance in range(radius + 1)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in itertools.chain(*bit_combinations)],
        np.uint64,
    )


def _to_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _extract_bits(fingerprints: np.ndarray, bits: Part) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    ).astype(np.intp)


def _count_bit_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
    bits = (
        fingerprints[:, None] >> np.arange(FINGERPRINT_BITS, dtype=np.uint64) & 1
    ).astype(np.float64)
    return (bits.T @ bits).astype(np.int64)


def _compute_hamming_shells(
    frequencies: np.ndarray, width: int, radius: int
) -> np.ndarray:
    values = np.arange(1 << width)
    shells = np.pad(frequencies[values, None], ((0, 0), (0, radius)))
    for bit in range(width):
        shells[:, 1:] += shells[values ^ 1 << bit, :-1]
    return shells


def _aggregate_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    num_cells: int,
) -> np.ndarray:
    """Sum the fixed-size count arrays returned by ``count_fn`` over all fingerprints."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in batches:
            counts += count_fn(_to_uint64(batch["fingerprint"])).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = fingerprints.mapInArrow(sum_partition, "cell BIGINT, n BIGINT")
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["cell"].to_numpy(), totals["n"].to_numpy(), num_cells)


def _build_signatures(
    fingerprints: np.ndarray, part_index: int, part: Part, radius: int, probe: bool
) -> pa.RecordBatch:
    flip_masks = _bit_flip_masks(part, radius)
    values = (
        (fingerprints & np.uint64(sum(1 << bit for bit in part)))[:, None] ^ flip_masks
    ).ravel()
    return pa.record_batch(
        {
            "part": np.full(len(values), part_index, np.int32),
            "value": values.view(np.int64),
            "probe": np.full(len(values), probe),
            "fingerprint": fingerprints.repeat(len(flip_masks)).view(np.int64),
        }
    )
