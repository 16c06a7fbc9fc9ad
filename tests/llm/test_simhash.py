import itertools
import re
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from clickloom.llm import queries
from clickloom.llm.components import MEMBERSHIP_SCHEMA, connected_components
from clickloom.llm.pigeonhole import (
    ThresholdPlanner,
    allocate_thresholds,
    choose_part_count,
    group_correlated_bits,
    hamming_components,
)
from clickloom.llm.simhash import drop_near_duplicates, find_near_duplicates
from clickloom.llm.tiles import Tiling
from clickloom.sources.tables import create_local_df
from tests.helpers import assert_rows_equal
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_text

NEAR_DUPLICATES = [(n, f"{generate_text(n % 3, 900)} edit{n}") for n in range(12)]


def reference_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(
    fingerprints: np.ndarray, max_distance: int
) -> list[int]:
    """Label each fingerprint with the smallest index in its connected component, comparing all pairs."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def partition(memberships) -> set[frozenset]:
    groups = {}
    for member, group in memberships:
        groups.setdefault(group, set()).add(member)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


def generate_clustered_fingerprints() -> np.ndarray:
    """Generate a dense cluster, a chain with steps at and just above the distance threshold, and random outliers."""
    rng = np.random.default_rng(0)

    def generate_bit_mask(num_bits, width=64):
        return sum(1 << int(bit) for bit in rng.choice(width, num_bits, replace=False))

    cluster = [
        0xF0E1D2C3B4A59687 ^ generate_bit_mask(rng.integers(9), 30) for _ in range(500)
    ]
    chain = itertools.accumulate(
        (generate_bit_mask(5 if step % 40 == 0 else 4) for step in range(300)),
        int.__xor__,
    )
    return np.unique(
        np.array(
            [
                *cluster,
                *chain,
                *rng.integers(2**64, size=500, dtype=np.uint64).tolist(),
            ],
            np.uint64,
        )
    )


def create_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(pa.table({"fingerprint": fingerprints.view(np.int64)}))


def test_groups_match_all_pairs_reference(spark, tmp_path):
    rows = [
        *NEAR_DUPLICATES,
        (20, generate_text(0, 900).upper()),
        (21, "Two  Words"),
        (22, "two\twords"),
        *EDGE_CASE_ROWS,
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_connected_components(np.array(fingerprints, np.uint64), 4)

    def get_min_doc_id(group):
        return min(
            (
                row[0]
                for row, row_group in zip(rows, groups)
                if row_group == group and row[0] is not None
            ),
            default=None,
        )

    expected = [
        (row[0], f"{fingerprint:016x}", get_min_doc_id(group))
        for row, fingerprint, group in zip(rows, fingerprints, groups)
    ]
    assert len(set(fingerprints[:12])) > len(set(groups[:12])) == 3
    assert_rows_equal(queries.simhash_groups(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("distance", "parts", "tile_rows"),
    [(4, None, 4096), (4, 3, 40), (3, 2, 4096), (4, 8, 100)],
)
def test_components_match_reference_for_any_part_count_and_tile_size(
    spark, distance, parts, tile_rows
):
    fingerprints = generate_clustered_fingerprints()
    components = hamming_components(
        create_fingerprints_df(spark, fingerprints), distance, parts, tile_rows
    ).collect()
    assert partition(components) == partition(
        zip(
            fingerprints.view(np.int64).tolist(),
            reference_connected_components(fingerprints, distance),
        )
    )


def create_single_bucket_df(spark, fingerprints):
    return create_fingerprints_df(spark, fingerprints).selectExpr(
        "7L AS bucket", "explode(array(true, false)) AS probe", "fingerprint"
    )


def test_large_cluster_preserves_edges_outside_its_core(spark):
    cluster = np.arange(1024, dtype=np.uint64)
    # Each border point is within the distance threshold of exactly one cluster member.
    border_points = np.array(
        [
            member | 0b1111 << 12 + 4 * index
            for index, member in enumerate(range(0, 1024, 90))
        ],
        np.uint64,
    )
    fingerprints = np.unique(
        np.concatenate([cluster, border_points, generate_clustered_fingerprints()])
    )
    # Half of the border points appear only on the probe side, and the other half only on the build side.
    probe_only, build_only = (
        tuple(border_points[offset::2].tolist()) for offset in (0, 1)
    )
    bucket_df = create_single_bucket_df(spark, fingerprints).where(
        f"IF(probe, fingerprint NOT IN {build_only}, fingerprint NOT IN {probe_only})"
    )
    components = Tiling(max_distance=4, tile_rows=64).components(bucket_df).collect()
    assert partition(components) == partition(
        zip(
            fingerprints.view(np.int64).tolist(),
            reference_connected_components(fingerprints, 4),
        )
    )


def test_tiling_skips_comparisons_within_core(spark):
    outliers = np.random.default_rng(3).integers(2**64, size=20, dtype=np.uint64)
    bucket_df = create_single_bucket_df(
        spark, np.append(np.arange(4096, dtype=np.uint64), outliers)
    )

    def count_candidate_pairs(tiling):
        tiles_df, _ = tiling.tiles(bucket_df)
        tile_counts = tiles_df.toPandas().groupby("tile").probe.agg(["sum", "size"])
        return (tile_counts["sum"] * (tile_counts["size"] - tile_counts["sum"])).sum()

    assert (
        count_candidate_pairs(Tiling(max_distance=4, tile_rows=128, core_strips=100))
        == 4116**2
    )
    assert (
        count_candidate_pairs(Tiling(max_distance=4, tile_rows=128))
        == 4116**2 - 4096**2
    )


def test_planner_skips_parts_shared_by_dense_cluster(spark):
    fingerprints = generate_clustered_fingerprints()
    thresholds = ThresholdPlanner.fit(
        create_fingerprints_df(spark, fingerprints), len(fingerprints), 4, parts=8
    ).thresholds(fingerprints)
    in_cluster = fingerprints >> 32 == 0xF0E1D2C3
    assert (thresholds.sum(axis=0) == 4 - 8 + 1).all() and thresholds.min() == -1
    assert set(map(tuple, thresholds.T[in_cluster])) != set(
        map(tuple, thresholds.T[~in_cluster])
    )


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(1).exponential(size=(3, 50, 6)).cumsum(axis=2)
    thresholds, total_costs = allocate_thresholds(costs)
    allocations = [
        allocation
        for allocation in itertools.product(range(6), repeat=3)
        if sum(allocation) == 5
    ]
    for row in range(50):
        best = min(
            allocations, key=lambda allocation: costs[range(3), row, allocation].sum()
        )
        assert tuple(thresholds[:, row] + 1) == best and total_costs[
            row
        ] == pytest.approx(costs[range(3), row, best].sum())


def test_correlated_bits_are_grouped_into_same_part():
    bits = (
        np.random.default_rng(2)
        .integers(2, size=(2000, 4))[:, np.arange(64) % 4]
        .astype(float)
    )
    assert {
        frozenset(part) for part in group_correlated_bits(bits.T @ bits / 2000, 4)
    } == {frozenset(range(offset, 64, 4)) for offset in range(4)}


def test_part_count_decreases_with_corpus_size():
    assert [choose_part_count(10**exponent, 4) for exponent in (3, 8, 11)] == [5, 3, 2]


def test_contracts_path_and_star_graphs_with_few_edges_per_task(spark):
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(1000, 1001 + n) for n in range(60)]
        + [(-5, -6)]
    )
    memberships = [(node, dst) for src, dst in edges for node in (src, dst)]
    components = connected_components(
        create_local_df(spark, memberships, MEMBERSHIP_SCHEMA), links_per_task=60
    ).collect()
    assert partition(components) == {
        frozenset(range(121)),
        frozenset(range(1000, 1061)),
        frozenset({-5, -6}),
    }


def test_drop_near_duplicates_keeps_one_row_per_group(large):
    docs_df = create_documents_df(
        large, [*NEAR_DUPLICATES, (None, generate_text(1, 900)), *EDGE_CASE_ROWS]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [
        0,
        1,
        2,
        9001,
        9004,
        9005,
        9006,
        9007,
        9008,
        9009,
        9009,
        None,
        -(2**63),
    ]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "stays"),
        [(doc_id, "theirs") for doc_id in expected_ids],
    )


def test_empty_corpus_has_no_groups(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
