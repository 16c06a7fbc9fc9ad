import numpy as np
import pytest

from clickloom.operators import topk
from clickloom.operators.topk import find_top_k_matches
from clickloom.session import SEARCH_CHUNK_ROWS
from clickloom.sources.tables import create_local_df
from tests.helpers import assert_rows_equal, get_executed_plan, create_session_with_conf

SCHEMA = "id BIGINT, vector ARRAY<DOUBLE>"
RNG = np.random.default_rng(3)
NORMAL_VECTORS = RNG.normal(size=(1500, 4))
CANDIDATES = {
    "normal": NORMAL_VECTORS,
    "equal lengths": NORMAL_VECTORS
    / np.linalg.norm(NORMAL_VECTORS, axis=1, keepdims=True),
    "one orthant": np.abs(NORMAL_VECTORS),
    "copies and zeros": np.vstack(
        [np.ones((500, 4)), np.zeros((500, 4)), NORMAL_VECTORS[:500].round()]
    ),
}
QUERIES = np.vstack(
    [RNG.normal(size=(150, 4)), np.zeros((2, 4)), -np.ones((150, 4)), np.eye(4)]
)


def brute_force_top_k(queries, ids, candidates, k):
    for query_id, query in enumerate(queries):
        scores = (candidates * query).sum(axis=1)
        for rank, idx in enumerate(np.lexsort((ids, -scores))[:k], 1):
            yield query_id, rank, ids[idx], scores[idx]


def search(spark, queries, ids, candidates, k):
    candidates_df = create_local_df(spark, zip(ids, candidates.tolist()), SCHEMA)
    return find_top_k_matches(
        create_local_df(spark, enumerate(queries.tolist()), SCHEMA), candidates_df, 4, k
    )


@pytest.mark.parametrize("chunk_rows", [64, 100_000], ids=["in cells", "broadcast"])
@pytest.mark.parametrize("shape", CANDIDATES)
def test_pruned_search_equals_exhaustive_search(spark, shape, chunk_rows):
    ids = (np.random.default_rng(0).permutation(1500) - 700) * 2**50
    matches_df = search(
        create_session_with_conf(spark, {SEARCH_CHUNK_ROWS.key: chunk_rows}),
        QUERIES,
        ids,
        CANDIDATES[shape],
        5,
    )
    assert "Cartesian" not in get_executed_plan(
        matches_df
    ) and "NestedLoop" not in get_executed_plan(matches_df)
    assert_rows_equal(matches_df, brute_force_top_k(QUERIES, ids, CANDIDATES[shape], 5))


def test_search_over_unit_vectors_prunes_most_chunks(spark, monkeypatch):
    scan_fractions = []
    original_search = topk._CellIndex.search

    def spy_search(index, routed_df, k):
        scan_fractions.append(routed_df.count() / 150 / index.bounds.count())
        return original_search(index, routed_df, k)

    monkeypatch.setattr(topk._CellIndex, "search", spy_search)
    args = (QUERIES[:150], np.arange(1500), CANDIDATES["equal lengths"], 5)
    search(create_session_with_conf(spark, {SEARCH_CHUNK_ROWS.key: 64}), *args)
    assert 0 < sum(scan_fractions) < 1 / 5


@pytest.mark.parametrize("count", [0, 2])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    args = (QUERIES[149:152], np.arange(count), NORMAL_VECTORS[:count], 5)
    assert_rows_equal(search(spark, *args), brute_force_top_k(*args))
