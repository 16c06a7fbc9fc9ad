"""Tests that hot vectors (those used by many bundles) are broadcast instead of being shuffled to each bundle."""

import numpy as np
import pytest

from clickloom.plans.blocks import KEYS_COL, Blocks, distinct_keys
from clickloom.plans.parameters import (
    UpdateRule,
    RandomNormalInitializer,
    BlockUpdate,
    VectorStore,
)
from clickloom.session import BUNDLE_BYTES, EXCHANGE_BYTES, HOT_ENTRY_BYTES
from tests.helpers import rows_of, create_session_with_conf

MERGE = UpdateRule(np.add, RandomNormalInitializer((1.0, 1.0), seed=0), width=2)


def run_update_steps(session):
    def compute_update(block, vectors):
        keys = distinct_keys(block)
        return BlockUpdate(keys, np.sin(vectors.take(keys, MERGE.start) * len(block)))

    def sum_vectors(block, vectors):
        return [
            [
                float(vectors.take(np.array(keys)).sum())
                for keys in block[KEYS_COL].to_pylist()
            ]
        ]

    df = session.range(1600).selectExpr(
        "id", f"array(xxhash64(id % 50), xxhash64(-1 - id DIV 3)) AS {KEYS_COL}"
    )
    with Blocks(
        df, ["id"], 1600, block_rows=200, key_bytes=BUNDLE_BYTES.default
    ) as blocks:
        vectors = VectorStore.for_training([blocks], MERGE, steps=2)
        for _ in range(2):
            vectors, _ = vectors.step(blocks, compute_update, MERGE)
    return vectors, [
        rows_of(vectors.table()),
        rows_of(vectors.append(df, ["id"], "value DOUBLE", sum_vectors)),
    ]


@pytest.fixture(scope="module")
def expected(spark):
    return run_update_steps(spark)[1]


def test_hot_vectors_are_broadcast_without_changing_results(large, expected):
    vectors, actual = run_update_steps(large)
    assert actual == expected
    assert [(key,) for key in vectors._hot.value.vectors.keys] == rows_of(
        large.range(50).selectExpr("xxhash64(id)")
    )


def test_hot_vectors_over_broadcast_limit_fall_back_to_shuffle(spark, expected):
    vectors, actual = run_update_steps(
        create_session_with_conf(
            spark, {EXCHANGE_BYTES.key: 0, HOT_ENTRY_BYTES.key: 800}
        )
    )
    hot_vectors, positions = vectors._hot.value
    assert (
        actual == expected
        and 0
        < hot_vectors.keys.nbytes + hot_vectors.values.nbytes + positions.nbytes
        <= 800
    )
