"""Tests for the map-side combine that sums updates before the shuffle when bundles share many keys."""

import numpy as np

from clickloom.plans import parameters
from clickloom.plans.blocks import KEYS_COL, Blocks, distinct_keys
from clickloom.plans.parameters import (
    JoinedVectors,
    UpdateRule,
    RandomNormalInitializer,
    BlockUpdate,
    VectorStore,
)
from clickloom.session import BUNDLE_BYTES
from tests.helpers import rows_of

MERGE = UpdateRule(
    np.add, RandomNormalInitializer((1.0,) * 8, seed=0), width=8, totals=1
)
BUNDLES, KEY_COUNT = 8, 4000


def test_combining_updates_reduces_shuffle_size_and_preserves_results(
    spark, large, monkeypatch
):
    def compute_update(block, vectors):
        keys = distinct_keys(block)
        return BlockUpdate(
            keys,
            np.sin(vectors.take(keys, MERGE.start) * block["id"][0].as_py()),
            np.array([len(block)]),
        )

    def grouped_spy(vectors, df):
        shuffle_sizes.append(df.selectExpr("sum(length(vector))").first()[0])
        return original_grouped(vectors, df)

    shuffle_sizes = []
    results = []
    original_grouped = JoinedVectors._grouped
    monkeypatch.setattr(JoinedVectors, "_grouped", grouped_spy)
    for session in (spark, large):
        df = session.range(80).selectExpr(
            "id", f"transform(sequence(1, {KEY_COUNT}), n -> xxhash64(n)) AS {KEYS_COL}"
        )
        with Blocks(
            df, ["id"], 80, multiple_of=BUNDLES, key_bytes=BUNDLE_BYTES.default
        ) as blocks:
            vectors = VectorStore.for_training([blocks], MERGE, steps=2)
            for _ in range(2):
                vectors, totals = vectors.step(blocks, compute_update, MERGE)
        results.append((totals.tolist(), rows_of(vectors.table())))
    assert (
        results[0] == results[1] and results[0][0] == [80] and blocks.bundles == BUNDLES
    )
    assert shuffle_sizes[-1] < BUNDLES * KEY_COUNT * 4 * MERGE.width / 3


def test_updates_exceeding_task_memory_limit_are_combined_in_batches():
    message = parameters._pack_message(
        0, np.arange(100), np.ones((100, MERGE.width)), np.float32
    )
    combined = parameters._update_rows_to_table(
        parameters._combine_updates(MERGE, 1, 3 * message.nbytes, iter([message] * 8))
    )
    keys, sums = parameters._unpack_messages(combined, MERGE.width, np.float32)
    assert keys.tolist() == [*range(100)] * 3 and sums[::100, 0].tolist() == [3, 3, 2]
