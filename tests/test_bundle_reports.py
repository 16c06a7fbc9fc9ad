"""Tests for the updates that a bundle of blocks sends to the parameter shards."""

import numpy as np
import pyarrow as pa

from clickloom.functions.compression import decompress
from clickloom.plans import parameters
from clickloom.plans.blocks import BLOCK_COL, BUNDLE_COL
from clickloom.plans.parameters import (
    LocalVectors,
    UpdateRule,
    RandomNormalInitializer,
    BlockUpdate,
)


def test_block_updates_are_summed_once_per_key_without_precision_loss():
    keys = np.arange(3000)
    deltas = np.random.default_rng(0).standard_normal((4, 3000, 8), np.float32)
    deltas[1:, :1000] = 0
    rows = pa.table({BUNDLE_COL: [0] * 4, BLOCK_COL: range(4), "_order": range(4)})
    bundle = parameters._BundleState(
        rows, keys, LocalVectors.empty(8), np.empty(0, np.int64)
    )
    rule = UpdateRule(np.add, RandomNormalInitializer((0.0,) * 8, seed=0), width=8)
    totals = parameters._TotalsAccumulator(0, 1)

    def compute_update(block, _):
        return BlockUpdate(keys, deltas[block[BLOCK_COL][0].as_py()])

    payload32, payload64 = parameters._compute_bundle_update(
        compute_update, rule, totals, 1, bundle
    )["vector"].to_pylist()
    actual_keys, sums = zip(
        decompress(payload32, 8, np.float32), decompress(payload64, 8, np.float64)
    )
    actual = LocalVectors.ordered(np.concatenate(actual_keys), np.vstack(sums))
    assert np.array_equal(actual.keys, keys) and np.array_equal(
        actual.values, deltas.sum(0, np.float64)
    )
    assert len(actual_keys[0]) >= 1000
