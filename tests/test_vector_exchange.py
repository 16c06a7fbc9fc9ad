"""Test compression and data exchange between blocks and the vector store."""

import numpy as np
import pytest

from clickloom.functions.compression import compress, decompress
from clickloom.plans import parameters
from clickloom.plans.blocks import KEYS_COL, Blocks, distinct_keys
from clickloom.plans.parameters import (
    UpdateRule,
    RandomNormalInitializer,
    BlockUpdate,
    VectorStore,
)
from tests.helpers import get_executed_plan


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
@pytest.mark.parametrize(("rows", "width"), [(0, 3), (1, 1), (500, 1), (500, 9)])
def test_compression_round_trip_is_lossless(dtype, rows, width):
    rng = np.random.default_rng(0)
    keys = rng.integers(-(2**63), 2**63, rows)
    values = np.frombuffer(
        rng.bytes(rows * width * np.dtype(dtype).itemsize), dtype
    ).reshape(rows, width)
    decoded_keys, decoded = decompress(compress(keys, values), width, dtype)
    assert (
        np.array_equal(decoded_keys, keys)
        and decoded.shape == values.shape
        and decoded.tobytes() == values.tobytes()
    )


def test_packed_message_with_ascending_indices_is_smaller_than_raw_values():
    values = np.random.default_rng(0).normal(0, 0.01, (5000, 8)).astype(np.float32)
    assert (
        parameters._pack_message(0, np.arange(5000), values, np.float32).nbytes
        < 0.9 * values.nbytes
    )


def test_vector_lookup_uses_bucketed_scan_to_avoid_shuffle(large):
    df = large.range(400).selectExpr("id", f"array(xxhash64(id)) AS {KEYS_COL}")
    update_rule = UpdateRule(np.add, RandomNormalInitializer((0.0,), seed=0), width=1)

    def build_unit_update(block, _):
        return BlockUpdate(distinct_keys(block), np.ones((len(block), 1)))

    def lookup_values(block, vectors):
        return block.select(["id"]).append_column(
            "value", [vectors.take(distinct_keys(block))[:, 0]]
        )

    with Blocks(df, ["id"], 400, block_rows=100) as blocks:
        vectors = VectorStore.for_training([blocks], update_rule)
        for _ in range(2):
            vectors, _ = vectors.step(blocks, build_unit_update, update_rule)
        result_df = vectors.map_blocks(blocks, lookup_values, "id BIGINT, value FLOAT")
        assert "Bucketed: true" in get_executed_plan(result_df)
        assert [row.value for row in result_df.collect()] == [2] * 400
    assert len(vectors._rows.inputFiles()) == large.sparkContext.defaultParallelism
    assert not large.sql("SHOW TABLES LIKE 'clickloom_*'").collect()
