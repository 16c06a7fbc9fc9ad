"""Tests for packing bundle rows into a compressed columnar format for shuffling and caching."""

import numpy as np
import pyarrow as pa

from clickloom.functions.arrow import buffer_batches, to_list_array
from clickloom.plans import blocks
from clickloom.plans.blocks import BLOCK_COL, BUNDLE_COL, KEYS_COL, Blocks, iter_blocks
from tests.helpers import rows_of

LISTING_SCHEMA = "block INT, content STRING"


def test_packed_blocks_preserve_rows_and_order(spark, monkeypatch):
    def serialize_block(block):
        return pa.table(
            {
                "block": block[BLOCK_COL][:1],
                "content": [str(block.drop_columns(BUNDLE_COL).to_pylist())],
            }
        )

    def serialize_bundle(bundle, _):
        return pa.concat_tables(map(serialize_block, iter_blocks(bundle)))

    df = spark.range(900).selectExpr(
        "nullif(id, 5) AS id",
        f"slice(array(id % 3, id), 1, id % 3) AS {KEYS_COL}",
        "IF(id % 7 = 0, NULL, named_struct('at', timestamp_seconds(id), 'price', double('NaN'))) AS extra",
    )
    df = df.union(df.filter("id < 100"))
    expected = rows_of(
        Blocks(df, ["id"], 1000, block_rows=25).map(serialize_block, LISTING_SCHEMA)
    )
    for max_bundles in (blocks._MOST_PACKED_BUNDLES, 0):
        monkeypatch.setattr(blocks, "_MOST_PACKED_BUNDLES", max_bundles)
        with Blocks(df, ["id"], 1000, block_rows=25, key_bytes=64) as bundled:
            assert bundled._packed == bool(max_bundles)
            assert rows_of(bundled.map(serialize_block, LISTING_SCHEMA)) == expected
            assert (
                rows_of(bundled.map_bundles(serialize_bundle, LISTING_SCHEMA))
                == expected
            )


def test_packs_are_compressed_and_flushed_incrementally(monkeypatch):
    rng = np.random.default_rng(0)
    ids = np.arange(20_000)
    keys = rng.choice(rng.integers(2**63, size=100), (len(ids), 20))
    table = pa.table(
        {
            "id": ids,
            KEYS_COL: to_list_array(keys),
            BLOCK_COL: ids % 6,
            BUNDLE_COL: ids % 2,
        }
    )
    monkeypatch.setattr(blocks, "_GATHERED_BYTES", table.nbytes // 3)
    packs = pa.Table.from_batches(blocks._pack_batches(iter(table.to_batches(1000))))
    assert len(packs) == 3 * 2 and packs.nbytes < table.nbytes / 3
    unpacked = blocks._unpack_to_table(packs[blocks._PACK_COL])
    assert unpacked.equals(table.sort_by(BLOCK_COL))


def test_batches_are_buffered_until_end_of_input_or_memory_limit():
    def generate_batches():
        for number in range(5):
            consumed.append(number)
            yield pa.record_batch({"number": [number]})

    for max_bytes, expected in ((1000, [5] * 5), (16, [2, 2, 4, 4, 5])):
        consumed = []
        actual = [
            (batch["number"][0].as_py(), len(consumed))
            for batch in buffer_batches(generate_batches(), max_bytes)
        ]
        assert actual == list(enumerate(expected))
