"""Tests that vectors used by only one bundle are co-located with that bundle."""

from dataclasses import replace

import numpy as np
import pytest

from clickloom.fields import FeatureSpec
from clickloom.jobs.click_models import prepare_trainer
from clickloom.models.neural.architectures import DeepFM
from clickloom.models.neural.training import Schedule
from clickloom.plans.blocks import KEYS_COL, Blocks, distinct_keys
from clickloom.plans.parameters import (
    JoinedVectors,
    UpdateRule,
    RandomNormalInitializer,
    BlockUpdate,
    ResidentVectors,
    VectorStore,
)
from clickloom.sources.output import iter_versions
from tests.helpers import get_executed_plan, rows_of

MERGE = UpdateRule(
    np.add, RandomNormalInitializer((1.0, 1.0), seed=0), width=2, totals=1
)
PADDING_KEY = 0


def create_keyed_df(spark, start, end, rare="-1 - id"):
    keys_expr = (
        f"array(xxhash64(id % 5), xxhash64({rare}), {PADDING_KEY}L) AS {KEYS_COL}"
    )
    return spark.range(start, end).selectExpr("id", keys_expr)


def create_blocks(spark, start, end, **kwargs):
    return Blocks(
        create_keyed_df(spark, start, end, **kwargs),
        ["id"],
        end - start,
        block_rows=25,
        key_bytes=64,
    )


def test_rare_vectors_bypass_shards_without_changing_results(spark, large):
    def compute_update(block, vectors):
        keys = np.setdiff1d(distinct_keys(block), [PADDING_KEY])
        return BlockUpdate(
            keys,
            np.sin(vectors.take(keys, MERGE.start) * len(block)),
            np.array([len(block)]),
        )

    def sum_vectors(block, vectors):
        return [
            [
                float(vectors.take(np.array(keys)).sum())
                for keys in block[KEYS_COL].to_pylist()
            ]
        ]

    def sum_vectors_with_id(block, vectors):
        return block.select(["id"]).append_column("value", sum_vectors(block, vectors))

    results = []
    for session in (spark, large):
        with create_blocks(session, 0, 800) as blocks, create_blocks(
            session, 790, 820
        ) as held_out:
            vectors = VectorStore.for_training(
                [blocks], MERGE, steps=2, held_out=held_out
            )
            for _ in range(2):
                vectors, totals = vectors.step(blocks, compute_update, MERGE)
            mapped_dfs = [
                vectors.map_blocks(
                    split, sum_vectors_with_id, "id BIGINT, value DOUBLE"
                )
                for split in (blocks, held_out)
            ]
            appended_df = vectors.append(
                create_keyed_df(session, 700, 900), ["id"], "value DOUBLE", sum_vectors
            )
            results.append(
                [
                    totals.tolist(),
                    *map(rows_of, (vectors.table(), appended_df, *mapped_dfs)),
                ]
            )
            plan = get_executed_plan(mapped_dfs[0])
    assert (
        isinstance(vectors, ResidentVectors)
        and results[0] == results[1]
        and len(results[1][1]) == 805
    )
    assert vectors._shared.table().count() == 5 + 10
    assert "ENSURE_REQUIREMENTS" not in plan


def test_uses_joined_vectors_when_all_bundles_share_keys(large):
    with create_blocks(large, 0, 800, rare="id % 7") as blocks, create_blocks(
        large, 0, 0
    ) as held_out:
        assert isinstance(
            VectorStore.for_training([blocks], MERGE, steps=2, held_out=held_out),
            JoinedVectors,
        )


def test_resumable_fit_keeps_one_checkpoint_per_epoch(large, output):
    df = large.range(200).selectExpr(
        "id", "'train' AS split", "int(id % 3 = 0) AS label", "id % 6 AS a", "id AS b"
    )
    model = DeepFM(hidden_units=(4,))
    config = Schedule(epochs=3, least_blocks=2)
    with prepare_trainer(df, ["id"], FeatureSpec.of("ab"), [model], config) as trainer:
        stopped, _ = replace(trainer, schedule=replace(config, epochs=2)).fit(
            model, output.folder
        )
        (resumed, epochs), (uninterrupted, _) = trainer.fit(
            model, output.folder
        ), trainer.fit(model)
    assert isinstance(stopped.vectors, ResidentVectors) and [
        epoch.epoch for epoch in epochs
    ] == [1, 2, 3]
    assert rows_of(resumed.vectors.table()) == rows_of(uninterrupted.vectors.table())
    assert np.array_equal(resumed.layers, uninterrupted.layers)
    checkpoint_dirs = [version.folder for version in iter_versions(output.folder)]
    assert [
        (path / "parcels").size() > 0 and "vectors" not in path.names()
        for path in checkpoint_dirs
    ] == [True] * 3
