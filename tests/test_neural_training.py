"""Tests for training on Spark: broadcast and join strategies, resuming, executor loss, saving and weight import."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from clickloom.fields import FeatureSpec, Field
from clickloom.jobs import click_models
from clickloom.models.neural.architectures import DIEN, DeepFM
from clickloom.models.neural.model import ClickModel, FeatureEncoder
from clickloom.models.neural.training import Schedule, Trainer
from clickloom.operators.scaling import MinMaxScaler
from clickloom.plans.blocks import KEYS_COL, Blocks, distinct_keys
from clickloom.plans.parameters import (
    BroadcastVectors,
    JoinedVectors,
    UpdateRule,
    RandomNormalInitializer,
    BlockUpdate,
    VectorStore,
)
from clickloom.session import BUNDLE_BYTES, EXCHANGE_BYTES
from clickloom.sources.tables import read_table, create_local_df
from tests.helpers import (
    assert_rows_equal,
    plain_sigmoid,
    get_executed_plan,
    rows_of,
    create_session_with_conf,
)

SPEC = FeatureSpec.of(["hot", "rare"], ["price"]).plus(
    Field("tags", "multi", shape=(2,), buckets=5)
)
MODEL = DeepFM(hidden_units=(4,), batch_norm=True, dropout=0.1)
SHORT_SCHEDULE = Schedule(
    epochs=2, batch_size=16, least_blocks=2, block_rows=60, learning_rate=0.01
)


def create_synthetic_log(spark):
    return spark.range(400).selectExpr(
        "id",
        "IF(id % 10 = 0, NULL, int(id % 3 = 0)) AS label",
        "IF(id % 3 = 0, 'busy', IF(id % 7 = 0, NULL, string(id % 5))) AS hot",
        "id DIV 2 AS rare",
        "IF(id % 11 = 0, double('NaN'), sin(id)) AS price",
        "IF(id % 4 = 0, NULL, array(0, id % 4, id % 9, 1)) AS tags",
    )


def collect_scores(scores_df) -> pd.Series:
    return scores_df.toPandas().set_index(scores_df.columns[0]).score.sort_index()


def fit_and_score(examples, config=SHORT_SCHEDULE):
    with Trainer.of(examples, ["id"], SPEC, config) as trainer:
        model, epochs = trainer.fit(MODEL)
    return model, epochs, collect_scores(trainer.scores(model))


@pytest.fixture(scope="module")
def examples(spark):
    return click_models.split_labelled_examples(create_synthetic_log(spark), ["id"])


@pytest.fixture(scope="module")
def baseline(examples):
    return fit_and_score(examples)


def test_training_with_joined_vectors_matches_broadcast_vectors(examples, large):
    config = replace(SHORT_SCHEDULE, epochs=1, merges_per_epoch=2)
    broadcast_model, broadcast_epochs, broadcast_scores = fit_and_score(
        examples, config
    )
    model, epochs, scores = fit_and_score(
        click_models.split_labelled_examples(create_synthetic_log(large), ["id"]),
        config,
    )
    assert isinstance(broadcast_model.vectors, BroadcastVectors) and isinstance(
        model.vectors, JoinedVectors
    )
    assert scores.to_dict() == pytest.approx(broadcast_scores.to_dict(), abs=1e-6)
    assert epochs[0][:5] == pytest.approx(broadcast_epochs[0][:5])


def test_merges_per_epoch_is_independent_of_row_count(examples):
    config = replace(SHORT_SCHEDULE, block_rows=1)
    for df in (examples.where("id < 20"), examples):
        with Trainer.of(df, ["id"], SPEC, config) as trainer:
            assert len(trainer.train) == Schedule.merges_per_epoch


def test_wide_embeddings_reduce_block_size():
    narrow_block_rows, wide_block_rows = (
        Schedule().within_memory(DeepFM(width=width), SPEC).block_rows
        for width in (8, 1023)
    )
    assert (
        narrow_block_rows == Schedule.block_rows
        and wide_block_rows * 4 * 1024 * 16 == Schedule.block_bytes
    )


@pytest.mark.parametrize(
    ("exchange_bytes", "route"),
    [(1 << 30, BroadcastVectors), (5000, BroadcastVectors), (0, JoinedVectors)],
)
def test_totals_aggregate_correctly_with_many_blocks_per_task(
    spark, exchange_bytes, route
):
    df = (
        create_session_with_conf(spark, {EXCHANGE_BYTES.key: exchange_bytes})
        .range(900)
        .selectExpr("id", f"array(7L) {KEYS_COL}")
    )
    update_rule = UpdateRule(
        np.add, RandomNormalInitializer((0.0,), seed=0), width=1, totals=2001
    )

    def count_rows(block, _):
        return BlockUpdate(
            np.array([7]), np.array([[len(block)]]), len(block) * np.arange(2001)
        )

    with Blocks(df, ["id"], 900, block_rows=10) as blocks:
        vectors, totals = VectorStore.for_training([blocks], update_rule).step(
            blocks, count_rows, update_rule
        )
    assert isinstance(vectors, route) and np.array_equal(totals, 900 * np.arange(2001))
    assert_rows_equal(vectors.table(), [(7, [900.0])])


def test_scores_are_independent_of_row_order_and_held_out_labels(examples, baseline):
    flipped_df = examples.withColumn(
        "label", expr("IF(split = 'train', label, 1 - label)")
    )
    assert fit_and_score(flipped_df.repartition(3).sortWithinPartitions("price"))[
        2
    ].equals(baseline[2])


def test_evicted_blocks_are_recomputed_deterministically(spark, examples, baseline):
    with Trainer.of(examples, ["id"], SPEC, SHORT_SCHEDULE) as trainer:
        spark.catalog.clearCache()
        assert collect_scores(trainer.scores(trainer.fit(MODEL)[0])).equals(baseline[2])


def test_binary_model_rejects_non_binary_labels(examples):
    with pytest.raises(ValueError, match="labels of 0 and 1"):
        fit_and_score(examples.withColumn("label", 2 * col("label") - 1))


def test_saved_model_reproduces_scores_and_cannot_be_overwritten(
    examples, baseline, output
):
    model, _, scores = baseline
    model.save(output.folder)
    with pytest.raises(FileExistsError):
        model.save(output.folder)
    reordered_df = examples.select(*examples.columns[::-1])
    assert collect_scores(
        ClickModel.load(output.folder).score(reordered_df, ["id"])
    ).equals(scores)


def test_unseen_categories_share_one_embedding(spark, baseline):
    rows = [
        (0, "new", -5, 9.0, None),
        (1, "newer", -6, 9.0, [0]),
        (2, "busy", -6, 9.0, []),
    ]
    df = create_local_df(
        spark, rows, "id INT, hot STRING, rare INT, price DOUBLE, tags ARRAY<INT>"
    )
    scores = collect_scores(baseline[0].score(df, ["id"]))
    assert scores[0] == scores[1] != scores[2]


def test_unlabelled_rows_are_scored_without_affecting_training(spark, baseline, output):
    log_df = create_synthetic_log(spark).withColumn(
        "price", expr("IF(label IS NULL, 1e6, price)")
    )
    scored_df = click_models.score_unlabelled(
        log_df, ["id"], SPEC, MODEL, output, SHORT_SCHEDULE
    )
    assert collect_scores(scored_df.where("split != 'score'")).equals(baseline[2])
    assert (
        scored_df.where(
            "split = 'score' AND label IS NULL AND score BETWEEN 0 AND 1"
        ).count()
        == 40
    )


def test_resumed_training_matches_uninterrupted_run(spark, examples, baseline, output):
    log_df = create_synthetic_log(spark)
    initial_epochs = click_models.train_resumably(
        log_df, ["id"], SPEC, MODEL, output, replace(SHORT_SCHEDULE, epochs=1)
    )
    resumed_epochs = click_models.train_resumably(
        log_df, ["id"], SPEC, MODEL, output, SHORT_SCHEDULE
    )
    assert resumed_epochs[0] == initial_epochs[0] and len(resumed_epochs) == 2
    scored_df = ClickModel.load(output.folder / "model").score(
        examples, ["id"], ["split", "label"]
    )
    assert collect_scores(scored_df).equals(baseline[2])
    losses = dict(
        scored_df.groupBy("split")
        .agg(expr("avg(-ln(IF(label = 1, score, 1 - score)))"))
        .collect()
    )
    assert resumed_epochs[1][3:5] == pytest.approx(
        (losses["train"], losses["validation"]), rel=1e-5
    )
    with pytest.raises(ValueError, match="other data"):
        click_models.train_resumably(
            log_df.where("id > 1"), ["id"], SPEC, MODEL, output, SHORT_SCHEDULE
        )


@pytest.mark.parametrize("session", ["spark", "large"])
def test_imported_weights_produce_expected_scores(request, session):
    spark = request.getfixturevalue(session)
    encoder = FeatureEncoder(FeatureSpec.of("ab", "x"), MinMaxScaler({"x": (0.0, 4.0)}))
    embeddings_df = create_local_df(
        spark,
        [
            ("a", "7", [1.0, 2.0], [0.5]),
            ("b", "7", [0.25, -1.0], [1.0]),
            ("b", None, [0.0, 1.0], [0.0]),
        ],
        "field STRING, category STRING, embedding ARRAY<DOUBLE>, linear ARRAY<DOUBLE>",
    )
    layers = {"bias": [-1.0], "linear.kernel": [[2.0]], "embedding.dense": [[1.0, 0.0]]}
    architecture = DeepFM(width=2, hidden_units=())
    schema = "id INT, a INT, b STRING, x DOUBLE"
    df = create_local_df(
        spark, [(0, 7, "7", 2.0), (1, 7, None, None), (2, 8, "8", 4.0)], schema
    )
    logits = np.array([-1 + 2.5 - 1.75 + 0.5 + 0.125, -1 + 0.5 + 2, -1 + 2])
    model = ClickModel.from_weights(architecture, encoder, embeddings_df, layers)
    assert_rows_equal(model.score(df, ["id"]), enumerate(plain_sigmoid(logits)))
    with pytest.raises(ValueError, match="misshapen"):
        ClickModel.from_weights(
            architecture, encoder, embeddings_df, layers | {"bias": [0.0, 0.0]}
        )


def test_history_and_candidate_share_embedding_keys(spark):
    spec = FeatureSpec.of(["item"]).plus(
        Field("sessions", "history", shape=(2, 2), of="item")
    )
    df = create_local_df(
        spark, [(0, [[9], [0], [9, 0, 0]])], "item BIGINT, sessions ARRAY<ARRAY<INT>>"
    )
    candidate_key, *history_keys = (
        FeatureEncoder.fit(df, spec).encode(df, []).first()[KEYS_COL]
    )
    assert candidate_key != 0 and history_keys == [
        candidate_key,
        0,
        candidate_key,
        candidate_key,
    ]


def test_initial_values_are_normally_distributed_and_deterministic_per_key():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    initializer = RandomNormalInitializer((0.01, 0.01, 0.0), seed=1)
    values = initializer(keys)
    assert (
        values.std(axis=0) == pytest.approx([0.01, 0.01, 0], rel=0.02)
        and abs(values.mean()) < 1e-4
    )
    assert abs(np.corrcoef(values[:, 0], values[:, 1])[0, 1]) < 0.02
    assert np.array_equal(initializer(keys[7:9]), values[7:9])


def create_shared_key_df(spark):
    return spark.range(4000).selectExpr(
        "id", f"array(xxhash64(id % 50), xxhash64(-1 - id)) AS {KEYS_COL}"
    )


def test_bundled_blocks_match_unbundled_sums_and_store_one_row_per_shard(spark, large):
    update_rule = UpdateRule(
        np.add, RandomNormalInitializer((1.0, 1.0), seed=0), width=2, totals=1
    )

    def compute_update(block, vectors):
        keys = distinct_keys(block)
        return BlockUpdate(
            keys,
            np.sin(vectors.take(keys, update_rule.start) * len(block)),
            np.array([len(block)]),
        )

    tables = []
    for session, key_bytes in ((spark, 0), (large, 64)):
        with Blocks(
            create_shared_key_df(session),
            ["id"],
            4000,
            block_rows=20,
            key_bytes=key_bytes,
        ) as blocks:
            vectors = VectorStore.for_training([blocks], update_rule)
            for _ in range(2):
                vectors, totals = vectors.step(blocks, compute_update, update_rule)
        assert totals.tolist() == [4000]
        tables.append(sorted(vectors.table().collect()))
    assert tables[0] == tables[1] and len(tables[0]) == 4050
    assert (
        blocks.bundles < blocks.count
        and vectors._rows.count() == spark.sparkContext.defaultParallelism
    )


def test_bundle_size_respects_memory_limit(spark):
    blocks = Blocks(
        create_shared_key_df(spark),
        ["id"],
        4000,
        block_rows=20,
        key_bytes=BUNDLE_BYTES.default // 100,
    )
    assert 2 <= blocks.count / blocks.bundles <= 3


def test_scoring_reuses_cached_blocks(examples):
    examples = examples.withColumn("split", expr("IF(id = 1, NULL, split)"))
    with Trainer.of(
        examples, ["id"], SPEC, replace(SHORT_SCHEDULE, epochs=1)
    ) as trainer:
        model, _ = trainer.fit(MODEL)
        scores_df = trainer.scores(model)
        assert get_executed_plan(scores_df).count("InMemoryTableScan") == 2
        assert_rows_equal(
            scores_df, rows_of(model.score(examples, ["id"], ["split", "label"]))
        )
