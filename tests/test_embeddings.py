import numpy as np
import pytest

from clickloom.fields import FeatureSpec, Field
from clickloom.operators.embeddings import (
    EmbeddingTable,
    FieldEmbeddings,
    attention_pool,
)
from clickloom.operators.encoding import hash_encode
from clickloom.queries import embeddings, histories
from clickloom.sources.tables import create_local_df
from tests.helpers import assert_rows_equal, plain_sigmoid, rows_of, run_sql


@pytest.fixture
def table(spark) -> EmbeddingTable:
    vectors = [(1, [1.0, 2.0]), (2, [3.0, 4.0]), (3, [-1.0, -2.0]), (4, [-3.0, -4.0])]
    return EmbeddingTable(
        create_local_df(spark, vectors, "id BIGINT, vector ARRAY<DOUBLE>"), 2
    )


def test_second_order_interactions_and_k_max_pooling_match_known_values(spark, table):
    df = create_local_df(
        spark, [(0, 1, 2, 0.5)], "key INT, a BIGINT, b BIGINT, x DOUBLE"
    )
    field_embeddings = FieldEmbeddings.embed(
        df, "key", FeatureSpec.of("ab", "x"), table, {"x": [10.0, 12.0]}
    )
    assert_rows_equal(field_embeddings.second_order(), [(0, 23.0, 44.0, 67.0)])
    assert_rows_equal(field_embeddings.largest(2), [(0, 0, 5.0, 3.0), (0, 1, 6.0, 4.0)])


@pytest.mark.parametrize(
    ("combiner", "places", "pooled"),
    [("sum", 3, [-4, -6]), ("max", 3, [0, 0]), ("max", 2, [-1, -2])],
)
def test_padding_counts_as_zero_in_pooling(spark, table, combiner, places, pooled):
    df = create_local_df(spark, [(0, [3, 0, None, 4])], "key INT, ids ARRAY<BIGINT>")
    spec = FeatureSpec([Field("ids", "multi", shape=(places,), combiner=combiner)])
    assert_rows_equal(
        FieldEmbeddings.embed(df, "key", spec, table, {}).by_field(),
        [(0, 0, "ids", pooled)],
    )


def test_hashed_fields_look_up_embeddings_by_bucket(spark):
    table = EmbeddingTable(spark.range(10).selectExpr("id", "array(double(id))"), 1)
    df = spark.range(1, 30).selectExpr(
        "id", "string(id) AS single", "array(0, id) AS several"
    )
    spec = FeatureSpec.of(["single"], buckets=10).plus(
        Field("several", "multi", 10, (2,), "sum")
    )
    actual_df = FieldEmbeddings.embed(df, "id", spec, table, {}).rows.selectExpr(
        "id", "e0[0]", "e1[0]"
    )
    assert_rows_equal(
        actual_df,
        rows_of(
            hash_encode(df, "id", ["single"], 10).selectExpr(
                "id", "bucket", "bucket AS again"
            )
        ),
    )


def test_score_raises_on_missing_feature_columns(spark, odd_tables):
    with pytest.raises(ValueError, match="no columns"):
        embeddings.load_pretrained_fm(spark, odd_tables).score(spark.range(1), "id")


def test_normalised_attention_returns_softmax_weights(spark, table):
    df = create_local_df(
        spark,
        [(0, 1, [1, 2]), (1, 1, []), (2, 1, None)],
        "key INT, shown BIGINT, past ARRAY<BIGINT>",
    )
    first_component_layers = [(np.eye(8)[:, 2:3], 5.0)]
    weights = np.exp([1, 3]) / np.exp([1, 3]).sum()
    assert_rows_equal(
        attention_pool(
            df, "key", "shown", "past", 2, table, first_component_layers, normalize=True
        ),
        [
            (0, list(weights), list(weights @ [[1, 2], [3, 4]])),
            (1, [], [0, 0]),
            (2, [], [0, 0]),
        ],
    )


@pytest.mark.parametrize("session", ["spark", "large"])
def test_attention_pool_matches_reference_implementation(request, session, odd_tables):
    vectors = dict(
        rows_of(run_sql(odd_tables, "SELECT feature_id, vec FROM field_vectors"))
    )
    w1, w2, w3 = (
        np.array(
            [
                [np.sin(i * j + layer) / 4 for j in range(1, units + 1)]
                for i in range(1, input_dim + 1)
            ]
        )
        for layer, input_dim, units in ((1, 32, 80), (2, 80, 40), (3, 40, 1))
    )
    impressions_sql = f"""
        SELECT DISTINCT impression_id, item_id, hist_items[:hist_len]
        FROM ({histories.CLICK_HISTORIES_SQL}) JOIN shop_impressions USING (impression_id)
    """
    expected = []
    for impression_id, item_id, history in rows_of(
        run_sql(odd_tables, impressions_sql)
    ):
        q, *history_vectors = (
            np.array(vectors.get(feature_id, [0.0] * 8))
            for feature_id in (item_id, *history)
        )
        pooled = np.zeros(8)
        for k in history_vectors:
            pooled += k * (
                plain_sigmoid(
                    plain_sigmoid(np.concatenate([q, k, q - k, q * k]) @ w1) @ w2
                )
                @ w3
            )
        expected.append((impression_id, len(history), *pooled))
    assert_rows_equal(
        embeddings.attention_pool(request.getfixturevalue(session), odd_tables),
        expected,
    )
