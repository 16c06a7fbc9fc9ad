"""Queries that compute features and scores for shop impressions from the pretrained ``field_vectors`` embeddings."""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clickloom.fields import FeatureSpec, Field
from clickloom.operators import embeddings, sequences
from clickloom.operators.embeddings import (
    FieldEmbeddings,
    PretrainedFactorizationMachine,
)
from clickloom.plans.storage import spread
from clickloom.queries import histories
from clickloom.sources.output import Output
from clickloom.sources.tables import VECTOR_DIM, read_table

KEY = "impression_id"
MAX_TAGS = 6
_ID_FIELDS = ("user", "item", "category", "brand", "slot")
_SPEC = FeatureSpec.of(_ID_FIELDS, ["discount"]).plus(
    Field("tags", "multi", shape=(MAX_TAGS,))
)
_VECTOR_COLUMNS = [f"vector[{dim}] AS v{dim}" for dim in range(VECTOR_DIM)]


def select_model_inputs(log_df: DataFrame) -> DataFrame:
    """Select the key and feature columns of an impression log, aliased to the names the pretrained model expects."""
    return log_df.selectExpr(
        KEY,
        *(f"{name}_id AS `{name}`" for name in _ID_FIELDS),
        "tag_ids AS tags",
        "discount",
    )


def load_pretrained_fm(
    spark: SparkSession, sf_dir: str
) -> PretrainedFactorizationMachine:
    discount_vector = [(dim + 1) / VECTOR_DIM for dim in range(VECTOR_DIM)]
    vectors_df = read_table(spark, sf_dir, "field_vectors")
    return PretrainedFactorizationMachine(
        _SPEC,
        vectors_df,
        VECTOR_DIM,
        -1.0,
        {"discount": 0.5},
        {"discount": discount_vector},
    )


def _read_impressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(
        select_model_inputs(read_table(spark, sf_dir, "shop_impressions"))
    ).distinct()


def _build_field_embeddings(spark: SparkSession, sf_dir: str) -> FieldEmbeddings:
    return load_pretrained_fm(spark, sf_dir).field_vectors(
        _read_impressions(spark, sf_dir), KEY
    )


# ``cells`` has one value per impression, field and dimension; dimension 8 holds the linear weight.
_EMBEDDINGS_CTE = """
WITH shown AS (
    SELECT DISTINCT *, [tag FOR tag IN coalesce(tag_ids, []) IF tag != 0][1:6] AS tags FROM shop_impressions),
by_dim AS (SELECT *, unnest(range(9))::INT AS dim FROM shown),
looked_up AS (
    SELECT impression_id, dim, place, len(tags) AS n_tags, coalesce(list_append(vec, weight)[dim + 1], 0) AS x
    FROM (
        SELECT *, unnest(range(11))::INT AS place,
               unnest(list_concat([user_id, item_id, category_id, brand_id, slot_id], tags)) AS feature_id
        FROM by_dim)
    LEFT JOIN field_vectors USING (feature_id)),
cells AS (
    SELECT impression_id, least(place, 5) AS field_no, dim, sum(IF(place < 5, x, x / (n_tags + 1e-8::DOUBLE))) AS x
    FROM looked_up GROUP BY ALL
    UNION ALL
    SELECT impression_id, 6, dim, IF(isfinite(discount), discount, 0) * IF(dim = 8, 0.5, (dim + 1) / 8) FROM by_dim),
products AS (
    SELECT impression_id, dim, sum(a.x * b.x) AS x
    FROM cells AS a JOIN cells AS b USING (impression_id, dim) WHERE a.field_no < b.field_no AND dim < 8 GROUP BY ALL)
"""


def _pivot_dimensions_sql(prefix: str) -> str:
    return ", ".join(
        f"coalesce(sum(x) FILTER (dim = {dim}), 0) AS {prefix}{dim}"
        for dim in range(VECTOR_DIM)
    )


def embed_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one embedding per impression and field: five ID lookups, the pooled tags and the scaled discount vector."""
    return (
        _build_field_embeddings(spark, sf_dir)
        .by_field()
        .selectExpr(KEY, "field_no", "field", *_VECTOR_COLUMNS)
    )


FIELD_VECTORS_SQL = f"""
{_EMBEDDINGS_CTE}
SELECT impression_id, field_no, {[*_ID_FIELDS, "tags", "discount"]}[field_no + 1] AS field, {_pivot_dimensions_sql("v")}
FROM cells GROUP BY impression_id, field_no
"""


def pool_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply masked sum, mean and max pooling to each impression's tag embeddings."""
    tags_df = spread(
        read_table(spark, sf_dir, "shop_impressions").select(KEY, "tag_ids")
    ).distinct()
    pooled_df = embeddings.pool_sequence(
        tags_df,
        KEY,
        "tag_ids",
        MAX_TAGS,
        load_pretrained_fm(spark, sf_dir).embeddings(),
    )
    return pooled_df.withColumnRenamed("n_ids", "n_tags")


POOLED_TAGS_SQL = f"""
{_EMBEDDINGS_CTE}
SELECT impression_id, dim, n_tags::INT AS n_tags, sum(x) AS sum_value, sum(x) / (n_tags + 1e-8::DOUBLE) AS mean_value,
       max(x) AS max_value
FROM looked_up WHERE place >= 5 AND dim < 8 GROUP BY impression_id, dim, n_tags
"""


def linear_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the pretrained model's first-order terms for each impression, broken down by field type."""
    weights = load_pretrained_fm(spark, sf_dir).field_weights(
        _read_impressions(spark, sf_dir), KEY
    )
    return weights.linear_terms(
        {"sparse_term": _ID_FIELDS, "tag_term": ["tags"], "dense_term": ["discount"]}
    )


LINEAR_TERMS_SQL = f"""
{_EMBEDDINGS_CTE}
SELECT impression_id, sum(x) FILTER (field_no < 5) AS sparse_term, sum(x) FILTER (field_no = 5) AS tag_term,
       sum(x) FILTER (field_no = 6) AS dense_term, sum(x) AS linear_logit
FROM cells WHERE dim = 8 GROUP BY impression_id
"""


def second_order_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each impression's bi-interaction vector and second-order factorization machine term."""
    return _build_field_embeddings(spark, sf_dir).second_order()


BI_INTERACTION_SQL = f"""
{_EMBEDDINGS_CTE} SELECT impression_id, {_pivot_dimensions_sql("b")}, sum(x) AS fm_term FROM products GROUP BY impression_id
"""


def field_pair_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute inner products and kernel products (with fixed cosine weights) for each impression's 21 field pairs."""
    pair_idx, row_idx, col_idx = np.indices(
        (math.comb(len(_SPEC.fields), 2), VECTOR_DIM, VECTOR_DIM)
    )
    kernels = np.cos(pair_idx + row_idx + 2 * col_idx)
    return _build_field_embeddings(spark, sf_dir).pair_products(
        kernels[:, 0, 0], kernels[:, :, 0], kernels
    )


PAIR_PRODUCTS_SQL = f"""
{_EMBEDDINGS_CTE},
vectors AS (SELECT impression_id, field_no, list(x ORDER BY dim) AS v FROM cells WHERE dim < 8 GROUP BY ALL)
SELECT impression_id, field_i, field_j, list_dot_product(vi, vj) AS inner_product,
       cos(p) * list_dot_product(vi, vj) AS kernel_num,
       list_sum([vi[a + 1] * vj[a + 1] * cos(p + a) FOR a IN range(8)]) AS kernel_vec,
       list_sum([vj[c // 8 + 1] * cos(p + c // 8 + 2 * (c % 8)) * vi[c % 8 + 1] FOR c IN range(64)]) AS kernel_mat
FROM (
    SELECT impression_id, i.field_no AS field_i, j.field_no AS field_j, i.v AS vi, j.v AS vj,
           row_number() OVER (PARTITION BY impression_id ORDER BY i.field_no, j.field_no) - 1 AS p
    FROM vectors AS i JOIN vectors AS j USING (impression_id) WHERE i.field_no < j.field_no)
"""


def kmax_pool(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three values across fields for each impression and embedding dimension (k-max pooling)."""
    return _build_field_embeddings(spark, sf_dir).largest(3)


TOP_K_VALUES_SQL = f"""
{_EMBEDDINGS_CTE}
SELECT impression_id, dim, falling[1] AS top1, falling[2] AS top2, falling[3] AS top3
FROM (SELECT impression_id, dim, list(x ORDER BY x DESC) AS falling FROM cells WHERE dim < 8 GROUP BY ALL)
"""


def fm_score_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every impression with the pretrained factorization machine and write the scores as a table."""
    scores_df = load_pretrained_fm(spark, sf_dir).score(
        _read_impressions(spark, sf_dir), KEY
    )
    return Output.fresh(spark, "machine-scores").write("scores", scores_df)


FM_SCORES_SQL = f"""
{_EMBEDDINGS_CTE}
SELECT impression_id, sum(x) - 1 AS logit, 1 / (1 + exp(1 - sum(x))) AS probability
FROM (SELECT impression_id, x FROM products UNION ALL SELECT impression_id, x FROM cells WHERE dim = 8)
GROUP BY impression_id
"""


def attention_pool(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pool each impression's click history into one vector, using an attention network with fixed sine weights."""
    layer_shapes = enumerate(itertools.pairwise((4 * VECTOR_DIM, 80, 40, 1)), 1)
    layers = [
        (np.sin(np.prod(np.indices(shape) + 1, axis=0) + depth) / 4, 0.0)
        for depth, shape in layer_shapes
    ]
    history_df = sequences.click_history(
        histories.read_impressions(spark, sf_dir), ["item_id"]
    )
    embedding_table = load_pretrained_fm(spark, sf_dir).embeddings()
    pooled_df = embeddings.attention_pool(
        history_df,
        KEY,
        "item_id",
        "history.item_id",
        sequences.HISTORY_LENGTH,
        embedding_table,
        layers,
    )
    return pooled_df.selectExpr(KEY, "array_size(scores) AS hist_len", *_VECTOR_COLUMNS)
