import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from clickloom.operators import encoding, profile
from clickloom.operators.scaling import FeatureMoments, QuantileBinner
from clickloom.queries import features
from clickloom.sources.tables import create_local_df, table_path
from tests.helpers import assert_rows_equal, rows_of


def column(spark, values, data_type="DOUBLE"):
    return create_local_df(spark, enumerate(values), f"id INT, x {data_type}")


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([0, 0, 0, 0, 0, 1, 2, 3, 4, 10, 20], [0, 0, 0, 0, 0, 0, 1, 2, 3, 4, 5]),
        ([0] * 8 + [1] * 3, [0] * 11),
        ([3.5], [0]),
        ([None, math.nan, 0.0], [0, 0, 0]),
        ([1.0, math.nextafter(1.0, 2)], [0, 9]),
        ([-1e308, 1e308], [0, 9]),
    ],
    ids=[
        "ties",
        "two values",
        "one row",
        "missing",
        "no double between",
        "widest range",
    ],
)
def test_decile_bins_use_exact_edges(spark, values, bins):
    df = column(spark, values)
    assert_rows_equal(
        QuantileBinner.fit(df, ["x"]).transform(df, ["id"]), enumerate(bins)
    )


def test_constant_feature_scales_to_zero_despite_rounding_error(spark):
    df = spark.range(7).selectExpr("array(0.1D, double(id)) AS x")
    scaled_df = df.selectExpr(FeatureMoments.fit(df, "x", 2).scaled("x", centre=True))
    assert_rows_equal(
        scaled_df, [([0.0, (n - 3) / np.std(range(7), ddof=1)],) for n in range(7)]
    )


def test_merged_batch_summaries_match_summary_of_union(spark):
    batches = [[1e9 + 1, 1e9 + 2], [], [None, math.nan], [1e9 + 3, 1e9 + 4, math.nan]]
    summaries = [
        row
        for batch in batches
        for row in rows_of(profile.summarize(column(spark, batch), ["x"]))
    ]
    merged_df = profile.merge_summaries(
        create_local_df(spark, summaries, profile.SUMMARY_SCHEMA)
    )
    assert_rows_equal(
        merged_df, [("x", 4, 3, 1e9 + 2.5, math.sqrt(1.25), 1e9 + 1, 1e9 + 4)]
    )


def test_one_hot_encode_ignores_or_rejects_unseen_categories(spark):
    vocabulary = encoding.build_one_hot_vocabulary(column(spark, [10, 2], "INT"), ["x"])
    new_df = column(spark, [2, 10, 3], "INT")
    assert_rows_equal(
        encoding.one_hot_encode(new_df, "id", ["x"], vocabulary),
        [(0, [0], 2), (1, [1], 2), (2, [], 2)],
    )
    with pytest.raises(SparkRuntimeException, match="unseen category in row 2"):
        encoding.one_hot_encode(
            new_df, "id", ["x"], vocabulary, ignore_unseen=False
        ).collect()


def test_hash_buckets_depend_only_on_category_and_are_evenly_distributed(
    spark, small_tables
):
    encoded = (
        features.hash_encode(spark, small_tables)
        .drop("request_id")
        .distinct()
        .toPandas()
    )
    num_buckets = features.HASH_BUCKETS
    num_categories = encoded.category.nunique()
    assert ((encoded.masked_bucket == 0) == encoded.category.isin(["0", "0.0"])).all()
    for bucket_col in ("bucket", "masked_bucket"):
        assert encoded[bucket_col].between(0, num_buckets - 1).all()
        assert (encoded.groupby("category")[bucket_col].nunique() == 1).all()
        assert encoded[bucket_col].nunique() >= 0.98 * num_buckets * (
            1 - math.exp(-num_categories / num_buckets)
        )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_approx_cardinalities_are_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    ads_pdf = pd.read_parquet(table_path(data_dir, "display_ads"))
    rows = features.approx_field_cardinalities(spark, data_dir).collect()
    assert len(rows) == 26
    for row in rows:
        assert row.estimate == pytest.approx(
            ads_pdf[row.field].fillna("-1").nunique(), rel=0.03
        )
        assert row.n_missing == ads_pdf[row.field].isna().sum()
        assert row.one_hot_width == sum(other.estimate for other in rows)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_approx_decile_edges_have_bounded_rank_error(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    ads_pdf = pd.read_parquet(table_path(data_dir, "display_ads"))
    rows = features.approx_decile_edges(spark, data_dir).collect()
    assert len(rows) == 13 * 9
    for field, decile, edge in rows:
        values = ads_pdf[field].fillna(0)
        assert (values == edge).any()
        assert (values < edge).sum() <= (decile / 10 + 0.001) * len(ads_pdf) + 1
        assert (values <= edge).sum() >= (decile / 10 - 0.001) * len(ads_pdf) - 1
