import pytest
from pyspark.sql.functions import lit, upper

from clickloom.llm.bloom import split_by_bloom_filter
from clickloom.llm.corpus import text_hash_key, join_results
from tests.helpers import assert_rows_equal
from tests.llm.samples import create_documents_df

# Skewed input: a third of the rows share the same text.
ROWS = [
    *((n, f"text {n if n % 3 else 0}") for n in range(300)),
    (None, None),
    (1, "text 1"),
    (300, ""),
]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(50_000), spark.range(0, 50_000, 10), "xxhash64(id)"
    )
    candidate_ids, unmatched_ids = (
        df.toArrow()["id"].to_pylist() for df in (candidates_df, unmatched_df)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(50_000))
    assert set(range(0, 50_000, 10)) <= set(candidate_ids) and len(candidate_ids) < 5050


@pytest.mark.parametrize("listed", [0, 10, 300], ids=["none", "rare", "common"])
def test_joins_results_too_large_to_broadcast(large, listed):
    texts = [f"text {n}" for n in range(listed)]
    results_df = create_documents_df(large, enumerate(texts)).select(
        text_hash_key().alias("key"), upper("text").alias("found")
    )
    joined_df = join_results(
        create_documents_df(large, ROWS), text_hash_key(), results_df
    )
    expected = [
        (doc_id, text, "theirs", text.upper() if text in texts else None)
        for doc_id, text in ROWS
    ]
    assert_rows_equal(
        joined_df.selectExpr("row.doc_id", "row.text", "row.found AS own", "found"),
        expected,
    )


def test_unmatched_rows_are_not_shuffled_when_results_are_sparse(large):
    docs_df = large.range(0, 600, numPartitions=3).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    results_df = docs_df.where("doc_id % 50 = 0").select(
        text_hash_key().alias("key"), lit(True).alias("found")
    )
    joined_df = join_results(docs_df, text_hash_key(), results_df).selectExpr(
        "row.doc_id", "found", "spark_partition_id() AS task"
    )
    unmatched_pdf = joined_df.toPandas().query("found.isna()")
    assert len(unmatched_pdf) == 588 and unmatched_pdf.groupby(
        unmatched_pdf.doc_id // 200
    ).task.nunique().tolist() == [1, 1, 1]
