"""Compare every query that can be expressed in SQL with its reference SQL."""

import pytest

from clickloom.queries import (
    classifiers,
    companies,
    embeddings,
    evaluation,
    features,
    histories,
    ingestion,
    recommendations,
    streams,
)
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.page_file_ingest: ingestion.PARSED_PAGES_SQL,
    ingestion.cover_file_ingest: ingestion.PARSED_PLOTS_SQL,
    ingestion.bike_file_ingest: ingestion.PARSED_RENTALS_SQL,
    ingestion.quota_file_ingest: ingestion.PARSED_QUOTAS_SQL,
    ingestion.pair_file_ingest: ingestion.PARSED_PAIRS_SQL,
    ingestion.display_extract_job: ingestion.LOG_EXTRACTS_SQL,
    ingestion.click_csv_profile: ingestion.COLUMN_TYPES_SQL,
    features.stats_with_missing: features.DENSE_SUMMARY_SQL,
    features.table_profile: features.COLUMN_PROFILE_SQL,
    features.feature_spec: features.FIELD_DESCRIPTIONS_SQL,
    features.fill_missing: features.FILLED_LOG_SQL,
    features.category_dictionary: features.CATEGORY_CODES_SQL,
    features.label_encode: features.LABEL_ENCODED_LOG_SQL,
    features.one_hot_encode: features.ONE_HOT_POSITIONS_SQL,
    features.min_max_scale: features.SCALED_LOG_SQL,
    features.quantile_bin: features.DECILE_BINS_SQL,
    features.head_rows: features.FIRST_ROWS_SQL,
    features.weighted_split: features.WEIGHTED_SPLIT_SQL,
    companies.brand_companies: companies.COMPANIES_PER_BRAND_SQL,
    companies.company_brands: companies.BRANDS_PER_COMPANY_SQL,
    companies.name_tokens: companies.NAME_TOKENS_SQL,
    companies.term_frequencies: companies.TERM_FREQUENCIES_SQL,
    companies.drop_rare_tokens: companies.COMMON_WORDS_SQL,
    companies.bag_of_words: companies.DOCUMENT_TERMS_SQL,
    companies.brand_match_features: companies.DESIGN_MATRIX_SQL,
    classifiers.page_scaled_features: classifiers.SCALED_PAGE_FEATURES_SQL,
    classifiers.naive_bayes_model: classifiers.BAYES_PARAMETERS_SQL,
    recommendations.rating_counts: recommendations.RATING_COUNTS_SQL,
    recommendations.top_items_per_user: recommendations.TOP_ITEMS_SQL,
    recommendations.top_users_per_item: recommendations.TOP_USERS_SQL,
    recommendations.predict_rating: recommendations.PAIR_PREDICTIONS_SQL,
    histories.multi_value_field: histories.LATEST_MOVIES_SQL,
    histories.behaviour_history: histories.CLICK_HISTORIES_SQL,
    histories.session_history: histories.SESSION_HISTORIES_SQL,
    embeddings.embed_fields: embeddings.FIELD_VECTORS_SQL,
    embeddings.pool_sequence: embeddings.POOLED_TAGS_SQL,
    embeddings.linear_score: embeddings.LINEAR_TERMS_SQL,
    embeddings.second_order_features: embeddings.BI_INTERACTION_SQL,
    embeddings.field_pair_features: embeddings.PAIR_PRODUCTS_SQL,
    embeddings.kmax_pool: embeddings.TOP_K_VALUES_SQL,
    embeddings.fm_score_table: embeddings.FM_SCORES_SQL,
    evaluation.roc_auc: evaluation.ROC_AUC_SQL,
    evaluation.hard_label_auc: evaluation.BINARY_OUTCOMES_SQL,
    evaluation.log_loss: evaluation.LOG_LOSS_SQL,
    evaluation.pr_curve: evaluation.PRECISION_RECALL_SQL,
    evaluation.threshold_coverage: evaluation.FULL_RECALL_COVERAGE_SQL,
    evaluation.accuracy: evaluation.ACCURACY_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.rmse: evaluation.RMSE_SQL,
    streams.stream_score_impressions: embeddings.FM_SCORES_SQL,
    streams.stream_stats_with_missing: features.DENSE_SUMMARY_SQL,
    streams.stream_user_history: streams.LATEST_CLICKS_SQL,
    streams.stream_daily_log_loss: streams.DAILY_LOG_LOSS_SQL,
}

# Queries that split groups into slices or switch execution strategy on large tables.
SIZE_DEPENDENT_QUERIES = [
    ingestion.bike_file_ingest,
    features.label_encode,
    features.one_hot_encode,
    features.quantile_bin,
    companies.brand_companies,
    companies.term_frequencies,
    companies.drop_rare_tokens,
    companies.bag_of_words,
    companies.brand_match_features,
    recommendations.top_items_per_user,
    recommendations.predict_rating,
    histories.behaviour_history,
    histories.session_history,
    embeddings.embed_fields,
    embeddings.pool_sequence,
    evaluation.roc_auc,
    evaluation.pr_curve,
    evaluation.threshold_coverage,
    streams.stream_score_impressions,
]

parametrize_queries = pytest.mark.parametrize("query", SQL_BY_QUERY)


@parametrize_queries
def test_matches_sql_on_typical_tables(query, result_of, spark, tiny_tables):
    assert_matches_sql(result_of(spark, tiny_tables), tiny_tables, SQL_BY_QUERY[query])


@parametrize_queries
def test_matches_sql_on_edge_cases(query, result_of, spark, odd_tables):
    assert_matches_sql(result_of(spark, odd_tables), odd_tables, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_table_strategy_matches_sql_on_edge_cases(
    query, result_of, large, odd_tables
):
    assert_matches_sql(result_of(large, odd_tables), odd_tables, SQL_BY_QUERY[query])
