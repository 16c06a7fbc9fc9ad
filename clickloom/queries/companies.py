"""Queries for text features of company names and documents, and the models trained on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from clickloom.jobs import companies
from clickloom.operators import text
from clickloom.plans.lookup import lookup_join
from clickloom.plans.storage import materialize, spread
from clickloom.queries.ingestion import (
    PARSED_PAIRS_SQL,
    PARSED_QUOTAS_SQL,
    read_company_file,
)
from clickloom.sources.output import Output
from clickloom.sources.records import parse_pairs, parse_quotas, records
from clickloom.sources.tables import read_table

_VALID_PAIRS_SQL = f"(SELECT * FROM ({PARSED_PAIRS_SQL}) WHERE status = 'ok')"
_VALID_QUOTAS_SQL = f"(SELECT * FROM ({PARSED_QUOTAS_SQL}) WHERE status = 'ok')"
_WORD_PATTERN_SQL = r"'[\p{L}\p{N}_]+'"
_TOKENS_CTE = f"""
WITH RECURSIVE names AS (
    SELECT line_id, 'pairs' AS file_name, company FROM {_VALID_PAIRS_SQL}
    UNION ALL
    SELECT line_id, 'quotas', company FROM {_VALID_QUOTAS_SQL}),
suffixes AS (
    SELECT line_id, file_name, start, company[start:] AS suffix
    FROM (SELECT *, unnest(range(1, length(company) + 1)) AS start FROM names)),
longest AS MATERIALIZED (
    SELECT line_id, file_name, start,
           coalesce(arg_max(word, length(word)), nullif(regexp_extract(suffix, '^[A-Za-z0-9]+'), ''), suffix[1])
           AS token
    FROM suffixes LEFT JOIN lexicon ON word[1] = suffix[1] AND starts_with(suffix, word)
    GROUP BY line_id, file_name, start, suffix),
tokens AS (
    SELECT *, 1 AS position FROM longest WHERE start = 1
    UNION ALL
    SELECT longest.*, position + 1
    FROM tokens JOIN longest
    ON longest.line_id = tokens.line_id AND longest.start = tokens.start + length(tokens.token))
"""


def _read_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return records(parse_pairs(read_company_file(spark, sf_dir, "pairs")))


def _read_quotas(spark: SparkSession, sf_dir: str) -> DataFrame:
    return records(parse_quotas(read_company_file(spark, sf_dir, "quotas")))


def _read_tokenized_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the company names from the pairs and quotas files and add a ``tokens`` column."""
    columns = ("line_id", "file_name", "company")
    names_df = (
        _read_pairs(spark, sf_dir)
        .select(*columns)
        .union(_read_quotas(spark, sf_dir).select(*columns))
    )
    return text.tokenize(
        names_df, "line_id", "company", read_table(spark, sf_dir, "lexicon")
    )


def brand_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each brand's companies in input order, including duplicates, with their count."""
    return companies.companies_per_brand(_read_pairs(spark, sf_dir))


COMPANIES_PER_BRAND_SQL = f"""
SELECT brand, row_number() OVER (PARTITION BY brand ORDER BY line_id) AS position, company,
       count(*) OVER (PARTITION BY brand) AS n_companies
FROM {_VALID_PAIRS_SQL}
"""


def company_brands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each company's distinct brands in order of first occurrence, with their count."""
    return companies.brands_per_company(_read_pairs(spark, sf_dir))


BRANDS_PER_COMPANY_SQL = f"""
SELECT company, list(brand ORDER BY first_line) AS brands, count(*) AS n_brands
FROM (SELECT company, brand, min(line_id) AS first_line FROM {_VALID_PAIRS_SQL} GROUP BY company, brand)
GROUP BY company
"""


def name_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize every company name and flag the stop tokens (brackets and legal suffixes)."""
    tokens_df = text.explode_tokens(_read_tokenized_names(spark, sf_dir), ["line_id"])
    return tokens_df.withColumn("is_stop", col("token").isin(*text.STOP_TOKENS))


NAME_TOKENS_SQL = f"{_TOKENS_CTE} SELECT line_id, position, token, token IN {text.STOP_TOKENS} AS is_stop FROM tokens"


def term_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each file's tokens by frequency. Stop tokens are excluded for the pairs file only."""
    filtered_tokens = expr(
        f"IF(file_name = 'pairs', {text.remove_tokens_expr('tokens', text.STOP_TOKENS)}, tokens)"
    )
    return text.term_frequencies(
        _read_tokenized_names(spark, sf_dir).withColumn("tokens", filtered_tokens),
        ["file_name"],
    )


TERM_FREQUENCIES_SQL = f"""
{_TOKENS_CTE}
SELECT file_name, token, count(*) AS n, row_number() OVER (PARTITION BY file_name ORDER BY n DESC, token) AS rank,
       count(*) OVER (PARTITION BY file_name) AS vocabulary_size
FROM tokens WHERE file_name = 'quotas' OR token NOT IN {text.STOP_TOKENS}
GROUP BY file_name, token
"""


def drop_rare_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quotas file's company names as space-separated tokens, dropping brackets and tokens that occur once."""
    tokenized_df = text.tokenize(
        _read_quotas(spark, sf_dir),
        "line_id",
        "company",
        read_table(spark, sf_dir, "lexicon"),
    )
    return text.drop_rare_tokens(
        materialize(tokenized_df.select("line_id", "tokens")),
        "line_id",
        2,
        text.BRACKETS,
    ).selectExpr(
        "line_id",
        "array_join(kept, ' ') AS kept_text",
        "array_size(kept) AS n_kept",
        "array_size(tokens) - array_size(kept) AS n_dropped",
    )


COMMON_WORDS_SQL = f"""
{_TOKENS_CTE}
SELECT line_id, coalesce(string_agg(token, ' ' ORDER BY position) FILTER (kept), '') AS kept_text,
       count_if(kept)::INT AS n_kept, count_if(NOT kept)::INT AS n_dropped
FROM (
    SELECT *, count(*) OVER (PARTITION BY token) >= 2 AND token NOT IN {text.BRACKETS} AS kept
    FROM tokens WHERE file_name = 'quotas')
GROUP BY line_id
"""


def bag_of_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sparse document-term matrix and write its alphabetically sorted vocabulary as a table."""
    documents_df = spread(read_table(spark, sf_dir, "documents"))
    words_expr = text.extract_words_expr("text")
    vocabulary_df = Output.fresh(spark, "words").write(
        "vocabulary", text.vocabulary(documents_df, words_expr)
    )
    indexed_df = lookup_join(
        text.term_counts(documents_df, ["doc_id"], words_expr),
        vocabulary_df,
        ["term"],
        costly_rows=True,
    )
    return indexed_df.select("doc_id", "term", "term_index", "n")


DOCUMENT_TERMS_SQL = f"""
SELECT doc_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, count(*) AS n
FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), {_WORD_PATTERN_SQL})) AS term FROM documents)
GROUP BY doc_id, term
"""


def brand_match_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sparse design matrix for brand matching: company name word counts, then the one-hot encoded brand."""
    lexicon_df = read_table(spark, sf_dir, "lexicon")
    return companies.build_design_matrix(
        companies.tokenize_company_names(_read_pairs(spark, sf_dir), lexicon_df)
    )


DESIGN_MATRIX_SQL = f"""
{_TOKENS_CTE},
features AS (
    SELECT line_id, 'word' AS kind, unnest(regexp_extract_all(lower(token), {_WORD_PATTERN_SQL})) AS feature
    FROM tokens WHERE file_name = 'pairs' AND token NOT IN {text.STOP_TOKENS}
    UNION ALL
    SELECT line_id, 'brand', brand FROM {_VALID_PAIRS_SQL})
SELECT line_id, dense_rank() OVER (ORDER BY kind = 'brand', feature) - 1 AS position, kind, feature,
       count(*)::INT AS n, label
FROM features JOIN {_VALID_PAIRS_SQL} USING (line_id)
GROUP BY line_id, kind, feature, label
"""


def brand_match_fm_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every brand-company pair with a factorization machine."""
    lines_df = read_company_file(spark, sf_dir, "pairs")
    lexicon_df = read_table(spark, sf_dir, "lexicon")
    return companies.match_brands(
        lines_df, lexicon_df, Output.fresh(spark, "brand-match")
    )


def company_quota_cv_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each company's cross-validated probability of having a quota."""
    lines_df = read_company_file(spark, sf_dir, "quotas")
    lexicon_df = read_table(spark, sf_dir, "lexicon")
    return companies.cross_validate_quotas(
        lines_df, lexicon_df, Output.fresh(spark, "quotas")
    )
