"""Queries that run the corpus operators on a directory of Parquet tables, as functions of ``(spark, sf_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad

from clickloom.llm.corpus import held_out, read_corpus
from clickloom.llm.decontamination import flag_contamination
from clickloom.llm.divergence import apply_rules, fit_reference_distributions
from clickloom.llm.language_id import LanguageIdentifier
from clickloom.llm.line_templates import Boilerplate
from clickloom.llm.packing import pack_documents
from clickloom.llm.quality_classifier import QualityClassifier
from clickloom.llm.simhash import find_near_duplicates
from clickloom.llm.tokens import BroadcastTokenizer
from clickloom.llm.warc import WarcArchive
from clickloom.plans.storage import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"


def divergence_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word counts, divergences from its language's reference distributions, and keep flag."""
    docs = read_corpus(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return apply_rules(docs, fit_reference_distributions(docs)).drop("text", "lang")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its near-duplicate component (Hamming distance <= 4)."""
    components_df = find_near_duplicates(
        read_corpus(spark, sf_dir, "documents"), shingle_words=4, max_distance=4
    )
    return components_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's calibrated quality probability, from a model trained without the held-out labels."""
    docs = read_corpus(spark, sf_dir, "documents")
    model = QualityClassifier.fit(
        docs, read_corpus(spark, sf_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each document piece."""
    return pack_documents(
        read_corpus(spark, sf_dir, "documents"),
        BroadcastTokenizer.load(spark, PACKING_TOKENIZER),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to a WARC archive with deduplicated payloads and read back each page's record metadata."""
    archive = WarcArchive.write(
        read_corpus(spark, sf_dir, "pages"), new_scratch_path(spark, "archive").path
    )
    pages_df = archive.pages(payloads=False)
    return pages_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


PAGE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""


def identified_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language, from a model trained without the held-out documents."""
    docs = read_corpus(spark, sf_dir, "documents")
    predictions_df = LanguageIdentifier.fit(docs.filter(~held_out())).identify(docs)
    return predictions_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and best match location."""
    flagged_df = flag_contamination(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "benchmark")
    )
    summary_df = flagged_df.selectExpr(
        "doc_id", "contaminated", "size(leaks) AS n_items", "get(leaks, 0) AS best"
    )
    return summary_df.select("doc_id", "contaminated", "n_items", "best.*")


def template_free_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines whose templates recur across documents, and return each cleaned text with its dropped line count."""
    cleaned_df = Boilerplate.find(
        read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    ).remove()
    return cleaned_df.selectExpr(
        "doc_id", "n_lines", "size(dropped_lines) AS n_dropped", "text"
    )
