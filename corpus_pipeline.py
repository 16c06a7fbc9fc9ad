"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All
stages except the last preserve the input columns, including extra ones, and return empty output for empty input.
Stages that process text in Python lower the session's Arrow batch size to ``spark.clickloom.textBatchBytes``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clickloom.llm.corpus import configure_arrow_batch_size, held_out, read_corpus
from clickloom.llm.decontamination import drop_contaminated
from clickloom.llm.line_templates import Boilerplate
from clickloom.llm.packing import pack_documents
from clickloom.llm.quality_classifier import QualityClassifier
from clickloom.llm.queries import PACKING_TOKENIZER
from clickloom.llm.simhash import drop_near_duplicates
from clickloom.llm.tokens import BroadcastTokenizer
from clickloom.session import build_session
from clickloom.sources.output import Output


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a quality classifier score below 0.5, which includes null and empty texts.

    Without usable labels, all rows containing words are kept. Duplicate rows and null IDs are scored as usual.
    """
    configure_arrow_batch_size(spark)
    labels_df = read_corpus(spark, sf_dir, "labels").filter(~held_out())
    return QualityClassifier.fit(docs, labels_df).keep_good(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring line templates and recompute ``n_chars``. All rows are kept, and null texts remain null.

    Each template is kept in the first document that contains it. Otherwise, a page with many near-duplicates would
    be removed from the corpus entirely.
    """
    stripped_df = Boilerplate.find(docs).remove(keep_first=True, report=False)
    return stripped_df.withColumn("n_chars", length("text").cast("bigint"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicates, keeping the row with the smallest ID (nulls last) in each group.

    All texts without words, including nulls, form a single group.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item, regardless of ID. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences. A null or empty text yields a single EOS token."""
    configure_arrow_batch_size(spark)
    return pack_documents(docs, BroadcastTokenizer.load(spark, PACKING_TOKENIZER))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, keeping their results in a new folder under ``spark.checkpoint.dir``."""
    return run_pipeline(Output.fresh(spark, "corpus"), sf_dir)


def run_pipeline(output: Output, sf_dir: str) -> DataFrame:
    """Run each stage, write its output as Parquet under the stage name, and read it back for the next stage."""
    docs = read_corpus(output.spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write(name, stage(output.spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="a folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the result of every stage"
    )
    args = parser.parse_args(argv)
    run_pipeline(Output(build_session("corpus pipeline"), args.output), args.tables)


if __name__ == "__main__":
    main()
