"""Brand matching and quota prediction from unsegmented company names (written without spaces)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from clickloom.jobs.ingest import get_valid_records
from clickloom.models.counted import FactorizationMachine, LogisticModels
from clickloom.operators import metrics, text
from clickloom.operators.grouping import distinct_members, list_members
from clickloom.operators.splits import assign_folds, holdout_split
from clickloom.plans.fitting import meanwhile
from clickloom.plans.lookup import lookup_join
from clickloom.plans.ordering import add_row_numbers
from clickloom.plans.storage import materialize
from clickloom.sources.output import Output
from clickloom.sources.records import parse_pairs, parse_quotas


def companies_per_brand(pairs: DataFrame) -> DataFrame:
    return list_members(pairs, "brand", "company", "line_id").withColumnRenamed(
        "n_members", "n_companies"
    )


def brands_per_company(pairs: DataFrame) -> DataFrame:
    return distinct_members(pairs, "company", "brand", "line_id").toDF(
        "company", "brands", "n_brands"
    )


def tokenize_company_names(pairs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the company name's ``tokens``, excluding brackets and legal suffixes, and their lowercased ``words``."""
    tokenized = text.tokenize(pairs, "line_id", "company", lexicon)
    filtered = tokenized.withColumn(
        "tokens", expr(text.remove_tokens_expr("tokens", text.STOP_TOKENS))
    )
    return materialize(
        filtered.withColumn(
            "words", expr(text.extract_words_expr("array_join(tokens, ' ')"))
        )
    )


def build_design_matrix(pairs: DataFrame) -> DataFrame:
    """Build a sparse matrix from :func:`tokenize_company_names` output: word counts, then a one-hot brand."""
    word_counts = text.term_counts(pairs, ["line_id", "label"], "words")
    word_counts = word_counts.selectExpr(
        "line_id", "label", "term AS feature", "int(n) AS n", "'word' AS kind"
    )
    entries = word_counts.unionByName(
        pairs.selectExpr(
            "line_id", "label", "brand AS feature", "1 AS n", "'brand' AS kind"
        )
    )
    indexed = lookup_join(
        entries,
        materialize(build_feature_index(pairs)),
        ["kind", "feature"],
        costly_rows=True,
    )
    return indexed.select("line_id", "position", "kind", "feature", "n", "label")


def build_feature_index(pairs: DataFrame) -> DataFrame:
    """Return ``(kind, feature, position)`` rows with words first and then brands, each sorted by code point."""
    words = pairs.selectExpr("'word' AS kind", "explode(words) AS feature")
    features = words.union(pairs.selectExpr("'brand'", "brand")).distinct()
    return add_row_numbers(features, [desc("kind"), "feature"], "position")


def match_brands(lines: DataFrame, lexicon: DataFrame, output: Output) -> DataFrame:
    """Score every brand-company pair with a factorization machine, and evaluate it on a 20% holdout set."""
    pairs = tokenize_company_names(
        get_valid_records(parse_pairs(lines), output), lexicon
    )

    def write_summaries() -> None:
        output.write("brand_companies", companies_per_brand(pairs))
        output.write("company_brands", brands_per_company(pairs))
        output.write("token_counts", text.term_frequencies(pairs))
        output.write("vocabulary", build_feature_index(pairs))

    # Words never contain a colon, so prefixed brand features cannot collide with word features.
    examples = holdout_split(pairs, ["line_id"], validation=0).selectExpr(
        "line_id",
        "brand",
        "company",
        "split",
        "label",
        "array_append(words, concat('brand:', brand)) AS features",
    )
    with meanwhile(output.spark, write_summaries):
        model = FactorizationMachine.fit(examples.filter("split = 'train'"), "line_id")
    output.report(
        "train_error",
        [
            {"epoch": epoch, "mse": mse}
            for epoch, mse in enumerate(model.train_errors, 1)
        ],
    )
    scores = output.write("scores", model.score(examples, "line_id"))

    test_df = scores.filter("split = 'test'").withColumnRenamed("score", "prediction")
    output.report("test_auc", metrics.roc_auc(test_df))
    curve = output.write("precision_recall", metrics.pr_curve(test_df))
    output.report(
        "coverage",
        curve.selectExpr("min(threshold) AS threshold", "max(coverage) AS coverage"),
    )
    return scores


def cross_validate_quotas(
    lines: DataFrame, lexicon: DataFrame, output: Output, num_folds: int = 3
) -> DataFrame:
    """Predict from a company's name whether it has a quota, and return the out-of-fold predictions."""
    quotas = get_valid_records(parse_quotas(lines), output).selectExpr(
        "line_id", "company", "flag AS label"
    )
    tokenized = materialize(text.tokenize(quotas, "line_id", "company", lexicon))
    words_expr = text.extract_words_expr("array_join(kept, ' ')")
    filtered = text.drop_rare_tokens(
        assign_folds(tokenized, ["line_id"], num_folds), "line_id"
    )
    examples = materialize(
        filtered.selectExpr(
            "line_id", "company", "label", "fold", f"{words_expr} AS features"
        )
    )

    def write_summaries() -> None:
        output.write("token_counts", text.term_frequencies(tokenized))
        output.write("vocabulary", text.vocabulary(examples, "features"))

    with meanwhile(output.spark, write_summaries):
        scored = LogisticModels.fit(examples, "line_id", num_folds).probabilities(
            examples, "line_id"
        )
    predictions = (
        materialize(scored)
        .selectExpr("*", "posexplode(probabilities) AS (left_out, probability)")
        .selectExpr("* EXCEPT (probabilities)", "int(probability > 0.5) AS prediction")
    )
    output.report(
        "train_accuracy",
        metrics.accuracy(predictions.filter("fold != left_out"), ["left_out"]),
    )
    out_of_fold = output.write(
        "predictions", predictions.filter("fold = left_out").drop("left_out")
    )
    output.report("fold_outcomes", metrics.binary_outcomes(out_of_fold, ["fold"]))
    return out_of_fold
