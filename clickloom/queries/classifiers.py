"""Queries for decision trees, linear models and hyperparameter tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.values import clip_at_zero
from clickloom.jobs import pages, tabular
from clickloom.jobs.click_logs import fit_binned_logistic
from clickloom.models.linear import ClassSums, SGDConfig, run_sgd
from clickloom.operators.encoding import CategoryIndexer
from clickloom.operators.scaling import FeatureMoments, filled_array_expr
from clickloom.plans.lookup import lookup_join
from clickloom.plans.storage import materialize, spread
from clickloom.queries.features import DISPLAY_SPEC
from clickloom.queries.ingestion import PARSED_PAGES_SQL, PARSED_PLOTS_SQL
from clickloom.sources.output import Output
from clickloom.sources.records import (
    PAGE_FEATURE_COLUMNS,
    PLOT_FEATURE_COLUMNS,
    parse_pages,
    parse_plots,
    records,
)
from clickloom.sources.tables import DISPLAY_DENSE_COLUMNS, read_table, create_local_df

_TREE_PARAMS_SCHEMA = "impurity STRING, max_depth INT, max_bins INT"
_TREE_METRICS_SCHEMA = (
    "positives BIGINT, negatives BIGINT, true_pos BIGINT, true_neg BIGINT, auc DOUBLE"
)
_TEST_METRICS_SCHEMA = "auc DOUBLE, is_best BOOLEAN, test_auc DOUBLE"


def _read_page_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "page_lines"))


def page_scaled_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each labelled page's features in three forms: raw, standardised, and clipped and scaled for naive Bayes."""
    labelled_df = records(
        parse_pages(_read_page_lines(spark, sf_dir).filter("file_name = 'train'"))
    )
    labelled_df = materialize(labelled_df.select("line_id", "category", "measures"))
    indexer = CategoryIndexer.fit(labelled_df, "category")
    features_df = labelled_df.selectExpr(
        "line_id",
        "measures AS raw",
        f"transform(measures, x -> {clip_at_zero('x')}) clamped",
    )
    standardized = FeatureMoments.fit(
        features_df, "raw", len(PAGE_FEATURE_COLUMNS)
    ).scaled("raw", centre=True)
    unit_variance = FeatureMoments.fit(
        features_df, "clamped", len(PAGE_FEATURE_COLUMNS)
    ).scaled("clamped", centre=False)
    numeric_df = (
        features_df.selectExpr(
            "line_id",
            "raw",
            f"{standardized} AS standardized",
            f"{unit_variance} AS unit_variance",
        )
        .selectExpr(
            "line_id",
            "posexplode(arrays_zip(raw, standardized, unit_variance)) AS (place, cell)",
        )
        .selectExpr("line_id", f"place + {indexer.width} AS position", "cell.*")
    )
    positions_df = labelled_df.selectExpr(
        "line_id",
        "category AS own",
        f"explode(sequence(0, {indexer.width - 1})) position",
    )
    one_hot_df = lookup_join(positions_df, indexer.table, ["position"]).selectExpr(
        "line_id",
        "position",
        "double(category = own) AS raw",
        "coalesce(try_divide(raw - mean, deviation), 0D) AS standardized",
        "coalesce(try_divide(raw, deviation), 0D) AS unit_variance",
    )
    return one_hot_df.unionByName(numeric_df)


SCALED_PAGE_FEATURES_SQL = f"""
WITH pages AS (SELECT * FROM ({PARSED_PAGES_SQL}) WHERE status = 'ok' AND file_name = 'train'),
vectors AS (
    SELECT line_id, list_concat([(known = category)::DOUBLE FOR known IN categories], [{", ".join(PAGE_FEATURE_COLUMNS)}]) AS x
    FROM (SELECT *, (SELECT list(DISTINCT category ORDER BY category) FROM pages) AS categories FROM pages)),
cells AS (SELECT line_id, unnest(range(len(x)))::INT AS position, unnest(x) AS raw FROM vectors)
SELECT *, IF(min(raw) OVER w = max(raw) OVER w, 0, (raw - avg(raw) OVER w) / stddev_samp(raw) OVER w) AS standardized,
       IF(greatest(min(raw) OVER w, 0) = greatest(max(raw) OVER w, 0), 0,
          greatest(raw, 0) / stddev_samp(greatest(raw, 0)) OVER w) AS unit_variance
FROM cells WINDOW w AS (PARTITION BY position)
"""


def page_tree_predict_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every labelled and unlabelled page as ephemeral or evergreen with a decision tree."""
    return pages.predict_pages(
        _read_page_lines(spark, sf_dir), Output.fresh(spark, "page-verdicts")
    )


def _with_class_counts(trial: dict) -> dict:
    counts = {
        name: trial[name] or 0
        for name in ("true_pos", "false_pos", "true_neg", "false_neg")
    }
    positives = counts["true_pos"] + counts["false_neg"]
    negatives = counts["true_neg"] + counts["false_pos"]
    return trial | counts | {"positives": positives, "negatives": negatives}


def page_tree_tune_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return validation metrics for 72 decision trees trained on the pages, with the best one flagged."""
    output = Output.fresh(spark, "page-trees")
    search = pages.tune_page_classifier(_read_page_lines(spark, sf_dir), "tree", output)
    n_train = output.read_report("split_sizes")[0]["train"]
    rows = (
        _with_class_counts(trial) | {"n_train": n_train} for trial in search.leaderboard
    )
    return create_local_df(
        spark,
        rows,
        f"trial INT, {_TREE_PARAMS_SCHEMA}, n_train BIGINT, {_TREE_METRICS_SCHEMA}, is_best BOOLEAN",
    )


def page_tree_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return validation metrics for the pages, varying one decision tree hyperparameter at a time."""
    search = pages.sweep_tree_params(
        _read_page_lines(spark, sf_dir), Output.fresh(spark, "page-sweep")
    )
    rows = map(_with_class_counts, search.leaderboard)
    return create_local_df(
        spark,
        rows,
        f"trial INT, swept STRING, {_TREE_PARAMS_SCHEMA}, {_TREE_METRICS_SCHEMA}",
    )


def _build_leaderboard(
    spark: SparkSession, sf_dir: str, family: str, params_schema: str
) -> DataFrame:
    search = pages.tune_page_classifier(
        _read_page_lines(spark, sf_dir), family, Output.fresh(spark, "page-tuning")
    )
    return create_local_df(
        spark, search.leaderboard, f"trial INT, {params_schema}, {_TEST_METRICS_SCHEMA}"
    )


def page_logistic_tune_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation AUC of 36 mini-batch logistic regression models and the test AUC of the best."""
    return _build_leaderboard(
        spark, sf_dir, "logistic", "iterations INT, step_size DOUBLE, fraction DOUBLE"
    )


def page_svm_tune_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation AUC of 60 linear SVMs and the test AUC of the best."""
    return _build_leaderboard(
        spark, sf_dir, "svm", "iterations INT, step_size DOUBLE, penalty DOUBLE"
    )


def page_bayes_tune_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation AUC of 11 naive Bayes models and the test AUC of the best."""
    return _build_leaderboard(spark, sf_dir, "bayes", "smoothing DOUBLE")


def page_winner_score_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every page, labelled or not, with the best model of each family after saving and reloading it."""
    lines_df = _read_page_lines(spark, sf_dir)
    output = Output.fresh(spark, "page-winners")
    return pages.classify_pages(
        lines_df, pages.ensure_best_models(lines_df, output), output
    )


def cover_tree_tune_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the cover type of every forest plot with the best of eight decision trees."""
    return tabular.classify_cover(
        spread(read_table(spark, sf_dir, "cover_lines")), Output.fresh(spark, "cover")
    )


def bike_tree_tune_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict hourly bike rentals with the best of 36 regression trees."""
    return tabular.predict_rentals(
        spread(read_table(spark, sf_dir, "bike_lines")), Output.fresh(spark, "rentals")
    )


def binned_logistic_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each labelled display row's click probability with logistic regression on decile-binned dense fields."""
    log_df = read_table(spark, sf_dir, "display_ads")
    return fit_binned_logistic(
        log_df, "line_id", DISPLAY_SPEC, Output.fresh(spark, "binned-logistic")
    )


def logistic_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return regularised logistic regression weights for the standardised dense fields after each of 15 gradient steps."""
    labelled_df = read_table(spark, sf_dir, "display_ads").filter("label IS NOT NULL")
    labelled_df = spread(labelled_df.select("line_id", "label", *DISPLAY_DENSE_COLUMNS))
    n_features = len(DISPLAY_DENSE_COLUMNS)
    raw_expr = filled_array_expr(DISPLAY_DENSE_COLUMNS)
    scaled_expr = FeatureMoments.fit(labelled_df, raw_expr, n_features).scaled(
        raw_expr, centre=True
    )
    train_df = labelled_df.selectExpr("line_id", "label", f"{scaled_expr} AS features")
    steps = enumerate(
        run_sgd(
            train_df,
            "line_id",
            n_features,
            "logistic",
            [SGDConfig(step_size=10.0)],
            steps=15,
        ),
        1,
    )
    rows = [
        (step, *field_weight)
        for step, weights in steps
        for field_weight in zip(DISPLAY_DENSE_COLUMNS, weights[0])
    ]
    return create_local_df(spark, rows, "step INT, field STRING, weight DOUBLE")


def naive_bayes_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the log priors and log likelihoods of a multinomial naive Bayes model of forest cover type."""
    plots_df = records(parse_plots(spread(read_table(spark, sf_dir, "cover_lines"))))
    class_sums = ClassSums.of(
        plots_df.withColumnRenamed("measures", "features"), len(PLOT_FEATURE_COLUMNS)
    )
    model = class_sums.naive_bayes(smoothing=1.0)
    rows = (
        (label, position, count, log_prior, log_likelihood)
        for label, count, log_prior, log_likelihoods in zip(
            class_sums.labels, class_sums.counts, model.intercepts, model.weights
        )
        for position, log_likelihood in enumerate(log_likelihoods, 1)
    )
    return create_local_df(
        spark,
        rows,
        "label INT, position INT, n_label BIGINT, log_prior DOUBLE, log_likelihood DOUBLE",
    )


BAYES_PARAMETERS_SQL = f"""
WITH sums AS (
    SELECT label, position, count(*) AS n_label, sum(x) + 1 AS smoothed
    FROM (
        SELECT label, unnest(range(1, {len(PLOT_FEATURE_COLUMNS) + 1}))::INT AS position,
               unnest([{", ".join(PLOT_FEATURE_COLUMNS)}]) AS x
        FROM ({PARSED_PLOTS_SQL}) WHERE status = 'ok')
    GROUP BY label, position)
SELECT label, position, n_label, ln((n_label + 1) / sum(n_label + 1) OVER (PARTITION BY position)) AS log_prior,
       ln(smoothed / sum(smoothed) OVER (PARTITION BY label)) AS log_likelihood
FROM sums
"""
