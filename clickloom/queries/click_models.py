"""Neural CTR model queries on the three click logs. Unless noted, each returns a score for every labelled row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from clickloom.fields import FeatureSpec, Field
from clickloom.jobs import click_models as jobs
from clickloom.jobs import shoppers
from clickloom.models.neural import architectures as models
from clickloom.models.neural import supplied
from clickloom.models.neural.architectures import Architecture
from clickloom.plans.storage import ScratchTable, materialize, spread
from clickloom.queries.features import DISPLAY_SPEC, MOBILE_SPEC
from clickloom.sources.output import Output
from clickloom.sources.tables import MOBILE_SPARSE_COLUMNS, read_table, create_local_df
from clickloom.sources.text import ListColumn, read_click_log, write_csv

TAGS = ListColumn("tags", length=6, combiner="mean", separator="|")
HASHED_FIELD_BUCKETS = 10_000
_DISPLAY_KEY = ("line_id",)
_MOBILE_KEY = ("request_id",)


def _read_display_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "display_ads")


def _read_mobile_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "mobile_ads").withColumnRenamed("click", "label")


def _create_output(spark: SparkSession) -> Output:
    return Output.fresh(spark, "click-model")


def _run_on_display_log(
    spark: SparkSession, sf_dir: str, architecture: Architecture
) -> DataFrame:
    examples = jobs.split_labelled_examples(
        _read_display_log(spark, sf_dir), _DISPLAY_KEY
    )
    return jobs.train_and_score(
        examples, _DISPLAY_KEY, DISPLAY_SPEC, architecture, _create_output(spark)
    )


def _run_on_mobile_log(
    spark: SparkSession,
    sf_dir: str,
    architecture: Architecture,
    spec: FeatureSpec = MOBILE_SPEC,
) -> DataFrame:
    examples = jobs.split_labelled_examples(
        _read_mobile_log(spark, sf_dir), _MOBILE_KEY
    )
    return jobs.train_and_score(
        examples, _MOBILE_KEY, spec, architecture, _create_output(spark)
    )


def _run_on_shop_log(
    spark: SparkSession,
    sf_dir: str,
    architecture: Architecture,
    sample_negatives: bool = False,
) -> DataFrame:
    log_df = read_table(spark, sf_dir, "shop_impressions")
    return shoppers.model_behaviour(
        log_df, architecture, _create_output(spark), sample_negatives=sample_negatives
    )


def display_ctr_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the end-to-end CTR job with FGCNN on the dense and sparse fields of the display log."""
    return jobs.model_click_log(
        _read_display_log(spark, sf_dir),
        _DISPLAY_KEY,
        DISPLAY_SPEC,
        models.FGCNN(),
        _create_output(spark),
    )


def mobile_ctr_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the end-to-end CTR job on the all-categorical mobile log, using every column except the ID and label."""
    log_df = _read_mobile_log(spark, sf_dir)
    spec = FeatureSpec.infer(log_df.schema, exclude=[*_MOBILE_KEY, "label"])
    return jobs.model_click_log(
        log_df, _MOBILE_KEY, spec, models.FGCNN(), _create_output(spark)
    )


def ctr_wide_deep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score Wide & Deep (a linear model plus a deep network) on the display log."""
    return _run_on_display_log(spark, sf_dir, models.WideDeep())


def ctr_deepfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score DeepFM (a factorization machine and a deep network with shared embeddings) on the display log."""
    return _run_on_display_log(spark, sf_dir, models.DeepFM())


def ctr_nfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score a neural factorization machine (NFM) on the display log."""
    return _run_on_display_log(spark, sf_dir, models.NFM())


def ctr_dcn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score a Deep & Cross Network (DCN) with per-field embedding dimensions on the display log."""
    return _run_on_display_log(spark, sf_dir, models.DCN())


def ctr_nffm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score a field-aware neural factorization machine (NFFM) on the display log."""
    return _run_on_display_log(spark, sf_dir, models.NFFM())


def ctr_mlr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score MLR (a mixture of four logistic regressions) on the display log."""
    return _run_on_display_log(spark, sf_dir, models.MLR())


def ctr_fnn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score FNN (a feed-forward network with a linear term) on the mobile log."""
    return _run_on_mobile_log(spark, sf_dir, models.FNN())


def ctr_afm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score an attentional factorization machine (AFM) on the mobile log."""
    return _run_on_mobile_log(spark, sf_dir, models.AFM())


def ctr_pnn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score a product-based neural network (PNN) on the mobile log."""
    return _run_on_mobile_log(spark, sf_dir, models.PNN())


def ctr_xdeepfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score xDeepFM (a compressed interaction network plus a deep network) on the mobile log."""
    return _run_on_mobile_log(spark, sf_dir, models.XDeepFM())


def ctr_autoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score AutoInt (self-attention across fields) on the mobile log."""
    return _run_on_mobile_log(spark, sf_dir, models.AutoInt())


def ctr_ccpm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score a convolutional click prediction model (CCPM) on the mobile log."""
    return _run_on_mobile_log(spark, sf_dir, models.CCPM())


def ctr_hashed_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score DeepFM on the mobile log, hashing every field into 10,000 buckets to bound the model size."""
    return _run_on_mobile_log(
        spark,
        sf_dir,
        models.DeepFM(),
        FeatureSpec.of(MOBILE_SPARSE_COLUMNS, buckets=HASHED_FIELD_BUCKETS),
    )


def ctr_din(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score DIN (attention over each user's click history) on the shop log."""
    return _run_on_shop_log(spark, sf_dir, models.DIN())


def ctr_dien(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score DIEN (two recurrent layers over each user's click history) on the shop log."""
    return _run_on_shop_log(spark, sf_dir, models.DIEN())


def ctr_dien_auxiliary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score DIEN on the shop log, with an attention-gated GRU and an auxiliary loss on negative samples."""
    return _run_on_shop_log(
        spark, sf_dir, models.DIEN(recurrence="AUGRU"), sample_negatives=True
    )


def ctr_dsin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score DSIN (attention within and recurrence across each user's past sessions) on the shop log."""
    return _run_on_shop_log(spark, sf_dir, models.DSIN())


def ctr_training_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training and validation loss after each epoch of a resumable training run."""
    log_df = _read_display_log(spark, sf_dir)
    epochs = jobs.train_resumably(
        log_df, _DISPLAY_KEY, DISPLAY_SPEC, models.DeepFM(), _create_output(spark)
    )
    schema = "epoch INT, n_train BIGINT, n_validation BIGINT, train_loss DOUBLE, validation_loss DOUBLE"
    return create_local_df(spark, (epoch._asdict() for epoch in epochs), schema)


def ctr_score_unlabelled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the full display log, including unlabelled rows, with a saved and reloaded model."""
    log_df = spread(_read_display_log(spark, sf_dir))
    return jobs.score_unlabelled(
        log_df, _DISPLAY_KEY, DISPLAY_SPEC, models.DeepFM(), _create_output(spark)
    )


def ctr_model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank ten architectures by test AUC on the same split of the mobile log."""
    architectures = {
        name: models.build_architecture(name) for name in jobs.COMPARED_ARCHITECTURES
    }
    rows = jobs.compare_models(
        _read_mobile_log(spark, sf_dir),
        _MOBILE_KEY,
        MOBILE_SPEC,
        architectures,
        _create_output(spark),
    )
    return create_local_df(
        spark, rows, "model STRING, n_train BIGINT, n_test BIGINT, auc DOUBLE, rank INT"
    )


def behaviour_score_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the most recent 20% of impressions with three saved behaviour models that were trained without them."""
    log_df = read_table(spark, sf_dir, "shop_impressions")
    output = _create_output(spark)
    architectures = {
        name: models.build_architecture(name) for name in shoppers.BEHAVIOUR_MODELS
    }
    return shoppers.score_new_impressions(
        log_df, shoppers.save_behaviour_models(log_df, architectures, output), output
    )


def multi_value_ctr_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and score DeepFM on a CSV export of the shop log, mean-pooling each impression's tag embeddings."""
    output = _create_output(spark)
    export_df = read_table(spark, sf_dir, "shop_impressions").select(
        "impression_id",
        col("shown_at").cast("string"),
        *shoppers.ID_FIELDS,
        array_join(col("tag_ids").cast("array<string>"), TAGS.separator, "").alias(
            TAGS.name
        ),
        "discount",
        "clicked",
    )
    csv_files = write_csv(output, "log", export_df)
    log_df = read_click_log(
        spark, csv_files, "clicked", "discount", "impression_id", [TAGS], "shown_at"
    )
    log_df = materialize(
        log_df.withColumn("impression_id", col("impression_id").cast("bigint")).fillna(
            "0"
        )
    )
    spec = FeatureSpec.of(shoppers.ID_FIELDS).plus(
        Field("discount", "dense", scaled=False), TAGS.field
    )
    scores_df = jobs.model_click_log(
        log_df, ["impression_id"], spec, models.DeepFM(), output, time="shown_at"
    )
    # The job deduplicates its own input. Repartition the tags by the join key so distinct and join share one shuffle.
    tags_df = (
        log_df.select("impression_id", TAGS.name)
        .repartition("impression_id")
        .distinct()
    )
    return scores_df.join(tags_df, "impression_id").select(
        "impression_id", "split", "label", TAGS.name, "score"
    )


def neural_score_given_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ``(model, row_id, score)`` from 16 pretrained models: 13 on the display log and 3 on the shop log."""
    layers_df = read_table(spark, sf_dir, "model_layers")
    display_df = spread(_read_display_log(spark, sf_dir))
    embeddings_df = ScratchTable(
        supplied.latest_entries(read_table(spark, sf_dir, "model_embeddings")),
        "entries",
    ).rows
    impressions_df = materialize(
        shoppers.distinct_impressions(read_table(spark, sf_dir, "shop_impressions"))
    )
    specs = {
        name: shoppers.spec_for(models.build_architecture(name))
        for name in shoppers.BEHAVIOUR_MODELS
    }
    histories_by_spec = {
        spec: materialize(shoppers.with_histories(impressions_df, spec))
        for spec in set(specs.values())
    }

    def score_with_model(name: str) -> DataFrame:
        if spec := specs.get(name):
            model = supplied.import_behaviour_model(
                name, layers_df, read_table(spark, sf_dir, "field_vectors"), spec
            )
            scores_df = model.score(histories_by_spec[spec], ["impression_id"])
        else:
            model = supplied.import_field_model(
                name, layers_df, embeddings_df, DISPLAY_SPEC
            )
            scores_df = model.score(display_df, _DISPLAY_KEY)
        # Materialize the scores so this model's weights can be released before the next model is loaded.
        scores_table = ScratchTable(
            scores_df.select(lit(name), "*").toDF("model", "row_id", "score"), "scores"
        )
        model.vectors.release()
        return scores_table.rows

    return reduce(DataFrame.union, map(score_with_model, models.ARCHITECTURES))
