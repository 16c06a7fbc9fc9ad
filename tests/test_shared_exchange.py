"""End-to-end tests that row packing, hot-key vectors and combined updates do not change model scores."""

import pytest

from clickloom.fields import FeatureSpec
from clickloom.jobs.click_models import split_labelled_examples, prepare_trainer
from clickloom.models.neural import architectures as models
from clickloom.models.neural.training import Schedule, Trainer
from clickloom.session import BUNDLE_BYTES, EXCHANGE_BYTES
from tests.helpers import assert_rows_equal, rows_of, create_session_with_conf

SCHEDULE = Schedule(epochs=2)
CASES = {
    "wide_deep": (models.WideDeep(hidden_units=(4,)), FeatureSpec.of("ab", "c")),
    "nfm": (models.NFM(hidden_units=(4,)), FeatureSpec.of("ab", "c")),
    "regression": (
        models.DeepFM(hidden_units=(4,), task="regression"),
        FeatureSpec.of("ab"),
    ),
    "hashed": (models.DeepFM(hidden_units=(4,)), FeatureSpec.of("ab", buckets=20)),
}


def examples(spark):
    df = spark.range(300).selectExpr(
        "id", "int(id % 3 = 0) AS label", "id % 6 AS a", "id AS b", "sin(id) AS c"
    )
    return split_labelled_examples(df, ["id"])


@pytest.mark.parametrize("case", CASES)
def test_large_table_exchange_preserves_scores(spark, case):
    architecture, spec = CASES[case]
    with Trainer.of(examples(spark), ["id"], spec, SCHEDULE) as trainer:
        expected = rows_of(trainer.scores(trainer.fit(architecture)[0]))
    large_session = create_session_with_conf(
        spark, {EXCHANGE_BYTES.key: 0, BUNDLE_BYTES.key: 0}
    )
    with prepare_trainer(
        examples(large_session), ["id"], spec, [architecture], SCHEDULE
    ) as trainer:
        model, _ = trainer.fit(architecture)
        assert_rows_equal(trainer.scores(model), expected)
    assert (
        len(getattr(model.vectors, "_shared", model.vectors)._hot.value.vectors.keys)
        >= 6
    )
