import threading

from clickloom.fields import FeatureSpec
from clickloom.jobs import click_models
from clickloom.models.neural.architectures import FNN, DeepFM
from clickloom.models.neural.training import Schedule, Trainer
from clickloom.sources.output import Output
from tests.helpers import assert_rows_equal, rows_of


def test_compare_models_trains_concurrently_and_matches_standalone_scores(
    large, tmp_path, monkeypatch
):
    log_df = large.range(300).selectExpr(
        "id", "int(id % 3 = 0) AS label", "id % 6 AS a", "id DIV 2 AS b"
    )
    spec = FeatureSpec.of("ab")
    config = Schedule(epochs=1, least_blocks=2)
    output = Output(large, str(tmp_path))
    models = {"fnn": FNN(hidden_units=(4,)), "deepfm": DeepFM(hidden_units=(4,))}
    with Trainer.of(
        click_models.split_labelled_examples(log_df, ["id"]), ["id"], spec, config
    ) as trainer:
        standalone_scores = rows_of(
            trainer.scores(trainer.fit(models["deepfm"])[0], "test")
        )
    barrier = threading.Barrier(len(models), timeout=60)
    original_fit = Trainer.fit

    def fit_after_barrier(trainer, architecture):
        barrier.wait()
        return original_fit(trainer, architecture)

    monkeypatch.setattr(Trainer, "fit", fit_after_barrier)
    leaderboard = click_models.compare_models(
        log_df, ["id"], spec, models, output, config
    )
    assert {row["model"] for row in leaderboard} == set(models) and all(
        row["seconds_per_epoch"] > 0 for row in leaderboard
    )
    assert_rows_equal(output.within("test_scores").read("deepfm"), standalone_scores)
