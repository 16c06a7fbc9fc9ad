"""End-to-end CLI tests for every job, using text files exported from the test tables."""

import shlex
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pytest

from clickloom.cli import main
from clickloom.queries import ingestion
from clickloom.sources.output import Output
from clickloom.sources.tables import table_path
from tests.helpers import assert_rows_equal, rows_of, run_sql

PAGES_ARGS = "--train {files}/train --score {files}/score"
SHOP_ARGS = "--input {tables}/shop_impressions.parquet --epochs 1"
IMPRESSIONS_SQL = (
    "(SELECT DISTINCT impression_id, shown_at, clicked FROM shop_impressions)"
)


def records(columns: str, parsed_sql: str, condition: str = "status = 'ok'") -> str:
    return f"SELECT {columns} FROM ({parsed_sql}) WHERE {condition}"


# Maps each command to (output name, expressions to select from that output, SQL for the expected rows).
COMMANDS = {
    f"ingest-pages {PAGES_ARGS}": (
        "records",
        "url, f3, label",
        records("url, f3, label", ingestion.PARSED_PAGES_SQL),
    ),
    "ingest-records rentals --input {files}/town_0000": (
        "records",
        "hr, label",
        records(
            "hr, label",
            ingestion.PARSED_RENTALS_SQL,
            "status = 'ok' AND file_name = 'town_0000'",
        ),
    ),
    f"predict-pages {PAGES_ARGS}": (
        "verdicts",
        "url, label, prediction BETWEEN 0 AND 1",
        records("url, label, true", ingestion.PARSED_PAGES_SQL),
    ),
    f"score-page-winners {PAGES_ARGS} --families bayes": (
        "verdicts",
        "family, url, label, prediction BETWEEN 0 AND 1",
        records("'bayes', url, label, true", ingestion.PARSED_PAGES_SQL),
    ),
    "tune-pages bayes --train {files}/train": (
        "trials",
        "count(auc), count_if(is_best)",
        "SELECT 11, 1",
    ),
    "classify-cover --input {files}/cover": (
        "predictions",
        "label, prediction BETWEEN 0 AND 6",
        records("label, true", ingestion.PARSED_PLOTS_SQL),
    ),
    "predict-rentals --input {files}/town_0000": (
        "predictions",
        "label, prediction >= 0",
        records(
            "label, true",
            ingestion.PARSED_RENTALS_SQL,
            "status = 'ok' AND file_name = 'town_0000'",
        ),
    ),
    "match-brands --input {files}/pairs --lexicon {files}/words": (
        "scores",
        "brand, company, label, abs(score) < 9",
        records("brand, company, label, true", ingestion.PARSED_PAIRS_SQL),
    ),
    "classify-quotas --input {files}/quotas --lexicon {files}/words": (
        "predictions",
        "company, label, probability BETWEEN 0 AND 1",
        records("company, flag, true", ingestion.PARSED_QUOTAS_SQL),
    ),
    "extract-logs --train {files}/labelled.tsv --test {files}/unlabelled.tsv --train-rows 50": (
        "train",
        "label, c1, c3",
        "SELECT label, c1, c3 FROM display_ads WHERE label IS NOT NULL ORDER BY line_id LIMIT 50",
    ),
    "profile-log --input {files}/mobile.csv": (
        "columns",
        "column_name",
        "SELECT column_name FROM (DESCRIBE mobile_ads)",
    ),
    "binned-logistic --input {files}/display.csv --epochs 2": (
        "learning_curve",
        "epoch, train_loss < ln(2)",
        "VALUES (1, true), (2, true)",
    ),
    "train-clicks --input {files}/display.csv --model mlr --epochs 1 --merges 2 --resumable": (
        "losses",
        "epoch, n_train + n_validation",
        "SELECT 1, count(label) * 4 // 5 FROM display_ads",
    ),
    "train-clicks --input {files}/shop.csv --key id --time shown_at --lists 'tags:6:max:;' --model fnn --epochs 1": (
        "fields",
        "field, role, vocabulary > 1",
        "VALUES ('slot_id', 'sparse', true), ('tags', 'multi', true)",
    ),
    "compare-models --input {files}/display.csv --models fnn dcn --epochs 1": (
        "comparison",
        "model, auc BETWEEN 0 AND 1",
        "VALUES ('fnn', true), ('dcn', true)",
    ),
    f"model-behaviour {SHOP_ARGS}": (
        "scores",
        "impression_id, label, score BETWEEN 0 AND 1",
        f"SELECT impression_id, clicked, true FROM {IMPRESSIONS_SQL}",
    ),
    f"score-behaviour {SHOP_ARGS} --models dsin": (
        "scores",
        "impression_id, label, score BETWEEN 0 AND 1",
        f"""SELECT impression_id, clicked, true FROM {IMPRESSIONS_SQL}
            QUALIFY row_number() OVER (ORDER BY shown_at, impression_id) > count(*) OVER () * 4 // 5""",
    ),
    "run-query streams.stream_user_history --tables {tables}": (
        "result",
        "user_id",
        "SELECT DISTINCT user_id FROM shop_impressions WHERE clicked = 1 AND user_id IS NOT NULL",
    ),
}
# Intentionally malformed input lines.
BAD_LINES = ["junk", "1\tx\t3", "\t2\t3"]


@pytest.fixture(scope="module")
def files(tmp_path_factory, tiny_tables):
    input_dir = tmp_path_factory.mktemp("files")

    def load_table(name: str) -> pd.DataFrame:
        return pd.read_parquet(table_path(tiny_tables, name), dtype_backend="pyarrow")

    for name in ("page_lines", "cover_lines", "bike_lines", "company_lines"):
        for file_name, lines in (
            load_table(name).sort_values("line_id").groupby("file_name").line
        ):
            (input_dir / file_name).write_text(
                "".join(f"{line}\n" for line in lines), encoding="utf-8"
            )
    (input_dir / "words").write_text(
        "\n".join(load_table("lexicon").word), encoding="utf-8"
    )
    movies_pdf = load_table("movies").dropna(subset="title")
    movie_lines = "".join(
        f"{movie.movie_id}|{movie.title}|x\n" for movie in movies_pdf.itertuples()
    )
    duplicate_lines = "".join(
        f"{movie_id}|Listed again\n" for movie_id in movies_pdf.movie_id
    )
    (input_dir / "movies").write_text(movie_lines + duplicate_lines, encoding="utf-8")
    display_pdf = (
        load_table("display_ads").sort_values("line_id").drop(columns="line_id")
    )
    tsv_options = {"sep": "\t", "header": False, "index": False, "mode": "a"}
    for name in ("ratings", "labelled.tsv"):
        (input_dir / name).write_text("".join(f"{line}\n" for line in BAD_LINES))
    shop_sql = "SELECT impression_id AS id, shown_at, slot_id, array_to_string(tag_ids, ';') AS tags, clicked AS label"
    run_sql(tiny_tables, f"{shop_sql} FROM shop_impressions").to_pandas().to_csv(
        input_dir / "shop.csv", index=False
    )
    load_table("movie_ratings").to_csv(input_dir / "ratings", **tsv_options)
    display_pdf.dropna(subset="label").to_csv(input_dir / "labelled.tsv", **tsv_options)
    display_pdf[display_pdf.label.isna()].drop(columns="label").to_csv(
        input_dir / "unlabelled.tsv", **tsv_options
    )
    display_pdf.to_csv(input_dir / "display.csv", index=False)
    load_table("mobile_ads").to_csv(input_dir / "mobile.csv", index=False)
    load_table("mobile_ads").drop(columns="click").to_csv(
        input_dir / "new_mobile.csv", index=False
    )
    return input_dir


@pytest.fixture(scope="module")
def runs(spark, files, tiny_tables, tmp_path_factory):
    def run_job(command: str, output_dir: str) -> Output:
        main(
            [
                *shlex.split(command.format(files=files, tables=tiny_tables)),
                "--output",
                output_dir,
            ]
        )
        return Output(spark, output_dir)

    with ThreadPoolExecutor(4) as pool:
        return {
            command: pool.submit(
                run_job, command, str(tmp_path_factory.mktemp("output"))
            )
            for command in COMMANDS
        }


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_job_writes_expected_output(spark, tiny_tables, runs, command):
    output, (name, expressions, expected_sql) = (
        runs[command].result(),
        COMMANDS[command],
    )
    report_path = Path(output.path(name), "report.json")
    result_df = (
        spark.read.json(str(report_path)) if report_path.exists() else output.read(name)
    )
    assert_rows_equal(
        result_df.selectExpr(*expressions.split(", ")),
        rows_of(run_sql(tiny_tables, expected_sql)),
    )


def wait_for_output(runs, prefix: str) -> Output:
    return next(
        future for command, future in runs.items() if command.startswith(prefix)
    ).result()


def test_bad_log_lines_are_quarantined(runs):
    train_output = wait_for_output(runs, "extract-logs").within("train_lines")
    assert_rows_equal(train_output.read("quarantine").select("line"), zip(BAD_LINES))


def test_saved_page_model_scores_without_training_data(runs, files, output):
    model_dir = wait_for_output(runs, "tune-pages").folder / "model"
    main(
        shlex.split(
            f"score-pages --score {files}/score --model {model_dir.path} --output {output.folder.path}"
        )
    )
    expected_df = (
        wait_for_output(runs, "score-page-winners")
        .read("verdicts")
        .where("split = 'score'")
    )
    assert_rows_equal(
        output.read("verdicts").drop("family", "line_id"),
        rows_of(expected_df.drop("family", "line_id")),
    )


def test_saved_click_model_scores_file_stream(runs, tiny_tables, output):
    model_dir = wait_for_output(runs, "train-clicks").folder / "model"
    input_glob = table_path(tiny_tables, "{display_ads}")
    main(
        shlex.split(
            f"stream-clicks --input {input_glob} --model {model_dir.path} --output {output.folder.path}"
        )
    )
    expected = rows_of(run_sql(tiny_tables, "SELECT line_id, true FROM display_ads"))
    scores_df = output.spark.read.parquet(output.path("scores"))
    assert_rows_equal(
        scores_df.selectExpr("line_id", "score BETWEEN 0 AND 1"), expected
    )


def test_saved_recommender_serves_user_and_movie_queries(files, output):
    input_args = f"--ratings {files}/ratings --movies {files}/movies"
    main(shlex.split(f"recommend-movies {input_args} --output {output.folder.path}"))
    top_row = (
        output.read("recommendations").where("rank = 1 AND title IS NOT NULL").first()
    )
    assert output.within("ratings").read_report("line_counts")[0]["bad"] == len(
        BAD_LINES
    )
    assert output.read("recommendations").where("title = 'Listed again'").isEmpty()
    query_args = f"--model {output.folder.path}/model --user {top_row.user_id} --movie {top_row.movie_id}"
    main(shlex.split(f"ask-recommender {query_args} --output {output.folder.path}"))
    assert output.read_report("prediction")[0]["prediction"] == pytest.approx(
        top_row.score
    )
    assert output.read_report("best_movies")[0]["item_id"] == top_row.movie_id
    assert [row["rank"] for row in output.read_report("best_users")] == [1, 2, 3, 4, 5]


def test_saved_click_model_scores_unlabelled_file(files, output):
    train_output = output.within("first")
    score_output = output.within("later")
    column_args = "--key request_id --label click"
    model_args = """--model deepfm --parameters '{"hidden_units": [8]}' --buckets 50 --epochs 1"""
    main(
        shlex.split(
            f"train-clicks --input {files}/mobile.csv {column_args} {model_args} --output {train_output.folder.path}"
        )
    )
    load_args = f"--model {train_output.folder.path}/model"
    main(
        shlex.split(
            f"score-clicks --input {files}/new_mobile.csv {column_args} {load_args} --output {score_output.folder.path}"
        )
    )
    assert_rows_equal(
        score_output.read("scores"),
        rows_of(train_output.read("scores").select("request_id", "score")),
    )
    assert len(train_output.read_report("fields")) == 22
