"""Command-line entry point for running jobs: ``python -m clickloom JOB ... --output FOLDER``."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by

from clickloom.fields import FeatureSpec
from clickloom.jobs import (
    click_logs,
    click_models,
    companies,
    movies,
    pages,
    shoppers,
    tabular,
)
from clickloom.jobs.ingest import get_valid_records, ingest
from clickloom.models.als import FactorModel
from clickloom.models.neural.architectures import ARCHITECTURES, build_architecture
from clickloom.models.neural.model import ClickModel
from clickloom.models.neural.training import Schedule
from clickloom.operators import profile
from clickloom.plans.storage import Location, spread
from clickloom.session import build_session
from clickloom.sources import records, text
from clickloom.sources.output import Output
from clickloom.sources.tables import DISPLAY_FIELDS_SCHEMA, SCHEMAS, create_local_df
from clickloom.streaming import jobs as streams
from clickloom.streaming.arrivals import read_parquet_stream

Arguments = argparse.Namespace
Option = tuple[str, dict]

_RECORD_PARSERS = {
    "plots": (records.parse_plots, records.PLOT_FEATURE_COLUMNS),
    "rentals": (records.parse_rentals, records.RENTAL_FEATURE_COLUMNS),
    "quotas": (records.parse_quotas, ()),
    "pairs": (records.parse_pairs, ()),
}
_RATING_SCHEMA = "user_id BIGINT NOT NULL, movie_id BIGINT NOT NULL, rating DOUBLE"
_MOVIE_SCHEMA = "movie_id BIGINT NOT NULL, title STRING"


def _path_option(flag: str, help_text: str) -> Option:
    return flag, {"required": True, "metavar": "PATH", "help": help_text}


def _option(flag: str, help_text: str, **kwargs) -> Option:
    return flag, {"help": help_text, **kwargs}


def _list_column(column_spec: str) -> text.ListColumn:
    name, length, *rest = column_spec.split(":", 3)
    return text.ListColumn(name, int(length), *rest)


_TRAIN_PAGES_OPTION = _path_option("--train", "quoted tab-separated pages with labels")
_SCORE_PAGES_OPTION = _path_option(
    "--score", "quoted tab-separated pages without labels"
)
_LEXICON_OPTION = _path_option("--lexicon", "the words to cut names into, one per line")
_TOP_OPTION = _option("--top", "matches to list", type=int, default=5)
_CLICK_LOG_OPTIONS = (
    _path_option("--input", "a comma-separated click log with a header"),
    _option(
        "--label", "the column that holds 1 for a click and 0 for none", default="label"
    ),
    _option("--key", "a unique id column; without one, rows are numbered as line_id"),
    _option(
        "--dense",
        "a pattern for the names of the numeric columns",
        default="[iI][0-9]+",
    ),
    _option(
        "--lists",
        "columns that list ids, each as NAME:LENGTH[:sum|mean|max[:SEPARATOR]]",
        type=_list_column,
        nargs="+",
        default=(),
    ),
    _option(
        "--time", "a timestamp column that is no field; train-clicks then splits by it"
    ),
)
_IMPRESSIONS_OPTION = _path_option("--input", "Parquet files of shop impressions")
_BUCKETS_OPTION = _option(
    "--buckets", "hash each sparse field into this many buckets", type=int
)
_SCHEDULE_OPTIONS = (
    _option(
        "--epochs", "passes over the train rows", type=int, default=Schedule.epochs
    ),
    _option(
        "--batch-size", "rows per Adam step", type=int, default=Schedule.batch_size
    ),
    _option(
        "--learning-rate", "Adam's rate", type=float, default=Schedule.learning_rate
    ),
    _option(
        "--merges",
        "times per epoch that the blocks are averaged",
        type=int,
        default=Schedule.merges_per_epoch,
    ),
)
_PARAMETERS_OPTION = _option(
    "--parameters",
    "the architecture's parameters as a JSON object",
    type=json.loads,
    default={},
)

_commands: dict[str, tuple[Callable, Sequence[Option]]] = {}


def _register_command(*options: Option) -> Callable:
    """Register a ``(spark, args, output)`` function as a subcommand named after it, with its docstring as help text."""

    def register(handler: Callable) -> Callable:
        _commands[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


@_register_command(_TRAIN_PAGES_OPTION, _SCORE_PAGES_OPTION)
def ingest_pages(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Load page files into a typed table and quarantine malformed lines."""
    ingest(
        records.parse_pages(_read_page_lines(spark, args)),
        output,
        records.PAGE_FEATURE_COLUMNS,
    )


@_register_command(
    _option("format", "what the lines hold", choices=_RECORD_PARSERS),
    _path_option("--input", "text files"),
)
def ingest_records(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Load text files into a typed table and quarantine malformed lines."""
    parse, feature_columns = _RECORD_PARSERS[args.format]
    ingest(parse(text.read_lines(spark, args.input)), output, feature_columns)


@_register_command(_TRAIN_PAGES_OPTION, _SCORE_PAGES_OPTION)
def predict_pages(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Classify each page as ephemeral or evergreen with a single decision tree."""
    pages.predict_pages(_read_page_lines(spark, args), output)


@_register_command(
    _option("search", "which models to try", choices=(*pages.GRIDS, "sweep")),
    _TRAIN_PAGES_OPTION,
)
def tune_pages(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Run a grid search over page classifiers and save the best model."""
    lines = text.read_named_lines(spark, {"train": args.train})
    if args.search == "sweep":
        pages.sweep_tree_params(lines, output)
    else:
        pages.tune_page_classifier(lines, args.search, output)


@_register_command(
    _TRAIN_PAGES_OPTION,
    _SCORE_PAGES_OPTION,
    _option(
        "--families",
        "which models to tune",
        choices=pages.GRIDS,
        nargs="+",
        default=tuple(pages.GRIDS),
    ),
)
def score_page_winners(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Score both page files with each model family's best classifier, tuning and saving any not in the output folder."""
    lines = _read_page_lines(spark, args)
    pages.classify_pages(
        lines, pages.ensure_best_models(lines, output, args.families), output
    )


@_register_command(
    _SCORE_PAGES_OPTION,
    _path_option("--model", "the model folder of tune-pages or predict-pages"),
)
def score_pages(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Classify new pages as ephemeral or evergreen with a saved classifier."""
    lines = text.read_named_lines(spark, {"score": args.score})
    pages.classify_pages(lines, {args.model: Location(spark, args.model)}, output)


@_register_command(_path_option("--input", "comma-separated forest plots"))
def classify_cover(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Predict forest cover type with the best of eight decision trees."""
    tabular.classify_cover(text.read_lines(spark, args.input), output)


@_register_command(_path_option("--input", "comma-separated hourly rental files"))
def predict_rentals(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Predict bicycle rentals with the best of 36 regression trees."""
    tabular.predict_rentals(text.read_lines(spark, args.input), output)


@_register_command(
    _path_option("--ratings", "tab-separated user, movie and rating"),
    _path_option("--movies", "pipe-separated movie and title"),
    _option("--encoding", "the character set of the movie file", default="UTF-8"),
    _TOP_OPTION,
)
def recommend_movies(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Recommend movies to every user with an ALS model, fitting one if the output folder has none."""
    ratings = records.parse_delimited(
        text.read_lines(spark, args.ratings), _RATING_SCHEMA, "\t", more_fields=True
    )
    movie_lines = text.read_lines(spark, args.movies, args.encoding)
    valid_movies = get_valid_records(
        records.parse_delimited(movie_lines, _MOVIE_SCHEMA, "|", more_fields=True),
        output.within("movies"),
    )
    titles = valid_movies.groupBy("movie_id").agg(
        min_by("title", "line_id").alias("title")
    )
    movies.recommend_movies(
        get_valid_records(ratings, output.within("ratings")), titles, output, args.top
    )


@_register_command(
    _path_option("--model", "the model folder of recommend-movies"),
    _option("--user", "a user id", type=int, required=True),
    _option("--movie", "a movie id", type=int, required=True),
    _TOP_OPTION,
)
def ask_recommender(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Query a saved model for a user-movie pair's predicted rating, the user's top movies and the movie's top users."""
    model = FactorModel.load(Location(spark, args.model))
    pair = create_local_df(
        spark, [(args.user, args.movie)], "user_id BIGINT, item_id BIGINT"
    )
    output.report("prediction", model.predict(pair))
    output.report(
        "best_movies", model.recommend_items(args.top, pair.select("user_id"))
    )
    output.report("best_users", model.recommend_users(args.top, pair.select("item_id")))


@_register_command(
    _path_option("--input", "space-separated brand, company and label"), _LEXICON_OPTION
)
def match_brands(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Score brand and company pairs with a factorization machine."""
    companies.match_brands(
        text.read_lines(spark, args.input), _read_lexicon(spark, args), output
    )


@_register_command(
    _path_option("--input", "companies, each with an optional quota after a space"),
    _LEXICON_OPTION,
)
def classify_quotas(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Cross-validate a classifier that predicts whether a company has a quota."""
    companies.cross_validate_quotas(
        text.read_lines(spark, args.input), _read_lexicon(spark, args), output
    )


@_register_command(
    _path_option("--train", "a headerless tab-separated display log with labels"),
    _path_option("--test", "the same without labels"),
    *(
        _option(f"--{name}-rows", "rows to keep", type=int, default=n)
        for name, n in click_logs.EXTRACT_ROWS.items()
    ),
)
def extract_logs(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Export the first rows of the raw train and test click logs as CSV files with headers."""
    inputs = {
        "train": (args.train, f"label INT, {DISPLAY_FIELDS_SCHEMA}"),
        "test": (args.test, DISPLAY_FIELDS_SCHEMA),
    }
    logs = {}
    for name, (path, schema) in inputs.items():
        parsed = records.parse_delimited(text.read_lines(spark, path), schema, "\t")
        logs[name] = get_valid_records(parsed, output.within(f"{name}_lines")).drop(
            "file_name"
        )
    click_logs.export_log_samples(
        logs, output, {"train": args.train_rows, "test": args.test_rows}
    )


@_register_command(_path_option("--input", "comma-separated files with a header"))
def profile_log(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Report each column's inferred type and completeness, plus summary statistics for numeric columns."""
    log = text.read_csv(spark, args.input)
    column_profiles = output.report("columns", profile.infer_column_types(log))
    if numeric_columns := [
        column["column_name"]
        for column in column_profiles
        if column["kind"] in ("integer", "number")
    ]:
        output.report("statistics", profile.summarize(log, numeric_columns))


@_register_command(
    *_CLICK_LOG_OPTIONS,
    _option("--epochs", "passes over the train rows", type=int, default=30),
)
def binned_logistic(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Fit a logistic regression click model on dense fields binned into deciles."""
    log, key, spec = _load_click_log(spark, args)
    click_logs.fit_binned_logistic(log, key, spec, output, args.epochs)


@_register_command(
    *_CLICK_LOG_OPTIONS,
    _option("--model", "the architecture", choices=ARCHITECTURES, default="fgcnn"),
    _PARAMETERS_OPTION,
    _BUCKETS_OPTION,
    *_SCHEDULE_OPTIONS,
    _option(
        "--resumable",
        "only train, saving every epoch, and go on after the last saved one",
        action="store_true",
    ),
)
def train_clicks(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Train a neural click model, save it, score the labelled rows and report the test AUC."""
    log, key, spec = _load_click_log(spark, args, args.buckets)
    job = (
        click_models.train_resumably if args.resumable else click_models.model_click_log
    )
    job(
        log,
        [key],
        spec,
        build_architecture(args.model, **args.parameters),
        output,
        _build_schedule(args),
        args.time,
    )


@_register_command(
    *_CLICK_LOG_OPTIONS, _path_option("--model", "the model folder of train-clicks")
)
def score_clicks(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Score a labelled or unlabelled click log with a saved model."""
    log, key, _ = _load_click_log(spark, args)
    output.write(
        "scores", ClickModel.load(Location(spark, args.model)).score(spread(log), [key])
    )


@_register_command(
    _path_option(
        "--input", "a folder in which Parquet files of the display log arrive"
    ),
    _path_option("--model", "the folder of a saved click model"),
    _option(
        "--every",
        "a trigger interval such as '1 minute'; without one, stop when all files are scored",
    ),
)
def stream_clicks(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Score a streaming display log with a saved model. Rerunning with the same output resumes from the checkpoint."""
    log = read_parquet_stream(spark, args.input, SCHEMAS["display_ads"])
    model = ClickModel.load(Location(spark, args.model))
    streams.score_clicks(log, "line_id", model, output, args.every).result()


@_register_command(
    *_CLICK_LOG_OPTIONS,
    _option(
        "--models",
        "the architectures",
        choices=ARCHITECTURES,
        nargs="+",
        default=click_models.COMPARED_ARCHITECTURES,
    ),
    _BUCKETS_OPTION,
    *_SCHEDULE_OPTIONS,
)
def compare_models(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Rank several neural click models by test AUC on the same split."""
    log, key, spec = _load_click_log(spark, args, args.buckets)
    click_models.compare_models(
        log,
        [key],
        spec,
        {name: build_architecture(name) for name in args.models},
        output,
        _build_schedule(args),
    )


@_register_command(
    _IMPRESSIONS_OPTION,
    _option(
        "--model", "the architecture", choices=shoppers.BEHAVIOUR_MODELS, default="din"
    ),
    _PARAMETERS_OPTION,
    _option(
        "--negatives",
        "sample unclicked items for an auxiliary loss",
        action="store_true",
    ),
    *_SCHEDULE_OPTIONS,
)
def model_behaviour(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Build click or session histories, train a behaviour model on them, and score every impression."""
    log = spark.read.schema(SCHEMAS["shop_impressions"]).parquet(args.input)
    shoppers.model_behaviour(
        log,
        build_architecture(args.model, **args.parameters),
        output,
        _build_schedule(args),
        args.negatives,
    )


@_register_command(
    _IMPRESSIONS_OPTION,
    _option(
        "--models",
        "what to train",
        choices=shoppers.BEHAVIOUR_MODELS,
        nargs="+",
        default=("din", "dien", "dsin"),
    ),
    _option(
        "--saved", "score with the model in this folder, and train none", metavar="PATH"
    ),
    _option(
        "--new-share",
        "the latest share of the impressions to score",
        type=float,
        default=0.2,
    ),
    *_SCHEDULE_OPTIONS,
)
def score_behaviour(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Score the latest impressions with behaviour models, training any that are not in the output folder."""
    log = spark.read.parquet(args.input)
    if args.saved:
        model_paths = {args.saved: Location(spark, args.saved)}
    else:
        architectures = {name: build_architecture(name) for name in args.models}
        model_paths = shoppers.save_behaviour_models(
            log, architectures, output, _build_schedule(args)
        )
    shoppers.score_new_impressions(log, model_paths, output, args.new_share)


def _query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"clickloom.queries.{name.replace('.', ':')}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


@_register_command(
    _option(
        "name",
        "a function in clickloom.queries, such as features.label_encode",
        type=_query,
    ),
    _path_option("--tables", "a folder of Parquet tables"),
)
def run_query(spark: SparkSession, args: Arguments, output: Output) -> None:
    """Run a query from clickloom.queries and write its result."""
    output.write("result", args.name(spark, args.tables))


def _read_page_lines(spark: SparkSession, args: Arguments) -> DataFrame:
    return text.read_named_lines(spark, {"train": args.train, "score": args.score})


def _read_lexicon(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.text(args.lexicon).toDF("word")


def _load_click_log(
    spark: SparkSession, args: Arguments, buckets: int | None = None
) -> tuple[DataFrame, str, FeatureSpec]:
    log = text.read_click_log(
        spark, args.input, args.label, args.dense, args.key, args.lists, args.time
    )
    key = args.key or "line_id"
    list_fields = [column.field for column in args.lists]
    inferred_spec = FeatureSpec.infer(
        log.schema,
        exclude=filter(None, [key, "label", args.time, *(f.name for f in list_fields)]),
    )
    return (
        log,
        key,
        FeatureSpec.of(
            inferred_spec.names("sparse"), inferred_spec.names("dense"), buckets
        ).plus(*list_fields),
    )


def _build_schedule(args: Arguments) -> Schedule:
    return Schedule(
        args.epochs, args.batch_size, args.learning_rate, merges_per_epoch=args.merges
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickloom", description="Click prediction and recommendation on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (handler, options) in _commands.items():
        formatter = argparse.ArgumentDefaultsHelpFormatter
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=formatter,
        )
        for flag, kwargs in (
            *options,
            _path_option("--output", "the folder for the results"),
        ):
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    spark = build_session(f"clickloom {args.job}")
    args.run(spark, args, Output(spark, args.output))
