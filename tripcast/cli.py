"""Command-line interface: ``python -m tripcast COMMAND ...``.

Each subcommand is a function below. Its required parameters become positional arguments, while
optional parameters and the fields of its config dataclasses become options.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from tripcast.jobs.examination import run_examination_job
from tripcast.jobs.features import run_feature_job
from tripcast.jobs.ingest import run_ingest_job
from tripcast.jobs.lookups import run_lookup_job
from tripcast.jobs.retraining import run_retraining_job
from tripcast.jobs.search import SEARCH_PARAMS, run_search_job
from tripcast.jobs.serving import run_scoring_job
from tripcast.jobs.submission import (
    ANALYSIS_PARAMS,
    run_analysis_job,
    run_prediction_job,
)
from tripcast.jobs.training import run_training_job
from tripcast.jobs.workflow import run_workflow
from tripcast.models.boosting import BoostParams, holdout_rows
from tripcast.models.bundle import TripModel
from tripcast.operators.clusters import fit_centers
from tripcast.operators.features import (
    AGGREGATE_FEATURES,
    ClusterParams,
    FeatureState,
    with_all_features,
)
from tripcast.operators.trips import stack_points
from tripcast.plans.catalog import QUERIES
from tripcast.schemas import REQUESTS
from tripcast.session import get_session
from tripcast.sources.deliveries import read_delivered_files
from tripcast.sources.tables import read_table, read_trips, train_split
from tripcast.sources.workspace import cleaning_up
from tripcast.streaming.feeds import read_parquet_stream
from tripcast.streaming.scoring import score_requests


def queries() -> None:
    """List the built-in queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


def query(name: str, data_dir: str, output: str = "", rows: int = 20) -> None:
    """Run a built-in query and show its first rows, or write the result to a new Parquet table."""
    if name not in QUERIES:
        raise SystemExit(
            f"there is no query named {name!r}; the command 'queries' lists them"
        )
    result = QUERIES[name](get_session(), data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(rows)


def ingest(delivery_dir: str, output_dir: str) -> None:
    """Load delivered CSV files into a typed table and quarantine invalid records."""
    run_ingest_job(read_delivered_files(get_session(), delivery_dir), output_dir)


def features(
    raw_dir: str, output_dir: str, clustering: ClusterParams = ClusterParams()
) -> None:
    """Transform raw trips into processed tables with the 25 base features."""
    run_feature_job(get_session(), raw_dir, output_dir, clustering)


def train(
    processed_dir: str, model_dir: str, boosting: BoostParams = BoostParams()
) -> None:
    """Train a model on processed features and save it with its metrics."""
    run_training_job(get_session(), processed_dir, model_dir, boosting)


def run(
    raw_dir: str,
    work_dir: str,
    clustering: ClusterParams = ClusterParams(),
    boosting: BoostParams = BoostParams(),
) -> None:
    """Build features and train, rerunning only the stages whose inputs or settings changed."""
    run_workflow(get_session(), raw_dir, work_dir, clustering, boosting)


def analyse(
    raw_dir: str,
    output_dir: str,
    clustering: ClusterParams = ClusterParams(),
    boosting: BoostParams = ANALYSIS_PARAMS,
) -> None:
    """Build 59 features from raw trips and routes, train a model and write a submission."""
    run_analysis_job(get_session(), raw_dir, output_dir, clustering, boosting)


def search(
    raw_dir: str,
    output_dir: str,
    trials: int = 3,
    clustering: ClusterParams = ClusterParams(),
    boosting: BoostParams = SEARCH_PARAMS,
) -> None:
    """Run a random hyperparameter search on the 56 features; rerun to resume or extend it."""
    trips = read_trips(get_session(), raw_dir)
    features_df = train_split(
        with_all_features(trips, FeatureState.fit(trips, clustering))
    )
    dataset = holdout_rows(features_df, ["id", *AGGREGATE_FEATURES], boosting)
    report = run_search_job(
        dataset, AGGREGATE_FEATURES, output_dir, trials=trials, params=boosting
    )
    report.orderBy("rmse").show(trials)


def predict(raw_dir: str, model_dir: str, output_dir: str) -> None:
    """Score the raw unlabelled trips with a trained model and write a submission."""
    run_prediction_job(get_session(), raw_dir, model_dir, output_dir)


def examine(raw_dir: str, model_dir: str, output_dir: str) -> None:
    """Evaluate any saved model on the raw labelled trips and show ten examples."""
    run_examination_job(get_session(), raw_dir, model_dir, output_dir)


def retrain(
    raw_dir: str,
    delivery_dir: str,
    model_dir: str,
    output_dir: str,
    clustering: ClusterParams = ClusterParams(),
    boosting: BoostParams = BoostParams(),
) -> None:
    """Merge delivered files into the trips, retrain, and promote the new model if it is better."""
    spark = get_session()
    trips = read_table(spark, raw_dir, "trips_train")
    lines = read_delivered_files(spark, delivery_dir)
    run_retraining_job(trips, lines, model_dir, output_dir, clustering, boosting)


def lookups(
    raw_dir: str, output_dir: str, clustering: ClusterParams = ClusterParams()
) -> None:
    """Save group statistics of labelled trips, with the time origin and centres for their keys."""
    trips = read_table(get_session(), raw_dir, "trips_train")
    centers = fit_centers(stack_points(trips), **dataclasses.asdict(clustering))
    run_lookup_job(trips, centers, output_dir)


def score(requests_path: str, model_dir: str, output_dir: str) -> None:
    """Score the prediction requests in a Parquet table."""
    spark = get_session()
    requests = spark.read.schema(REQUESTS).parquet(requests_path)
    run_scoring_job(requests, TripModel.load(spark, model_dir).trees, output_dir)


def serve(inbox_dir: str, model_dir: str, output_dir: str, every: str = "") -> None:
    """Score new request files in a directory once, or until stopped with --every "1 minute"."""
    spark = get_session()
    requests = read_parquet_stream(spark, inbox_dir, REQUESTS)
    job = score_requests(requests, TripModel.load(spark, model_dir).trees, output_dir)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    job.start(**trigger).awaitTermination()


_COMMANDS = (
    *(queries, query, ingest, features, lookups),
    *(train, run, analyse, search, retrain),
    *(examine, predict, score, serve),
)


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    options = {}
    for name, parameter in inspect.signature(command).parameters.items():
        if parameter.default is parameter.empty:
            parser.add_argument(name)
        elif dataclasses.is_dataclass(parameter.default):
            options |= dataclasses.asdict(parameter.default)
        else:
            options[name] = parameter.default
    for name, default in options.items():
        flag = "--" + name.replace("_", "-")
        parser.add_argument(flag, type=type(default), help=f"default: {default!r}")


def _run_command(command: Callable, args: dict) -> None:
    kwargs = {}
    for name, parameter in inspect.signature(command).parameters.items():
        if dataclasses.is_dataclass(parameter.default):
            overrides = {
                field: args[field] for field in vars(parameter.default) if field in args
            }
            kwargs[name] = dataclasses.replace(parameter.default, **overrides)
        elif name in args:
            kwargs[name] = args[name]
    command(**kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tripcast", description="Trip-duration analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        help_kwargs = {"help": command.__doc__, "description": command.__doc__}
        subparser = commands.add_parser(
            command.__name__, argument_default=argparse.SUPPRESS, **help_kwargs
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripcast").setLevel(logging.INFO)
    with cleaning_up():
        _run_command(args.pop("command"), args)
