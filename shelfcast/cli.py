"""Run Shelfcast's jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import PROFILES_DIR, Config, load_config
from shelfcast.plans import (
    benchmark,
    dashboard,
    loading,
    nightly,
    scoring,
    serving,
    training,
)
from shelfcast.plans.coverage_benchmark import run_coverage_benchmark
from shelfcast.plans.lineup import MODEL_NAMES
from shelfcast.plans.pretraining import pretrain_on_matrix
from shelfcast.queries import all_queries
from shelfcast.queries.training import refit_models_incremental
from shelfcast.session import build_session
from shelfcast.sources import schemas
from shelfcast.sources.published import StoredTable, find_superseded_versions
from shelfcast.sources.scratch import expiring_stages, materialize
from shelfcast.sources.tables import Tables
from shelfcast.streaming.actuals import BandAlerts, ErrorMonitor, WeekdayForecasts
from shelfcast.streaming.feed import MicroBatchJob, read_feed
from shelfcast.streaming.reports import (
    NextDayFeatures,
    StandingReports,
    StoreDailyUnits,
)
from shelfcast.streaming.uploads import UploadIntake

# Input file schema for each streaming job.
FEED_SCHEMAS = {
    "reports": schemas.REPORTS_SCHEMA,
    "store-units": schemas.REPORTS_SCHEMA,
    "next-day-features": schemas.REPORTS_SCHEMA,
    "weekday-forecasts": schemas.DAILY_SCHEMA,
    "errors": schemas.DAILY_SCHEMA,
    "alerts": schemas.DAILY_SCHEMA,
    "uploads": schemas.UPLOADS_SCHEMA,
}

_OPTIONS = {
    "--tables": {
        "default": "data/tables",
        "help": "folder of Parquet tables (default: %(default)s)",
    },
    "--model": {"choices": MODEL_NAMES, "default": "boosted"},
    "--models": {
        "choices": MODEL_NAMES,
        "nargs": "+",
        "help": "these models in place of the configured ones",
    },
    "--resume": {"action": "store_true", "help": "keep what an earlier start finished"},
    "--from-long": {
        "action": "store_true",
        "help": "read what the load command stored, not the raw sources",
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "job": {"choices": FEED_SCHEMAS},
    "feed": {"help": "folder in which Parquet files land"},
    "--every": {
        "help": "keep running, at an interval such as '10 minutes'; by default stop when drained"
    },
}
_COMMANDS = {
    "load": ("store the raw sources as one long table", ()),
    "features": ("store the feature table", ("--from-long",)),
    "benchmark": (
        "backtest the models and publish intervals and the leaderboard",
        ("--models", "--resume"),
    ),
    "leakage": (
        "benchmark without leaking features, and show what they seem to gain",
        ("--models", "--resume"),
    ),
    "coverage": (
        "benchmark five models and their ensemble, with next-fold interval coverage",
        ("--tables",),
    ),
    "intervals": (
        "calibrate and store conformal intervals around one model",
        ("--model",),
    ),
    "convert": ("turn the raw sources into a folder of tables", ("--tables",)),
    "train": ("train and store the global boosted model", ("--tables",)),
    "tune": (
        "choose the boosted model's number of trees on recent days, then refit and store it",
        ("--tables",),
    ),
    "score": ("forecast every series from the stored model", ("--tables",)),
    "train-network": (
        "train and store the LSTM on all but the last days",
        ("--tables",),
    ),
    "score-network": ("forecast those last days from the stored LSTM", ("--tables",)),
    "estimate": (
        "store every series' ARIMA coefficients and their forecasts of the last days",
        ("--tables",),
    ),
    "refit": (
        "update the stored trend-and-season fits from the stores' reports, and forecast",
        ("--tables",),
    ),
    "calibrate": (
        "train and store the global boosted model with the width of its intervals",
        ("--tables",),
    ),
    "nightly": (
        "merge the stores' reports and publish forecasts from the calibrated model",
        ("--tables",),
    ),
    "pretrain": ("pretrain the zero-shot model on the sales matrix", ("--tables",)),
    "cards": (
        "store forecasts and headline figures of every series under several models",
        ("--tables", "--models"),
    ),
    "serve": (
        "store one model's forecast and band for every series",
        ("--tables", "--model"),
    ),
    "compare": (
        "score models on every series' latest values",
        ("--tables", "--models"),
    ),
    "query": ("run a ready-made query and store its result", ("name", "--tables")),
    "stream": (
        "keep a table current from a feed",
        ("job", "feed", "--tables", "--every"),
    ),
    "superseded": (
        "print the old versions of outputs that a retention rule may delete",
        (),
    ),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the subcommand and its options."""
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each ready-made query does")
    for name, (help_text, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--config", help="a TOML or YAML file, or a packaged profile"
        )
        subparser.add_argument(
            "--raw", help="folder of the raw sources, in place of the configured one"
        )
        subparser.add_argument(
            "--output", help="folder for results, in place of the configured one"
        )
        subparser.add_argument(
            "--horizon",
            type=int,
            help="days to forecast, in place of the configured number",
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def _build_config(args: argparse.Namespace) -> Config:
    profile_path = PROFILES_DIR / f"{args.config or 'standard'}.toml"
    config = load_config(profile_path if profile_path.is_file() else args.config)
    return replace(
        config,
        raw=replace(config.raw, folder=args.raw or config.raw.folder),
        output=args.output or config.output,
        horizon=config.horizon if args.horizon is None else args.horizon,
    )


def _create_feed_job(name: str, tables: Tables, config: Config) -> MicroBatchJob:
    spark = tables.spark
    path = config.path(name)
    features = config.features
    match name:
        case "reports":
            return StandingReports(spark, path)
        case "store-units":
            return StoreDailyUnits(spark, path)
        case "next-day-features":
            return NextDayFeatures(
                spark,
                path,
                tables.raw_daily(),
                features.lags,
                features.windows,
                config.horizon,
            )
        case "weekday-forecasts":
            return WeekdayForecasts(spark, path, config.horizon)
        case "errors":
            return ErrorMonitor(spark, path, tables.forecast_log())
        case "alerts":
            return BandAlerts(spark, path, tables.sample_paths())
        case "uploads":
            return UploadIntake(spark, path)


def run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a parsed command and return its main result, if any."""
    config = _build_config(args)
    tables = Tables(spark, args.tables) if "tables" in args else None
    match args.command:
        case "load":
            return loading.run_load(spark, config)
        case "features":
            return (
                loading.run_features_from_long
                if args.from_long
                else loading.run_features
            )(spark, config)
        case "benchmark":
            return benchmark.run_benchmark(
                spark, config, args.models, resume=args.resume
            )
        case "leakage":
            return benchmark.run_leak_free_benchmark(
                spark, config, args.models, args.resume
            )
        case "coverage":
            return run_coverage_benchmark(tables, config)
        case "intervals":
            return benchmark.run_intervals(spark, config, args.model)
        case "convert":
            return loading.convert_sources(tables, config)
        case "train":
            return scoring.train_model(scoring.model_rows(tables), config).importance(
                spark
            )
        case "tune":
            return training.tune_boosted(tables, config).filter("chosen")
        case "score":
            return scoring.score_catalogue(
                *scoring.past_and_future(tables, config.horizon), config
            )
        case "train-network":
            return training.train_network(
                materialize(training.holdout(tables, config.horizon)[0]), config
            )
        case "score-network":
            return training.forecast_from_network(
                *training.holdout(tables, config.horizon), config
            )
        case "estimate":
            return training.estimate_arima(
                *training.holdout(tables, config.horizon), config
            )
        case "refit":
            return refit_models_incremental(spark, args.tables, config)
        case "calibrate":
            return nightly.train_and_calibrate(tables, config)
        case "nightly":
            return nightly.run_night(tables, tables.reports(), config)
        case "pretrain":
            return pretrain_on_matrix(tables, config)
        case "cards":
            dashboard.publish_model_cards(
                tables, config, args.models or dashboard.MODELS
            )
            return dashboard.view(spark, config)
        case "serve":
            return serving.serve_forecasts(
                serving.stored_history(tables.raw_daily()), args.model, config
            )
        case "compare":
            history = serving.stored_history(tables.raw_daily())
            scores = serving.compare_on_holdout(
                history, args.models or config.backtest.models, config
            )
            return serving.for_display(
                StoredTable(spark, config.path("holdout_scores")).replace(scores)
            )
        case "query":
            query = all_queries()[args.name]
            pass_config = (
                args.config and "config" in inspect.signature(query).parameters
            )
            result = (
                query(spark, args.tables, config=config)
                if pass_config
                else query(spark, args.tables)
            )
            return StoredTable(spark, config.path(args.name)).replace(result)
        case "stream":
            job = _create_feed_job(args.job, tables, config)
            job.start(
                read_feed(spark, args.feed, FEED_SCHEMAS[args.job]), args.every
            ).awaitTermination()
            return job.result()
        case "superseded":
            print(*find_superseded_versions(spark, config.output), sep="\n")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = parse_arguments(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    try:
        with expiring_stages(spark):
            result = run_command(spark, args)
            if result is not None:
                result.show(truncate=40)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"shelfcast {args.command}: {error}") from error
