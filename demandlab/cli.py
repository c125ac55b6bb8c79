"""Command-line interface: one subcommand per job, with options generated from its parameters."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import demandlab
from demandlab.errors import DemandLabError
from demandlab.plans import (
    chain,
    cleaning,
    csv_forecasts,
    evaluation,
    features,
    history,
    ingest,
    refresh,
    scoring,
    training,
)
from demandlab.queries.catalogue import QUERIES
from demandlab.runtime import get_session, preferred_settings
from demandlab.sources.tables import write_table
from demandlab.streaming.ingest import stream_cleaning, stream_csv_lines
from demandlab.streaming.learning import stream_refit, stream_statistics
from demandlab.streaming.matching import stream_report_matches
from demandlab.streaming.monitoring import (
    stream_daily_metrics,
    stream_daily_quality,
    stream_duplicates,
)
from demandlab.streaming.scoring import stream_current_forecasts, stream_forecasts

log = logging.getLogger("demandlab")


def query(
    spark: SparkSession, name: str, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a predefined query on a data directory and optionally write its ``result`` table."""
    if name not in QUERIES:
        raise DemandLabError(
            f"there is no query {name}; choose from {', '.join(sorted(QUERIES))}"
        )
    result_df = QUERIES[name](spark, data_dir)
    return result_df if out_dir is None else write_table(result_df, f"{out_dir}/result")


JOBS = (
    chain.run_chain,
    ingest.import_csv_files,
    ingest.ingest_lines,
    ingest.clean_lines,
    ingest.clean_lines_with_extras,
    ingest.export_csv,
    cleaning.clean_export,
    history.find_duplicates,
    history.diagnose_numbers,
    history.split_history,
    history.load_history,
    history.merge_export,
    features.fit_features,
    features.apply_features,
    training.train_linear,
    training.train_forest,
    training.tune_forest,
    training.train_regularized,
    training.start_model_store,
    training.promote_if_better,
    evaluation.evaluate_models,
    scoring.score_linear,
    scoring.score_forest,
    scoring.score_winner,
    scoring.score_requests,
    scoring.explain_forecasts,
    scoring.backfill_forecasts,
    csv_forecasts.forecast_csv,
    csv_forecasts.clean_to_csv,
    csv_forecasts.features_to_csv,
    csv_forecasts.score_to_csv,
    refresh.refresh_and_forecast,
    refresh.refit_on_history,
    refresh.forecast_from_store,
    stream_csv_lines,
    stream_cleaning,
    stream_duplicates,
    stream_forecasts,
    stream_current_forecasts,
    stream_daily_quality,
    stream_daily_metrics,
    stream_report_matches,
    stream_statistics,
    stream_refit,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's name and docstring for its subcommand."""
    parser = argparse.ArgumentParser(prog="demandlab", description=demandlab.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "")
        summary = doc.partition("\n")[0]
        command = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=summary, description=doc
        )
        command.set_defaults(job=job)
        _add_options(command, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a ``DemandLabError``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = get_session()
    try:
        with preferred_settings(spark):
            result = args.job(spark, **_build_kwargs(args.job, args))
            if isinstance(result, StreamingQuery):
                result.awaitTermination()
            elif isinstance(result, DataFrame):
                result.show()
    except DemandLabError as error:
        log.error("%s", error)
        return 1
    return 0


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_cli_parameters(func: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(func).parameters.values()
        if param.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    """Add one option per parameter, expanding config dataclasses into one option per field."""
    for param in _get_cli_parameters(func):
        flag = f"--{_to_kebab_case(param.name)}"
        default = param.default
        # For both "int | None" and "Sequence[str]", the first type argument is the value type.
        param_type, *_ = typing.get_args(param.annotation) or [param.annotation]
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif typing.get_origin(param.annotation) is Sequence:
            parser.add_argument(flag, type=param_type, default=default, nargs="+")
        elif default is param.empty:
            parser.add_argument(flag, type=param_type, required=True)
        else:
            parser.add_argument(
                flag, type=param_type, default=default, help=f"default: {default}"
            )


def _build_kwargs(func: Callable, args: argparse.Namespace) -> dict:
    def resolve_value(param: inspect.Parameter) -> object:
        param_type = param.annotation
        if dataclasses.is_dataclass(param_type):
            return param_type(**_build_kwargs(param_type, args))
        return getattr(args, param.name)

    return {param.name: resolve_value(param) for param in _get_cli_parameters(func)}
