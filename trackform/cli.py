"""Command-line entry point: ``python -m trackform <job> ...``, or the same via ``spark-submit``.

Each job's arguments are derived from its function signature. Parameters without a default are
positional, the others are options, and settings are passed as YAML files.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from trackform.errors import InputError
from trackform.plans import (
    datasets,
    evaluate,
    ingest,
    margins,
    predict,
    process,
    retrain,
    train,
    updates,
)
from trackform.plans.datasets import DatasetFolder
from trackform.plans.outcome import JobResult
from trackform.session import build_session
from trackform.settings import ProcessSettings, TrainSettings, TreeSettings
from trackform.streaming import forecasts as stream_forecasts
from trackform.streaming import form as stream_form
from trackform.streaming import ingest as stream_ingest
from trackform.streaming.runner import TriggerSettings

JOBS: dict[str, Callable] = {
    "ingest": ingest.ingest_files,
    "validate": ingest.validate_rows,
    "process": process.process_races,
    "process-files": process.process_files,
    "prepare-cards": process.prepare_race_cards,
    "prepare-card-files": process.prepare_card_files,
    "import-dataset": datasets.import_dataset,
    "export": datasets.export_dataset,
    "check-dataset": datasets.check_dataset,
    "fit-medians": datasets.fit_medians,
    "train": train.train_model,
    "train-margins": margins.train_margin_model,
    "search": train.search_settings,
    "fit": train.fit_model,
    "cross-validate": train.cross_validate,
    "ablate": train.ablate_feature,
    "choose-tree-count": train.choose_tree_count,
    "predict": predict.predict_dataset,
    "forecast": predict.forecast_cards,
    "evaluate": evaluate.evaluate_model,
    "compare": evaluate.compare_models,
    "backtest": evaluate.backtest_model,
    "retrain": retrain.retrain_and_forecast,
    "merge": updates.merge_updates,
    "refresh": updates.refresh_history,
    "stream-ingest": stream_ingest.ingest_files,
    "stream-clean": stream_ingest.clean_results,
    "stream-process": stream_form.process_races,
    "stream-dog-form": stream_form.dog_form,
    "stream-forecasts": stream_forecasts.card_forecasts,
    "stream-errors": stream_forecasts.model_errors,
}


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    option = "--" + parameter.name.replace("_", "-")
    if param_type is SparkSession:
        return
    if param_type is DatasetFolder:
        parser.add_argument(
            parameter.name, help="folder with the features and target tables"
        )
        parser.add_argument("--prefix", default="", help="start of those tables' names")
    elif param_type in (ProcessSettings, TrainSettings):
        parser.add_argument(option, metavar="YAML", help="settings file; see conf/")
    elif param_type is TreeSettings:
        for field in fields(TreeSettings):
            option = "--" + field.name.replace("_", "-")
            parser.add_argument(option, type=field.type, default=field.default)
    elif param_type is TriggerSettings:
        parser.add_argument(
            "--interval", help="keep running, and look this often: '1 minute'"
        )
        parser.add_argument("--files-per-batch", type=int)
    elif param_type is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    else:
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)s"
        )


def _resolve_argument(
    spark: SparkSession, args: dict, parameter: inspect.Parameter
) -> object:
    param_type = parameter.annotation
    if param_type is SparkSession:
        return spark
    if param_type is DatasetFolder:
        return DatasetFolder(spark, args[parameter.name], args["prefix"])
    if param_type in (ProcessSettings, TrainSettings):
        return param_type.load(args[parameter.name])
    if param_type in (TreeSettings, TriggerSettings):
        return param_type(
            **{field.name: args[field.name] for field in fields(param_type)}
        )
    return args[parameter.name]


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding keyword-only ones, which only other jobs pass."""
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trackform", description="Dog-racing form and forecasts"
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_cli_parameters(job):
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its report. On invalid input, log the error and return exit status 1."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("trackform")
    logger.setLevel(logging.INFO)

    job, spark = JOBS[args["job"]], build_session()
    try:
        result = job(
            *(
                _resolve_argument(spark, args, parameter)
                for parameter in _get_cli_parameters(job)
            )
        )
    except InputError as error:
        logger.error("%s", error)
        return 1
    if isinstance(result, JobResult):
        print(json.dumps(result.report, indent=2))
    return 0
