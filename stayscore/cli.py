"""Command-line interface with a subcommand per model lifecycle stage and one to run queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stayscore.operators.splitting import SplitSettings
from stayscore.operators.versions import APPROVED, STATUSES
from stayscore.operators.weights import WEIGHT_MODES
from stayscore.plans.batch_scoring import (
    get_approved_model,
    get_latest_scoring_input,
    reconcile,
    score_exports,
    score_files,
    verify_folder,
)
from stayscore.plans.evaluation import evaluate_newest_runs
from stayscore.plans.exploration import explore
from stayscore.plans.preprocess import ARTIFACTS_FOLDER, preprocess
from stayscore.plans.registry import Registry, register_evaluated
from stayscore.plans.training import TrainSettings, as_training_run, train_from_files
from stayscore.plans.workflow import Workflow
from stayscore.queries.catalog import discover_queries, format_overview
from stayscore.runtime.session import build_session
from stayscore.sources.column_contract import ColumnContract, SavedArtifacts
from stayscore.sources.files import below, open_files, read_folder, watch_folder
from stayscore.sources.raw_exports import TARGET_HEADER
from stayscore.storage.commits import resolve_current_folder
from stayscore.streaming.delivery import StreamJob
from stayscore.streaming.exports import ingest_exports

ParsedArgs = argparse.Namespace


def _plain_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise argparse.ArgumentTypeError("use letters and digits, joined by _, . or -")
    return name


_OPTIONS = {
    "exports": {"help": "folder of raw CSV exports, or a packed file table (.parquet)"},
    "uploads": {"help": "folder that raw CSV exports are uploaded to"},
    "splits": {
        "help": "output of preprocess, or a folder with train, val, test and artifacts"
    },
    "model": {"help": "output of train"},
    "store": {"help": "folder that holds artifacts/evaluation"},
    "registry": {"help": "location of the model registry"},
    "output": {"help": "where to publish the results"},
    "warehouse": {"help": "folder with one Parquet file or folder per table"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "the query to run",
    },
    "job_name": {
        "type": _plain_name,
        "help": "the name that the trained model goes by",
    },
    "version_id": {"type": int},
    "--target": {"default": TARGET_HEADER},
    "--prefix": {
        "default": "",
        "help": "read only the files whose key starts like this",
    },
    "--test-size": {"type": float, "default": SplitSettings.test_size},
    "--val-size": {"type": float, "default": SplitSettings.val_size},
    "--seed": {"type": int, "default": SplitSettings.seed},
    "--c": {
        "type": float,
        "default": TrainSettings.c,
        "help": "inverse regularisation strength",
    },
    "--max-iterations": {"type": int, "default": TrainSettings.max_iterations},
    "--weight-mode": {"choices": WEIGHT_MODES, "default": TrainSettings.weight_mode},
    "--group": {"default": Workflow.group, "help": "the model group"},
    "--status": {"choices": STATUSES, "default": APPROVED},
    "--note": {},
    "--input": {"help": "encoded files to score instead of the test split"},
    "--newest": {
        "action": "store_true",
        "help": "score only the input's newest snapshot",
    },
    "--threshold": {
        "type": float,
        "help": "flag from here on, not from the usual threshold",
    },
    "--ending": {"default": ".out", "help": "the ending of the output files"},
    "--location": {"help": "where the query keeps its tables, documents or checkpoint"},
    "--interval": {"help": "keep a stream running, polling like '1 minute'"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--conf": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "override a session setting",
    },
}
_SPLIT_OPTIONS = ("--target", "--test-size", "--val-size")
_TRAIN_OPTIONS = ("--c", "--max-iterations", "--weight-mode")


def _split_settings(args: ParsedArgs) -> SplitSettings:
    return SplitSettings(args.test_size, args.val_size, args.seed)


def _train_settings(args: ParsedArgs) -> TrainSettings:
    return TrainSettings(args.c, args.max_iterations, args.weight_mode, args.seed)


def _load_splits(spark: SparkSession, path: str) -> tuple[DataFrame, SavedArtifacts]:
    folder = resolve_current_folder(spark, path)
    return read_folder(spark, folder, "*.csv"), SavedArtifacts.load(
        spark, f"{folder}/{ARTIFACTS_FOLDER}"
    )


def _ingest(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Incrementally load new exports from a folder into a cleaned customer table."""
    return ingest_exports(
        watch_folder(spark, args.uploads), StreamJob(args.output, args.interval)
    )


def _explore(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Summarise raw exports."""
    return explore(
        open_files(spark, args.exports), args.output, args.prefix, args.target
    )


def _preprocess(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Convert raw exports into encoded train, validation and test splits."""
    files_df = open_files(spark, args.exports)
    return preprocess(files_df, args.output, args.target, _split_settings(args))


def _train(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Train a model on encoded splits."""
    files_df, artifacts = _load_splits(spark, args.splits)
    return train_from_files(
        files_df, artifacts, args.output, _train_settings(args), prefix=""
    )


def _evaluate(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Evaluate a trained model on the test split and choose its threshold."""
    files_df, artifacts = _load_splits(spark, args.splits)
    run = as_training_run(spark, args.model, args.group, args.job_name)
    return evaluate_newest_runs(
        run, files_df, artifacts.contract, f"{args.store}/{ARTIFACTS_FOLDER}", prefix=""
    )


def _register(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Submit an evaluated model for approval."""
    run = as_training_run(spark, args.model, args.group, args.job_name)
    evaluations_df = read_folder(spark, args.store, "*.json")
    return register_evaluated(Registry(spark, args.registry), evaluations_df, run)


def _decide(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Approve or reject a registered version."""
    return Registry(spark, args.registry).set_status(
        args.version_id, args.status, args.note
    )


def _load_scoring_input(
    spark: SparkSession, args: ParsedArgs
) -> tuple[DataFrame, ColumnContract]:
    files_df, artifacts = _load_splits(spark, args.splits)
    if args.input is None:
        input_df = files_df.filter(below("test/"))
    elif args.newest:
        input_df = get_latest_scoring_input(open_files(spark, args.input))
    else:
        input_df = open_files(spark, args.input).filter(below("", ".csv"))
    return input_df, artifacts.required_contract()


def _score(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Score encoded files with a group's approved model."""
    versions_df = Registry(spark, args.registry).versions()
    model = get_approved_model(
        versions_df, read_folder(spark, args.store, "*.json"), args.group
    )
    return score_files(
        *_load_scoring_input(spark, args), model, args.output, args.threshold
    )


def _score_exports(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Score raw exports with a trained model and its saved preprocessing artifacts."""
    return score_exports(
        open_files(spark, args.exports), args.model, args.output, args.threshold
    )


def _reconcile(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Reconcile the input records of a completed scoring run against its output."""
    return reconcile(*_load_scoring_input(spark, args), args.output)


def _verify(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Validate the output of a scoring run, or a folder of files in proba,pred format."""
    return verify_folder(spark, args.output, args.prefix, args.ending)


def _workflow(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Run or resume all stages, from raw exports to predictions."""
    settings = _split_settings(args), _train_settings(args)
    workflow = Workflow(args.output, args.group, args.target, *settings)
    return workflow.run(open_files(spark, args.exports))


def _query(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Run a predefined query against a warehouse."""
    query = discover_queries()[args.name]
    if args.location is None:
        return query(spark, args.warehouse)
    location_args = dict.fromkeys(
        ["output", "location", "registry", "root", "quarantine"], args.location
    )
    location_args["job"] = StreamJob(args.location, args.interval)
    for parameter in inspect.signature(query).parameters:
        if parameter in location_args:
            return query(spark, args.warehouse, **{parameter: location_args[parameter]})
    raise SystemExit(f"{args.name} writes nothing, so it takes no --location")


_COMMANDS: dict[Callable[[SparkSession, ParsedArgs], DataFrame], tuple[str, ...]] = {
    _ingest: ("uploads", "output", "--interval"),
    _explore: ("exports", "output", "--prefix", "--target"),
    _preprocess: ("exports", "output", *_SPLIT_OPTIONS, "--seed"),
    _train: ("splits", "output", *_TRAIN_OPTIONS, "--seed"),
    _evaluate: ("splits", "model", "job_name", "store", "--group"),
    _register: ("model", "job_name", "store", "registry", "--group"),
    _decide: ("registry", "version_id", "--status", "--note"),
    _score: (
        *("splits", "store", "registry", "output"),
        *("--group", "--input", "--newest", "--threshold"),
    ),
    _score_exports: ("model", "exports", "output", "--threshold"),
    _reconcile: ("splits", "output", "--input", "--newest"),
    _verify: ("output", "--prefix", "--ending"),
    _workflow: (
        "exports",
        "output",
        "--group",
        *_SPLIT_OPTIONS,
        *_TRAIN_OPTIONS,
        "--seed",
    ),
    _query: ("name", "warehouse", "--location", "--interval"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> ParsedArgs:
    """Parse command-line arguments, storing the selected subcommand's handler in ``run``."""
    parser = argparse.ArgumentParser(prog="stayscore", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_").replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=format_overview() if handler is _query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "--save", "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show or save its result."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    settings = dict(setting.split("=", 1) for setting in args.conf or ())
    result_df = args.run(build_session(settings=settings), args)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)
