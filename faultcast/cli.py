"""Software defect prediction on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession

from faultcast.ml.chain import score_with_pipeline
from faultcast.models.predictor import Predictor
from faultcast.operators.labelled import LabelledTable
from faultcast.plans.conversion import convert_arff
from faultcast.plans.experiment import Experiment
from faultcast.plans.exploration import explore
from faultcast.plans.grid_search import GridSearch
from faultcast.plans.holdout import default_learners
from faultcast.plans.loading import load_labelled
from faultcast.plans.raw_files import study_raw_files
from faultcast.plans.selection import select_model
from faultcast.queries import (
    classifiers,
    evaluation,
    experiments,
    ingest,
    neighbours,
    preparation,
    profiling,
    streams,
)
from faultcast.runtime import build_session
from faultcast.schema import SEED, TARGET, DataError
from faultcast.sources.csv_files import CsvFiles
from faultcast.sources.csv_table import read_csv
from faultcast.sources.lines import list_files, read_lines
from faultcast.sources.storage import Folder
from faultcast.sources.tables import require_input
from faultcast.streaming.ingest import ingest_csv_folder, read_ingested

Arguments = argparse.Namespace

_QUERY_MODULES = (
    ingest,
    profiling,
    preparation,
    neighbours,
    classifiers,
    evaluation,
    experiments,
    streams,
)


def get_warehouse_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs in :mod:`faultcast.queries`, keyed by name."""
    return {
        name: job
        for module in _QUERY_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its result and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        spark = SparkSession.getActiveSession() or build_session()
        arguments.command(spark, arguments).show(arguments.rows, truncate=60)
    except (DataError, FileNotFoundError, FileExistsError) as error:
        print(f"faultcast: {error}", file=sys.stderr)
        return 1
    return 0


def _convert(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Convert ARFF files to CSV, skipping those already converted."""
    files = list_files(spark, arguments.input, "arff")
    lines = read_lines(spark, arguments.input, "arff")
    report = convert_arff(lines, Folder(spark, arguments.output), files)
    return files.select("file_id", "file_name").join(report, "file_id")


def _load(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load CSV files with different schemas into one labelled table."""
    lines = read_lines(spark, arguments.input, "csv")
    return load_labelled(
        CsvFiles(lines), Folder.for_job(spark, arguments.output, lines)
    )


def _watch(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Ingest each CSV file exactly once as it arrives in a folder."""
    output = Folder(spark, arguments.output)
    ingest_csv_folder(arguments.input, output, arguments.interval).awaitTermination()
    return read_ingested(output, "files")


def _explore(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write exploratory analysis reports for a labelled table."""
    df = _read_input(spark, arguments)
    table = LabelledTable.of(df, arguments.target, arguments.ids)
    settings = (arguments.target, arguments.ids)
    return explore(
        table, Folder.for_job(spark, arguments.output, df, settings=settings)
    )


def _experiment(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Profile a labelled table, then cross-validate, tune, rebalance and rank five classifiers."""
    experiment = Experiment(arguments.target, tuple(arguments.ids), arguments.seed)
    if arguments.format == "csv":
        results = experiment.run_on_csv(spark, arguments.input, arguments.output)
    else:
        results = experiment.run(_read_input(spark, arguments), arguments.output)
    return results.orderBy("stage", "rank")


def _study(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Rank five classifiers on each ARFF dataset."""
    files = list_files(spark, arguments.input, "arff")
    lines = read_lines(spark, arguments.input, "arff")
    results = study_raw_files(
        files, lines, Folder(spark, arguments.output), arguments.seed
    )
    return results.orderBy("file_name", "stage", "rank")


def _train(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Fit one classifier on a labelled table and save it."""
    table = LabelledTable.of(
        _read_input(spark, arguments), arguments.target, arguments.ids
    )
    predictor = Predictor.fit(
        table, default_learners(arguments.seed)[arguments.learner]
    )
    predictor.save(Folder(spark, arguments.output))
    return predictor.preparation.statistics(table.features).drop("fit_id")


def _select(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Rank five classifiers with and without SMOTE, and save the best to the model subfolder."""
    df = _read_input(spark, arguments)
    settings = (arguments.target, arguments.ids, arguments.seed)
    output = Folder.for_job(spark, arguments.output, df, settings=settings)
    table = LabelledTable.of(df, arguments.target, arguments.ids)
    return select_model(table, output, arguments.seed).ranking.orderBy("rank")


def _tune(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a grid search for any pyspark.ml classifier, and save the best model as best_model."""
    classifier = arguments.classifier()
    grid = ParamGridBuilder()
    for name, values in arguments.grid.items():
        grid.addGrid(classifier.getParam(name), values)
    if classifier.hasParam("seed"):
        classifier.set(classifier.getParam("seed"), arguments.seed)
    table = LabelledTable.of(
        _read_input(spark, arguments), arguments.target, arguments.ids
    )
    search = GridSearch(classifier, grid.build(), arguments.folds, seed=arguments.seed)
    return search.run(table, arguments.output).candidates.orderBy("candidate")


def _score(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Score a table with a saved classifier."""
    model_dir = Folder(spark, arguments.model)
    df = _read_input(spark, arguments)
    if (model_dir / "stages").exists():
        scores = score_with_pipeline(
            PipelineModel.load(model_dir.path), df, arguments.id
        ).drop("features")
    else:
        scores = Predictor.load(model_dir).score(df, arguments.id)
    return Folder(spark, arguments.output).write(scores)


def _run(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a built-in job on a warehouse folder."""
    job = get_warehouse_jobs()[arguments.job]
    if "output" in inspect.signature(job).parameters:
        return job(spark, arguments.data_dir, arguments.output)
    result = job(spark, arguments.data_dir)
    return Folder(spark, arguments.output).write(result) if arguments.output else result


def _read_input(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.format == "csv":
        return read_csv(spark, arguments.input)
    return spark.read.parquet(require_input(spark, arguments.input))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="faultcast", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    training_commands = (_experiment, _train, _select, _tune)
    for command in (
        _convert,
        _load,
        _watch,
        _explore,
        _study,
        *training_commands,
        _score,
        _run,
    ):
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        commands[command] = subparsers.add_parser(
            name, help=summary, description=summary
        )
        commands[command].set_defaults(command=command)
        if command is not _run:
            commands[command].add_argument("input", help="a file or folder to read")
            commands[command].add_argument("output", help="the folder to write to")

    for command in (_explore, *training_commands, _score):
        commands[command].add_argument(
            "--format", choices=["csv", "parquet"], default="csv"
        )
    for command in (_explore, *training_commands):
        commands[command].add_argument(
            "--target", default=TARGET, help="the true/false column"
        )
        commands[command].add_argument(
            "--ids",
            nargs="+",
            default=[],
            help="numeric non-features, the unique key first",
        )
    for command in (_study, *training_commands):
        commands[command].add_argument("--seed", type=int, default=SEED)
    commands[_watch].add_argument(
        "--interval", help="keep running, e.g. every '1 minute'"
    )
    commands[_train].add_argument(
        "--learner", choices=default_learners(), default="random_forest"
    )
    commands[_tune].add_argument(
        "--classifier",
        required=True,
        type=pkgutil.resolve_name,
        help="its class's full name",
    )
    commands[_tune].add_argument(
        "--grid", required=True, type=json.loads, help='such as {"maxDepth": [3, 5]}'
    )
    commands[_tune].add_argument("--folds", type=int, default=5)
    commands[_score].add_argument(
        "--model", required=True, help="saved by train, select or tune"
    )
    commands[_score].add_argument("--id", required=True, help="the unique integer key")
    commands[_run].add_argument(
        "job", choices=get_warehouse_jobs(), metavar="JOB", help="%(choices)s"
    )
    commands[_run].add_argument(
        "data_dir", help="a folder with one <table>.parquet per table"
    )
    commands[_run].add_argument("--output", help="where to keep what the job writes")
    return parser
