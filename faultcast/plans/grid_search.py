"""Grid search for any ``pyspark.ml`` classifier, resumable after every candidate and fold.

``CrossValidator`` uses unstratified folds, keeps only mean metrics, and loses all its fits when
interrupted. Here each fold is preprocessed once from its own training rows and shared by the
candidates, which are fitted concurrently, and each result is written as soon as it is available.
This library's own classifiers need no per-fold copy: all folds of a candidate are fitted together
on rows that are materialized once.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.param import Param
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.ml.chain import score_with_pipeline, load_or_fit_pipeline
from faultcast.ml.classifiers import LearnerStage
from faultcast.models.mllib import (
    defect_probability,
    describe_classifier,
    require_probabilities,
    to_mllib_vectors,
)
from faultcast.operators.evaluation import confusion_metrics, rank_candidates
from faultcast.operators.labelled import LabelledTable
from faultcast.operators.roc import evaluate
from faultcast.operators.splits import with_split
from faultcast.plans.cross_validation import Folds, in_folds
from faultcast.runtime import (
    in_parallel,
    materialize,
    materialize_with_metrics,
    memoize,
    get_shuffle_partitions,
    task_rows,
)
from faultcast.schema import SEED, DataError
from faultcast.sources.storage import Folder

# Iterative fits run many short jobs, so each concurrent fit gets a share of the cores.
_FITS_SHARING_CORES = 4

# An iteration does little work per row, so each task streams this multiple of `taskRows` rows.
_ROWS_PER_TASK = 8

# MLlib caches a copy of the rows for each fit and rereads it in every iteration. To stay in
# memory, concurrent fits are limited to this multiple of `taskRows` cached rows per core.
_CACHED_PER_CORE = 16


class GridSearchResult(NamedTuple):
    """One row per candidate, and the refitted best model as loaded from its saved location."""

    candidates: DataFrame
    best: PipelineModel


@dataclass(frozen=True)
class GridSearch:
    """Search a parameter ``grid``, e.g. from ``ParamGridBuilder``, for a probabilistic classifier.

    Candidates are numbered from 1 in grid order. The best has the highest mean F1 over
    stratified folds of the training rows, with ties broken by the lowest number.
    """

    classifier: Estimator
    grid: Sequence[Mapping[Param, Any]]
    n_folds: int = 5
    test_share: float = 0.2
    seed: int = SEED

    def __post_init__(self) -> None:
        require_probabilities(self.classifier)
        parent_uids = {param.parent for settings in self.grid for param in settings}
        if not self.grid or not parent_uids <= {self.classifier.uid}:
            raise ValueError(
                "The grid needs candidates, with the params of this very classifier"
            )

    def run(self, table: LabelledTable, output: str | None = None) -> GridSearchResult:
        """Run the search, refit the best candidate on all training rows, and test only that model.

        The candidates table has one column per parameter, plus ``fold_f1``, ``mean_f1``,
        ``is_best``, ``n_test``, ``test_f1`` and ``test_auc``. These outputs are written to the
        output directory and reused when resuming:

        - ``examples``: the raw rows, partitioned by split;
        - ``folds``: the confusion counts and F1 of every candidate and fold;
        - ``best_model``: the preprocessing and best model, readable with ``PipelineModel.load``;
        - ``candidates``: the result.
        """
        job_dir = Folder.for_job(
            table.frame.sparkSession,
            output,
            table.examples(),
            settings=self._described(table),
        )
        examples = (job_dir / "examples").table(
            lambda: with_split(table.examples(), self.test_share, self.seed), ["split"]
        )
        train, test = (
            examples.where(F.col("split") == split) for split in ("train", "test")
        )
        results = self._fold_results(train.drop("split"), job_dir / "folds")
        ranking = materialize(rank_candidates(results))
        best_candidate_id = ranking.where("is_best").first().candidate
        best_estimator = self.classifier.copy(dict(self.grid[best_candidate_id - 1]))
        best_model = load_or_fit_pipeline(
            job_dir / "best_model", _to_wide_table(table, train), best_estimator
        )

        def build_candidates() -> DataFrame:
            scores = score_with_pipeline(
                best_model,
                _to_wide_table(table, test).frame,
                "row_id",
                "fit_id",
                "label",
            )
            metrics = evaluate(scores, ["fit_id"]).first()
            return ranking.select(
                "candidate",
                *self._setting_columns(),
                F.lit(metrics.tn + metrics.fp + metrics.fn + metrics.tp)
                .cast("long")
                .alias("n_test"),
                *ranking.drop("candidate").columns,
                F.when(F.col("is_best"), metrics.f1).alias("test_f1"),
                F.when(F.col("is_best"), F.lit(metrics.auc).cast("double")).alias(
                    "test_auc"
                ),
            )

        return GridSearchResult(
            (job_dir / "candidates").table(build_candidates), best_model
        )

    def _fold_results(self, train: DataFrame, output: Folder) -> DataFrame:
        get_folds = memoize(partial(self._folds, train))
        jobs = []
        get_scorer = memoize(lambda: get_folds().tester())
        fold_loaders = [
            memoize(partial(_prepare_fold, get_folds, fold))
            for fold in range(self.n_folds)
        ]
        get_semaphore = memoize(
            lambda: _create_fit_semaphore(get_folds(), self.n_folds)
        )
        for candidate_id, settings in enumerate(self.grid, 1):
            candidate, candidate_dir = (
                self.classifier.copy(dict(settings)),
                output / f"candidate={candidate_id}",
            )
            fold_paths = {
                fold: candidate_dir / f"fold={fold}" for fold in range(self.n_folds)
            }
            pending_paths = {
                fold: path
                for fold, path in fold_paths.items()
                if not path.is_finished()
            }
            if pending_paths and isinstance(candidate, LearnerStage):
                jobs.append(
                    partial(
                        _evaluate_folds_jointly, candidate, get_scorer, pending_paths
                    )
                )
            else:
                for fold, path in pending_paths.items():
                    jobs.append(
                        partial(
                            _evaluate_fold,
                            candidate,
                            fold_loaders[fold],
                            get_semaphore,
                            path,
                        )
                    )
        in_parallel(output.spark, *jobs)
        return output.spark.read.parquet(output.path)

    def _folds(self, train: DataFrame) -> Folds:
        folds = in_folds(train, self.n_folds, self.seed)
        folds.preparation.require_classes()
        if folds.preparation.table.count() < self.n_folds:
            raise DataError(f"There are too few training rows for {self.n_folds} folds")
        return folds

    def _setting_columns(self) -> list[Column]:
        names = dict.fromkeys(
            param.name for settings in self.grid for param in settings
        )
        param_maps = [
            _params_by_name(self.classifier.extractParamMap(dict(settings)))
            for settings in self.grid
        ]
        value_arrays = (
            F.array(*(F.lit(params.get(name)) for params in param_maps))
            for name in names
        )
        columns = (F.element_at(values, F.col("candidate")) for values in value_arrays)
        return [column.alias(name) for column, name in zip(columns, names)]

    def _described(self, table: LabelledTable) -> tuple:
        search_config = (
            list(map(_params_by_name, self.grid)),
            self.n_folds,
            self.test_share,
            self.seed,
        )
        return describe_classifier(self.classifier), *search_config, table.features


def _params_by_name(settings: Mapping[Param, Any]) -> dict[str, Any]:
    literal_types = (type(None), bool, int, float, str, list)
    return {
        param.name: value if isinstance(value, literal_types) else str(value)
        for param, value in settings.items()
    }


def _prepare_fold(folds: Callable[[], Folds], fold: int) -> tuple[DataFrame, DataFrame]:
    """Return a fold's training rows, materialized once for all candidates, and its held-out rows."""
    train, stats = materialize_with_metrics(
        to_mllib_vectors(folds().train, fold), n_rows=F.count("*")
    )
    spark = train.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_full_tasks = stats["n_rows"] // task_rows(spark)
    cores_per_fit = math.ceil(
        n_cores / min(_max_concurrent_fits(spark, stats["n_rows"]), _FITS_SHARING_CORES)
    )
    n_aligned_tasks = cores_per_fit * math.ceil(
        n_full_tasks / (cores_per_fit * _ROWS_PER_TASK)
    )
    n_tasks = max(
        min(n_full_tasks, n_aligned_tasks),
        get_shuffle_partitions(spark) // _FITS_SHARING_CORES,
        1,
    )
    return train.coalesce(n_tasks), to_mllib_vectors(folds().test, fold)


def _max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    max_cached_rows = (
        _CACHED_PER_CORE * task_rows(spark) * spark.sparkContext.defaultParallelism
    )
    return max(max_cached_rows // max(n_rows, 1), 1)


def _create_fit_semaphore(folds: Folds, n_folds: int) -> threading.Semaphore:
    n_rows = folds.parts.count() * (n_folds - 1) // n_folds
    return threading.Semaphore(_max_concurrent_fits(folds.parts.sparkSession, n_rows))


def _evaluate_fold(
    candidate: Estimator,
    sides: Callable[[], tuple],
    turns: Callable[[], threading.Semaphore],
    output: Folder,
) -> None:
    train, held_out = sides()
    with turns():
        model = candidate.fit(train)
    scores = model.transform(held_out).select("label", defect_probability())
    output.write(confusion_metrics(scores, [], "f1"))


def _evaluate_folds_jointly(
    candidate: LearnerStage,
    tester: Callable[[], Callable],
    outputs: Mapping[int, Folder],
) -> None:
    results = materialize(
        confusion_metrics(tester()(candidate.learner()), ["fold"], "f1")
    )
    for fold, output in outputs.items():
        output.write(results.where(F.col("fold") == fold).drop("fold"))


def _to_wide_table(table: LabelledTable, examples: DataFrame) -> LabelledTable:
    """Expand the feature array of the table's raw examples back into one column per feature."""
    feature_columns = [
        F.col("features")[index].alias(name)
        for index, name in enumerate(table.features)
    ]
    wide_df = examples.select("fit_id", "row_id", "label", *feature_columns)
    return replace(table, frame=wide_df, target="label", ids=("row_id", "fit_id"))
