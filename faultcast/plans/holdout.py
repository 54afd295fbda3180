"""Compare classifiers on a train/test split, before and after SMOTE."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.quality import CONFUSION_COUNT_COLUMNS, prediction
from faultcast.models.base import BlockLearner, Learner, Model
from faultcast.models.knn import NearestNeighbours
from faultcast.models.logistic import LogisticRegression
from faultcast.models.naive_bayes import NaiveBayes
from faultcast.models.trees.forest import DecisionTree, RandomForest
from faultcast.operators.evaluation import class_report, compare_metrics, rank_by_metric
from faultcast.operators.joins import Lookup, null_safe_join
from faultcast.operators.labelled import class_counts
from faultcast.operators.preparation import Preparation
from faultcast.operators.roc import evaluate
from faultcast.operators.smote import (
    rebalancing_summary,
    generate_synthetic_rows,
    to_training_examples,
    append_synthetic_rows,
)
from faultcast.operators.splits import with_split
from faultcast.operators.training_sets import TrainingSets
from faultcast.runtime import memoize
from faultcast.schema import SEED
from faultcast.sources.storage import Folder

RESULT_COLUMNS = (
    *CONFUSION_COUNT_COLUMNS,
    "accuracy",
    "precision",
    "recall",
    "f1",
    "auc",
    "rmse",
    "rank",
)

# Holding out 20% of this many rows leaves the five training rows that k-NN requires.
_MIN_ROWS = 7


def default_learners(seed: int = SEED) -> dict[str, Learner]:
    """Return the five classifiers to compare, in tie-breaking order."""
    return {
        "random_forest": RandomForest(seed=seed),
        "naive_bayes": NaiveBayes(),
        "logistic_regression": LogisticRegression(),
        "decision_tree": DecisionTree(seed=seed),
        "knn": NearestNeighbours(),
    }


@dataclass(frozen=True)
class Holdout:
    """Training and test examples, both preprocessed using training set statistics only."""

    train: DataFrame
    test: DataFrame
    preparation: Preparation

    @classmethod
    def split(
        cls,
        examples: DataFrame,
        output: Folder,
        test_share: float = 0.2,
        seed: int = SEED,
    ) -> Holdout:
        """Split and preprocess every dataset.

        Writes ``examples``, partitioned by split, and ``preparation``.
        """
        if output.is_finished():
            preparation = Preparation((output / "preparation").read())
        else:
            split_df = with_split(examples, test_share, seed)
            preparation = Preparation.fit(split_df.where("split = 'train'"))
            with output.publishing() as staging_dir:
                (staging_dir / "examples").write(
                    preparation.transform(split_df), ["split"]
                )
                (staging_dir / "preparation").write(preparation.table)
        prepared = (output / "examples").read()
        splits = (
            prepared.where(F.col("split") == name).drop("split")
            for name in ("train", "test")
        )
        return cls(*splits, preparation)

    def rebalanced(self, output: Folder, seed: int = SEED) -> Holdout:
        """Return a holdout with SMOTE-balanced training classes and the same test rows."""
        balanced = to_training_examples(rebalance(self.train, output, seed))
        return Holdout(balanced, self.test, self.preparation)

    def packed(self) -> TrainingSets:
        """Pack the training rows into blocks for learners that scan them many times."""
        return TrainingSets.of(self.train)

    def fit(self, learner: Learner) -> Model:
        """Train a learner on the training rows."""
        return learner.fit(self.train)

    def tested(self, learner: Learner) -> DataFrame:
        """Fit a learner and score the test rows, for callers that do not need the model."""
        return self.fit(learner).score(self.test)

    def tester(self) -> Callable[[Learner], DataFrame]:
        """Return a function that computes a learner's test scores; calls share the packed rows."""
        get_training_sets = memoize(self.packed)

        def score_test_set(learner: Learner) -> DataFrame:
            if isinstance(learner, BlockLearner):
                return learner.score_once(get_training_sets(), self.test).select(
                    "*", prediction()
                )
            return self.tested(learner).select("*", prediction())

        return score_test_set

    def scores(self, learners: Mapping[str, Learner], output: Folder) -> DataFrame:
        """Train the learners concurrently and write their test scores, partitioned by ``model``."""
        score_test_set = self.tester()
        builders = {
            f"model={name}": partial(score_test_set, learners[name])
            for name in learners
        }
        return union_with_key(
            "model", dict(zip(learners, output.tables(**builders), strict=True))
        )

    def compare(self, learners: Mapping[str, Learner], output: Folder) -> DataFrame:
        """Rank the learners on each dataset; writes ``scores``, ``class_report``, ``results``."""
        scores = self.scores(learners, output / "scores")
        _, results = output.tables(
            class_report=lambda: class_report(scores, ["fit_id", "model"]),
            results=lambda: self._results(scores, list(learners)),
        )
        return results

    def _results(self, scores: DataFrame, models: Sequence[str]) -> DataFrame:
        train_counts = self.train.groupBy("fit_id").agg(F.count("*").alias("n_train"))
        tie_breaker = F.array_position(F.lit(models), F.col("model"))
        ranking = rank_by_metric(
            evaluate(scores, ["fit_id", "model"]), "f1", ["fit_id"], tie_breaker
        )
        return null_safe_join(ranking, train_counts, ["fit_id"]).selectExpr(
            "fit_id",
            "model",
            "n_train",
            "tn + fp + fn + tp as n_test",
            "fn + tp as n_defective",
            *RESULT_COLUMNS,
        )


def find_trainable_datasets(examples: DataFrame, min_per_class: int = 2) -> Lookup:
    """Return the datasets that all five classifiers can be trained on, for a ``left_semi`` join."""
    condition = f"least(n_clean, n_defective) >= {min_per_class} and n_clean + n_defective >= {_MIN_ROWS}"
    return Lookup(class_counts(examples).where(condition), ["fit_id"])


def rebalance(prepared: DataFrame, output: Folder, seed: int = SEED) -> DataFrame:
    """Write and return the ``balanced`` table; ``class_counts`` reports what SMOTE added."""
    balanced = (output / "balanced").table(
        lambda: append_synthetic_rows(
            prepared, generate_synthetic_rows(prepared, seed=seed)
        )
    )
    (output / "class_counts").table(lambda: rebalancing_summary(balanced))
    return balanced


def compare_smote_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare F1 and recall in two :meth:`Holdout.compare` results, and count the synthetic rows."""
    comparison = compare_metrics(
        before, after, ["fit_id", "model", "n_test"], ["n_train", "f1", "recall"]
    )
    return comparison.drop("n_train_before", "n_train_after").withColumnRenamed(
        "delta_n_train", "n_synthetic"
    )


def union_with_key(key_column: str, tables: Mapping[object, DataFrame]) -> DataFrame:
    """Union tables with the same columns, prepending each table's key as ``key_column``."""
    keyed_dfs = [
        table.select(F.lit(key).alias(key_column), "*") for key, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, keyed_dfs)
