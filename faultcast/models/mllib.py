"""Adapters for using any MLlib classifier in cross-validation or hold-out evaluation."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.runtime import in_parallel, materialize
from faultcast.schema import DataError


@dataclass(frozen=True)
class MllibLearner:
    """Wraps an estimator that uses the default column names and outputs a ``probability``.

    MLlib fits one dataset per call, so this suits folds but does not scale to thousands of files.
    Inputs with more than ``max_fits`` datasets are rejected.
    """

    estimator: Estimator
    max_fits: int = 100

    def fit(self, examples: DataFrame) -> MllibModel:
        """Train on preprocessed examples, running one MLlib fit per dataset concurrently."""
        examples = materialize(examples)
        fit_ids_df = examples.select("fit_id").distinct()
        fit_ids = [row.fit_id for row in fit_ids_df.take(self.max_fits + 1)]
        if not 0 < len(fit_ids) <= self.max_fits:
            raise DataError(
                f"An MLlib estimator needs between 1 and {self.max_fits} data sets"
            )
        fit_tasks = [
            partial(self.estimator.copy().fit, to_mllib_vectors(examples, fit_id))
            for fit_id in fit_ids
        ]
        models = in_parallel(examples.sparkSession, *fit_tasks)
        return MllibModel(dict(zip(fit_ids, models, strict=True)))


@dataclass(frozen=True)
class MllibModel:
    """Fitted MLlib models, keyed by ``fit_id``."""

    models: dict[int | None, Transformer]

    def score(self, df: DataFrame) -> DataFrame:
        """Score a batch DataFrame."""
        scored_dfs = [
            model.transform(to_mllib_vectors(df, fit_id))
            for fit_id, model in self.models.items()
        ]
        passthrough_columns = df.drop("features").columns
        return reduce(DataFrame.unionByName, scored_dfs).select(
            *passthrough_columns, defect_probability()
        )


def to_mllib_vectors(df: DataFrame, fit_id: int | None) -> DataFrame:
    """Filter to the rows for ``fit_id`` and convert their ``features`` to MLlib vectors."""
    filtered_df = df.where(F.col("fit_id").eqNullSafe(fit_id))
    return filtered_df.withColumn("features", array_to_vector(F.col("features")))


def defect_probability() -> Column:
    """Extract the positive-class probability from the ``probability`` vector as ``score``."""
    return vector_to_array(F.col("probability"))[1].alias("score")


def describe_classifier(classifier: Estimator) -> tuple[str, dict[str, str]]:
    """Return the class name and explicitly set params, omitting per-process UIDs and default seeds."""
    explicit_params = filter(classifier.isSet, classifier.params)
    return type(classifier).__name__, {
        param.name: str(classifier.getOrDefault(param)) for param in explicit_params
    }


def require_probabilities(classifier: Estimator) -> None:
    """Fail fast with ``TypeError`` if the classifier does not output probabilities."""
    if not classifier.hasParam("probabilityCol"):
        raise TypeError(f"A {type(classifier).__name__} gives no probabilities")
