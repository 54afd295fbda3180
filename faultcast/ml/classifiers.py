"""Classifiers not available in MLlib, exposed as estimators with ``Params`` and ML persistence.

They take a preprocessed feature vector and a 0/1 label. Random sampling and tie-breaking are keyed
on the unique integer ``idCol``. If a batch DataFrame lacks that column, IDs are generated and the
result is materialized to keep them stable.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark import ml
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters, shared
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.numbers import quoted
from faultcast.functions.quality import prediction
from faultcast.models.base import Learner, Model
from faultcast.models.knn import NearestNeighbours
from faultcast.models.logistic import LogisticRegression
from faultcast.models.saving import read_model, write_model
from faultcast.models.trees.forest import DecisionTree, RandomForest
from faultcast.models.trees.settings import ForestShape
from faultcast.runtime import materialize
from faultcast.schema import SEED
from faultcast.sources.storage import Folder


def _make_param(name: str, doc: str, type_converter=TypeConverters.toInt) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class _ColumnsMixin(
    shared.HasFeaturesCol,
    shared.HasLabelCol,
    shared.HasProbabilityCol,
    shared.HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    idCol = _make_param("idCol", "the unique integer key", TypeConverters.toString)
    defaults: dict[str, object] = {}

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(idCol="row_id", **self.defaults)
        self._set(**params)

    def _examples(self, dataset: DataFrame, **extra_columns: Column) -> DataFrame:
        features = vector_to_array(F.col(quoted(self.getFeaturesCol()))).alias(
            "features"
        )
        columns = [
            *(column.alias(name) for name, column in extra_columns.items()),
            features,
        ]
        if self.getOrDefault(self.idCol) in dataset.columns:
            row_id = F.col(quoted(self.getOrDefault(self.idCol))).cast("long")
            df = dataset.select(row_id.alias("row_id"), *columns)
        elif dataset.isStreaming:
            df = dataset.select(columns).withColumn("row_id", F.xxhash64("features"))
        else:
            indexed_df = dataset.select(
                F.monotonically_increasing_id().alias("row_id"), *columns
            )
            df = materialize(indexed_df)
        return df.selectExpr("row_id & 0 as fit_id", "*")


class LearnerStage(_ColumnsMixin, ml.Estimator):
    """Base estimator that wraps one of this library's learners."""

    @abstractmethod
    def learner(self) -> Learner:
        """Build the learner from this stage's params."""

    def _settings(self) -> list:
        return [self.getOrDefault(name) for name in self.defaults]

    def _fit(self, dataset: DataFrame) -> ClassifierModel:
        label = F.col(quoted(self.getLabelCol())).cast("int")
        model = ClassifierModel(
            self.learner().fit(self._examples(dataset, label=label))
        )
        return self._copyValues(model)


class TreeClassifier(LearnerStage):
    """Decision tree using Gini impurity and exact thresholds, with no depth limit by default."""

    maxDepth = _make_param(
        "maxDepth", "the depth at which nodes no longer split; None for any"
    )
    minSplit = _make_param("minSplit", "the rows that a node needs to split")
    seed = _make_param("seed", "the seed of the random draws")
    defaults = {"maxDepth": None, "minSplit": 2, "seed": SEED}

    def learner(self) -> Learner:
        """Build the decision tree learner from this stage's params."""
        return DecisionTree(*self._settings())


class ForestClassifier(TreeClassifier):
    """Random forest of :class:`TreeClassifier` trees."""

    numTrees = _make_param("numTrees", "the number of trees")
    defaults = {"numTrees": 100} | TreeClassifier.defaults

    def learner(self) -> Learner:
        """Build the random forest learner from this stage's params."""
        *shape_params, seed = self._settings()
        return RandomForest(ForestShape(*shape_params), seed)


class NewtonClassifier(LearnerStage):
    """L2-regularised logistic regression that converges in a few passes despite collinearity."""

    c = _make_param(
        "c", "one over the penalty on the summed loss", TypeConverters.toFloat
    )
    defaults = {"c": 1.0}

    def learner(self) -> Learner:
        """Build the logistic regression learner from this stage's params."""
        return LogisticRegression(*self._settings())


class NeighboursClassifier(LearnerStage):
    """Exact k-nearest neighbours classifier. Its model does not support streaming DataFrames."""

    k = _make_param("k", "the number of voters")
    defaults = {"k": 5}

    def learner(self) -> Learner:
        """Build the k-NN learner from this stage's params."""
        return NearestNeighbours(*self._settings())


class ClassifierModel(_ColumnsMixin, ml.Model):
    """Model fitted by any :class:`LearnerStage`. Adds a probability vector and a prediction."""

    def __init__(self, model: Model | None = None):
        super().__init__()
        self.model = model

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params and the model's tables."""
        return _ClassifierModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with :meth:`write`."""
        return _ClassifierModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector_columns = [
            field.name
            for field in dataset.schema
            if isinstance(field.dataType, VectorUDT)
        ]

        def to_passthrough_column(name: str) -> Column:
            column = F.col(quoted(name))
            return (
                vector_to_array(column) if name in vector_columns else column
            ).alias(name)

        examples = self._examples(
            dataset, row=F.struct(*map(to_passthrough_column, dataset.columns))
        )
        columns = {name: F.col("row")[name] for name in dataset.columns}
        columns |= {name: array_to_vector(columns[name]) for name in vector_columns}
        columns[self.getProbabilityCol()] = array_to_vector(
            F.expr("array(1 - score, score)")
        )
        columns[self.getPredictionCol()] = prediction().cast("double")
        return self.model.score(examples).select(*columns.values()).toDF(*columns)


class _ClassifierModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        write_model(self.instance.model, Folder(self.sparkSession, path) / "data")


class _ClassifierModelReader(DefaultParamsReader):
    def load(self, path: str) -> ClassifierModel:
        stage = super().load(path)
        stage.model = read_model(Folder(self.sparkSession, path) / "data")
        return stage
