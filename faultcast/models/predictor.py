"""A classifier bundled with its preprocessing, saved as one unit and used to score raw rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.numbers import quoted
from faultcast.functions.quality import prediction
from faultcast.models.base import Learner, Model
from faultcast.models.logistic import LogisticRegression
from faultcast.models.naive_bayes import (
    NaiveBayes,
    NaiveBayesModel,
    fit_from_raw_moments,
)
from faultcast.models.saving import read_model, write_model
from faultcast.operators.joins import Lookup, null_safe_join
from faultcast.operators.labelled import LabelledTable, to_examples
from faultcast.operators.moments import class_moments
from faultcast.operators.ordered import with_row_number
from faultcast.operators.preparation import Preparation
from faultcast.runtime import in_parallel, materialize
from faultcast.sources.storage import Folder

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class Predictor:
    """A fitted model with its feature names and preprocessing statistics.

    If ``by`` names an integer column, each of its values gets a separate model and statistics.
    """

    features: Sequence[str]
    preparation: Preparation
    model: Model
    by: str | None = None

    @classmethod
    def fit(
        cls, table: LabelledTable, learner: Learner, by: str | None = None
    ) -> Predictor:
        """Fit the preprocessing and then the classifier on the labelled rows of a table."""
        examples = table.examples(by)
        if isinstance(learner, NaiveBayes):
            return cls.naive_bayes(
                table.features, materialize(class_moments(examples)), by
            )
        preparation = Preparation.fit(examples)
        if by is None:
            preparation.require_classes(
                2 if isinstance(learner, LogisticRegression) else 1
            )
        return cls(
            table.features,
            preparation,
            learner.fit(preparation.transform(examples)),
            by,
        )

    @classmethod
    def fit_once(
        cls, path: Folder, table: LabelledTable, learner: Learner, by: str | None = None
    ) -> Predictor:
        """Fit and save a predictor, or load it if an earlier run already saved one."""
        if path.is_finished():
            return cls.load(path)
        predictor = cls.fit(table, learner, by)
        predictor.save(path)
        return predictor

    @classmethod
    def naive_bayes(
        cls, features: Sequence[str], moments: DataFrame, by: str | None = None
    ) -> Predictor:
        """Fit naive Bayes and its preprocessing from the moments of the raw examples alone."""
        return cls(features, *fit_from_raw_moments(moments), by)

    def score(self, df: DataFrame, id_column: str, *keep_columns: str) -> DataFrame:
        """Score raw rows, which must be unique on ``id_column``.

        Returns ``id_column``, ``keep_columns``, ``score`` and ``prediction``.
        """
        if self.by is None and isinstance(self.model, NaiveBayesModel):
            self.preparation.require_classes(2)
        examples = to_examples(df, id_column, self.features, *keep_columns, by=self.by)
        scored = self.model.score(self.preparation.transform(examples))
        return scored.select(
            F.col("row_id").alias(id_column), *keep_columns, "score", prediction()
        )

    def by_feature(self, slot_metrics: DataFrame, how: str = "inner") -> DataFrame:
        """Join each retained ``feature`` and its preprocessing statistics to per-slot metrics."""
        statistics = self.preparation.statistics(self.features)
        return null_safe_join(statistics, slot_metrics, ["fit_id", "slot"], how)

    def importances(self, top: int = 15) -> DataFrame:
        """Rank a forest's features by mean decrease in impurity and flag the ``top`` ones.

        Importances sum to 1, or are all 0 if no tree has a split.
        """
        importances = self.by_feature(self.model.importances(), "left").fillna(
            0.0, "importance"
        )
        ranked = with_row_number(
            importances, ["fit_id"], [F.desc("importance"), "feature"]
        )
        is_top = f"rank <= {top} as is_top"
        return ranked.selectExpr(
            *self._group(), "feature", "importance", "rank", is_top
        )

    def rules(self, tree: int = 0) -> DataFrame:
        """Return one tree's nodes with feature names and thresholds in the original units."""
        statistics = Lookup(
            self.preparation.statistics(self.features), ["fit_id", "slot"]
        )
        nodes = statistics.join(self.model.nodes().where(F.col("tree") == tree), "left")
        threshold = "fill + threshold * scale as threshold"
        stat_columns = ["n_rows", "n_defective", "gini"]
        return nodes.selectExpr(
            *self._group(), "path", "feature", threshold, *stat_columns
        )

    def save(self, output: Folder) -> None:
        """Write the predictor to a staging directory and publish it at ``output``."""
        with output.publishing() as staging:
            in_parallel(
                output.spark,
                lambda: write_model(self.model, staging),
                lambda: (staging / "preparation").write(self.preparation.table),
            )
            (staging / _METADATA_FILE).write_json(
                {"features": self.features, "by": self.by}
            )

    @classmethod
    def load(cls, path: Folder) -> Predictor:
        """Load a predictor written by :meth:`save`."""
        metadata = (path / _METADATA_FILE).read_json()
        preparation = Preparation((path / "preparation").read())
        return cls(metadata["features"], preparation, read_model(path), metadata["by"])

    def _group(self) -> list[str]:
        return [] if self.by is None else [f"fit_id as {quoted(self.by)}"]
