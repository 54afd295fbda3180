"""Classifier interfaces used by the experiment plans."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from faultcast.operators.training_sets import TrainingSets


class Model(Protocol):
    """One fitted classifier per ``fit_id``."""

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the preprocessed ``features`` with ``score``, the probability of a defect.

        Each row is scored by the classifier for its ``fit_id``, and is dropped if there is none.
        """


class Learner(Protocol):
    """An unfitted classifier and its hyperparameters."""

    def fit(self, examples: DataFrame) -> Model:
        """Train one model per ``fit_id`` on preprocessed examples."""


class BlockLearner(ABC):
    """A learner that trains on packed row blocks, which can be shared across learners and folds."""

    @abstractmethod
    def fit(self, examples: DataFrame | TrainingSets) -> Model:
        """Train one model per ``fit_id`` on preprocessed examples."""

    def score_once(
        self, examples: DataFrame | TrainingSets, df: DataFrame
    ) -> DataFrame:
        """Fit on ``examples`` and score ``df``. The model is not reused, so it need not be kept."""
        return self.fit(examples).score(df)


@dataclass(frozen=True)
class PretrainedLearner:
    """Adapts a fitted model to the :class:`Learner` interface for use in model comparisons."""

    model: Model

    def fit(self, examples: DataFrame) -> Model:
        """Return the model, which must have been trained on these examples."""
        return self.model
