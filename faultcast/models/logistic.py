"""L2-regularised logistic regression for many datasets at once, using Newton's method.

Code metrics are so collinear that gradient methods need hundreds of passes over the data, which
MLlib would repeat for every fold or codebase. Newton's method needs only a few, shared by all
datasets. Rows are packed into blocks and materialized once. In each iteration, tasks compute the
loss, gradient and Hessian of their blocks, and a tree reduction sums the partial results. The cost
is quadratic in the number of features.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.numbers import sigmoid
from faultcast.functions.unrolled import clamped_feature_sql, unrolled_sum
from faultcast.models.base import BlockLearner
from faultcast.models.newton import COEFFICIENT_SCHEMA, NewtonSolver, coefficients
from faultcast.operators.joins import Lookup
from faultcast.operators.sweeps import ModelStates
from faultcast.operators.training_sets import TrainingSets

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticRegression(BlockLearner):
    """Minimises the summed log loss plus ``|weights|^2 / (2 c)``; the intercept is not penalised.

    A fit has converged once the objective is within a relative ``tolerance`` of its minimum.
    """

    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-11

    def fit(self, examples: DataFrame | TrainingSets) -> LogisticModel:
        """Train on preprocessed examples, skipping datasets that contain only one class."""
        training_sets = TrainingSets.of(examples)
        solver = NewtonSolver(
            1 / self.c, self.max_iterations, self.tolerance, training_sets.view
        )
        two_class_fits = training_sets.fits.where("n_clean > 0 and n_defective > 0")
        states = ModelStates.fitted(
            two_class_fits, solver.start, solver, training_sets.blocks
        )
        return LogisticModel(states.flat_map(coefficients, COEFFICIENT_SCHEMA))


class LogisticModel:
    """Holds each dataset's class counts, ``intercept``, ``weights`` and convergence status."""

    def __init__(self, coefficients: DataFrame):
        self._lookup = Lookup(
            coefficients,
            ["fit_id"],
            width=F.max(F.size("weights")),
            n_stopped=F.expr("count_if(not converged)"),
        )
        if n_unconverged := self._lookup.facts["n_stopped"]:
            _LOG.warning(
                "%d logistic regressions stopped before they converged", n_unconverged
            )

    @property
    def coefficients(self) -> DataFrame:
        """The fitted coefficients, with ``objective``, ``iterations`` and ``converged`` columns."""
        return self._lookup.table

    def score(self, df: DataFrame) -> DataFrame:
        """Score a batch or streaming DataFrame."""
        feature_indices = range(self._lookup.facts["width"] or 0)
        dot_product = unrolled_sum(
            [f"{clamped_feature_sql(i)} * get(weights, {i})" for i in feature_indices]
        )
        score = sigmoid(F.col("intercept") + dot_product).alias("score")
        return self._lookup.join(df).select(*df.drop("features").columns, score)

    def tables(self) -> dict[str, DataFrame]:
        """Return the fitted state as named DataFrames."""
        return {"coefficients": self.coefficients}
