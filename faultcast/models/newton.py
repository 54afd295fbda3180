"""Newton's method for logistic regression: per-block derivatives and the update step."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

from faultcast.operators.sweeps import Record
from faultcast.operators.training_sets import Rows, DatasetView

COEFFICIENT_SCHEMA = """
    fit_id long, n_clean long, n_defective long, intercept double, weights array<double>,
    objective double, iterations int, converged boolean
"""

# Extreme outliers make full Newton steps overshoot, so each pass evaluates several step lengths.
_STEP_LENGTHS = np.array([[1.0], [0.5], [0.25]])


@dataclass(frozen=True)
class NewtonSolver:
    """Minimises the summed log loss plus ``penalty / 2`` times the squared weights.

    Each fit's state holds the ``best`` coefficients so far and the candidates to evaluate next
    (``trials``). The intercept is the first element of each coefficient vector.
    """

    penalty: float
    max_iterations: int
    tolerance: float
    view: DatasetView

    def start(self, fit: Record) -> Iterator[SimpleNamespace]:
        """Yield the initial state: an intercept-only model that predicts the base defect rate."""
        initial_coefs = np.append(
            math.log(fit["n_defective"] / fit["n_clean"]), np.zeros(fit["width"])
        )
        progress = {"objective": math.inf, "iterations": 0, "converged": False}
        yield SimpleNamespace(
            best=initial_coefs, trials=initial_coefs[None], **fit, **progress
        )

    def summary_bytes(self, fit: SimpleNamespace) -> int:
        """Estimate the size in bytes of the loss and derivatives; 0 once the fit has finished."""
        is_active = not fit.converged and fit.iterations < self.max_iterations
        return 8 * len(fit.trials) * (fit.width + 2) ** 2 if is_active else 0

    def summarise(
        self, block: Rows, fits: list[SimpleNamespace]
    ) -> Iterator[np.ndarray]:
        """For each fit, yield the block's partial loss and derivatives at every candidate."""
        for fit in fits:
            rows = self.view(block, fit.fit_id)
            design_matrix = np.column_stack(
                [np.ones(len(rows["label"])), rows["features"]]
            )
            yield np.array(
                [
                    _compute_loss_and_derivatives(design_matrix, rows["label"], coefs)
                    for coefs in fit.trials
                ]
            )

    def merge(self, summaries: list[np.ndarray]) -> np.ndarray:
        """Sum the partial aggregates element-wise."""
        return np.sum(summaries, axis=0)

    def advance(self, fit: SimpleNamespace, sums: np.ndarray) -> None:
        """Take a Newton step from the best candidate, or backtrack if all worsen the objective."""
        penalties = np.append(0.0, np.full(fit.width, self.penalty))
        objectives = sums[:, 0] + fit.trials**2 @ penalties / 2
        best_index = objectives.argmin()
        fit.iterations += 1
        if not objectives[best_index] <= fit.objective * (1 + self.tolerance / 10):
            fit.trials = fit.best + _STEP_LENGTHS * (fit.trials[-1] - fit.best) / 2
            return
        fit.best, fit.objective = fit.trials[best_index], objectives[best_index]
        gradient, hessian = np.split(sums[best_index, 1:], [len(penalties)])
        gradient = gradient + penalties * fit.best
        hessian = hessian.reshape(len(penalties), -1) + np.diag(penalties + 1e-10)
        step = np.linalg.solve(hessian, gradient)
        fit.trials, expected_decrease = (
            fit.best - _STEP_LENGTHS * step,
            gradient @ step / 2,
        )
        fit.converged = bool(
            expected_decrease <= self.tolerance * max(fit.objective, 1.0)
        )
        if fit.converged:
            fit.best, fit.objective = fit.trials[0], fit.objective - expected_decrease


def coefficients(fit: SimpleNamespace) -> Iterator[Record]:
    """Yield a finished fit as a record for ``COEFFICIENT_SCHEMA``."""
    yield vars(fit) | {"intercept": fit.best[0], "weights": fit.best[1:]}


def _compute_loss_and_derivatives(
    design_matrix: np.ndarray, labels: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    """Return the log loss, gradient and flattened Hessian concatenated into one array."""
    log_odds = design_matrix @ coefs
    softplus = np.logaddexp(0, log_odds)
    probability = np.exp(log_odds - softplus)
    gradient = (probability - labels) @ design_matrix
    hessian = (design_matrix.T * (probability * (1 - probability))) @ design_matrix
    return np.concatenate(
        [[np.sum(softplus - labels * log_odds)], gradient, hessian.ravel()]
    )
