"""Settings shared by distributed (trunk) and task-local (branch) tree training."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from faultcast.schema import SEED

# Position of a threshold within the gap between two training values. It is just past the midpoint,
# so that a value exactly at the midpoint goes left regardless of rounding errors from scaling.
_THRESHOLD_GAP_FRACTION = 0.500001


def split_threshold(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return a threshold that sends ``low`` to the left child and ``high`` to the right."""
    midpoint = low + _THRESHOLD_GAP_FRACTION * (high - low)
    return np.where(midpoint < high, midpoint, low)


@dataclass(frozen=True)
class ForestShape:
    """The number of trees in a forest and their stopping criteria.

    ``max_depth=None`` means unlimited depth; ``min_split`` is the minimum row count to split a node.
    """

    n_trees: int = 100
    max_depth: int | None = None
    min_split: int = 2

    def __post_init__(self) -> None:
        if self.n_trees < 1 or self.min_split < 2 or self.depth_limit < 0:
            raise ValueError(f"Not a possible forest: {self}")

    @property
    def depth_limit(self) -> float:
        """The depth at which nodes no longer split."""
        return math.inf if self.max_depth is None else self.max_depth


@dataclass(frozen=True)
class GrowthConfig:
    """Tree training configuration.

    ``randomised`` trees train on a bootstrap sample and consider ``floor(sqrt(d))`` of the ``d``
    features at each node. Otherwise, trees use all rows and consider all features.
    """

    shape: ForestShape
    randomised: bool
    seed: int = SEED
