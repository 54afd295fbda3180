"""Test exact neighbour search over cells shared by folds, and leakage-free group folds."""

import numpy as np
import pytest
from faultcast.models.logistic import LogisticRegression
from faultcast.models.naive_bayes import NaiveBayes
from faultcast.operators.splits import with_group_folds
from tests.support import examples, frame, impute_and_scale, collect_sorted_tuples

N_ROWS, N_FOLDS, K = 900, 3, 4


@pytest.fixture(scope="module")
def values():
    """Return a feature matrix with missing values, one third duplicate rows and an outlier.

    The fold that holds out the outlier also drops a feature, which only that row populates.
    """
    rng = np.random.default_rng(1)
    values = (rng.lognormal(size=(N_ROWS, 1)) * rng.uniform(1, 2, (N_ROWS, 4))).round(2)
    values[rng.random(values.shape) < 0.15] = np.nan
    values[::3] = [1.5, 1.0, np.nan, 2.0]
    values[:, 1] = np.nan
    values[7] = [300.0, 2.0, np.nan, 1.0]
    return values


def brute_force_fold_neighbours(values, fold_ids):
    for fold in range(N_FOLDS):
        points = impute_and_scale(values[fold_ids != fold], values)
        train_indices = np.flatnonzero(fold_ids != fold)
        for row in np.flatnonzero(fold_ids == fold):
            distances = np.linalg.norm(points[train_indices] - points[row], axis=1)
            for rank, index in enumerate(
                np.lexsort((train_indices, distances.round(9)))[:K], 1
            ):
                yield row, rank, fold, train_indices[index], distances[index]


def test_group_folds_assign_whole_groups_by_size_in_snake_order(spark):
    group_sizes = {10: 9, 11: 7, None: 4, 12: 4, 13: 3, 14: 2, 15: 1}
    df = frame(
        spark,
        [(fit_id,) for fit_id, size in group_sizes.items() for _ in range(size)],
        "fit_id long",
    )
    assignments = with_group_folds(df, 3).collect()
    assert len(assignments) == sum(group_sizes.values())
    assert set(map(tuple, assignments)) == set(zip(group_sizes, [0, 1, 2, 2, 1, 0, 0]))
