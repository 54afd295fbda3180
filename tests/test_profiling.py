"""Test data profiling against known results for small tables and NumPy for generated ones."""

import numpy as np
import pandas as pd
import pytest
from faultcast.queries import profiling
from faultcast.schema import METRICS
from tests.support import frame


def test_approx_quartiles_are_within_rank_error_and_outlier_counts_are_exact(
    spark, warehouse
):
    modules = pd.read_parquet(f"{warehouse}/modules.parquet")
    profile = profiling.approx_outlier_profile(spark, warehouse).collect()
    assert sorted(row.feature for row in profile) == sorted(METRICS)
    for row in profile:
        values = modules[row.feature].dropna().to_numpy()
        assert (row.n_values, row.min, row.max) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, quartile in [
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ]:
            assert (values < quartile).mean() <= probability + 0.001
            assert (values <= quartile).mean() >= probability - 0.001
        assert row.fence_hi == row.q3 + 1.5 * (row.q3 - row.q1)
        assert (
            row.n_outliers == ((values < row.fence_lo) | (values > row.fence_hi)).sum()
        )
