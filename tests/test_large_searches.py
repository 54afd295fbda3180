"""Test that neighbour searches bound disk and task memory usage without changing results."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from faultcast.operators import distances
from faultcast.operators.blocks import array_column
from tests.support import examples, measure_peak_memory, collect_sorted_tuples


def block(values, radius=np.inf):
    n_rows, n_features = values.shape
    columns = {"row_id": np.arange(n_rows), "label": np.zeros(n_rows, np.int32)}
    features = array_column(values.ravel(), np.full(n_rows, n_features))
    return pa.table(columns | {"features": features, "radius": np.full(n_rows, radius)})


def assert_nearest_neighbours(result, queries, points):
    for index in range(0, len(queries), len(queries) // 50):
        rounded_distances = np.rint(
            np.linalg.norm(points - queries[index], axis=1) * distances.TIE_SCALE
        )
        neighbour_ids = [
            neighbour["neighbour_id"] for neighbour in result["_found"][index].as_py()
        ]
        assert neighbour_ids == rounded_distances.argsort(kind="stable")[:5].tolist()


def test_each_box_is_preprocessed_once_across_query_batches(monkeypatch):
    values = np.random.default_rng(0).integers(9, size=(11_000, 4)) / 7
    queries, points = values[:1000], values[1000:]
    monkeypatch.setattr(distances, "_PROBES_AT_ONCE", 50)
    with mock.patch.object(np, "median", wraps=np.median) as median_spy:
        result = distances.search_cell(5, block(queries), block(points))
    assert median_spy.call_count < 30
    assert_nearest_neighbours(result, queries, points)


@pytest.mark.parametrize("n_points", [4000, 16_000])
def test_memory_is_bounded_when_radius_covers_whole_cell(n_points):
    queries, points = np.split(
        np.random.default_rng(0).normal(size=(600 + n_points, 21)), [600]
    )
    query_block = block(queries, radius=100.0)
    cell = block(points)
    result, peak_bytes = measure_peak_memory(
        lambda: distances.search_cell(5, query_block, cell)
    )
    assert peak_bytes < 64 * 2**20
    assert_nearest_neighbours(result, queries, points)


def test_initial_radius_is_computed_without_copying_all_queries():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(100_000, 3)) @ rng.normal(size=(3, 21))
    query_block = block(queries)
    cell = block(queries[:9000])
    result, peak_bytes = measure_peak_memory(
        lambda: distances.search_cell(5, query_block, cell)
    )
    assert peak_bytes < 2 * queries.nbytes
    assert_nearest_neighbours(result, queries, queries[:9000])
