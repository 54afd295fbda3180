"""Test nearest-neighbour search and SMOTE against a brute-force reference."""

from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from faultcast.models.knn import NearestNeighbours
from faultcast.operators.blocks import map_with_partner
from faultcast.operators.cells import CellIndex, _build_splits, _route_to_subcells
from faultcast.operators.distances import VectorSpace, merged_lists
from faultcast.operators.neighbours import NeighbourSearch
from faultcast.operators.smote import generate_synthetic_rows
from faultcast.runtime import TASK_ROWS
from faultcast.schema import DataError
from tests.support import examples, settings, collect_sorted_tuples


def generate_edge_case_points(n_points, seed=0):
    """Generate heavy-tailed points with tied distances, one-third duplicates and far outliers."""
    rng = np.random.default_rng(seed)
    values = rng.lognormal(size=(n_points, 1)) * rng.lognormal(0, 0.3, (n_points, 4))
    values[::4] = rng.integers(3, size=values[::4].shape)
    values[::3] = 1.0
    values[1::50] = 1e7 + rng.normal(0, 1e-3, values[1::50].shape)
    return values


def brute_force_knn(queries, points, k, exclude_self=False):
    """Return sorted ``(row, rank, neighbour)`` tuples and the distance matrix."""
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    if exclude_self:
        np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(distances.round(9), axis=1, kind="stable")[:, :k]
    return [
        (row, rank + 1, neighbour) for (row, rank), neighbour in np.ndenumerate(nearest)
    ], distances


def test_search_matches_brute_force(any_scale):
    points = generate_edge_case_points(1500)
    queries = np.vstack([generate_edge_case_points(600, 1), [[-1e9] * 4]])
    pairs_df = NeighbourSearch().join(
        examples(any_scale, queries, np.zeros(601)),
        examples(any_scale, points, np.zeros(1500)),
    )
    actual = collect_sorted_tuples(
        pairs_df, "row_id", "rank", "neighbour_id", "distance"
    )
    expected, distances = brute_force_knn(queries, points, 5)
    assert [pair[:3] for pair in actual] == expected
    assert all(
        distance == distances[row, neighbour] for row, _, neighbour, distance in actual
    )


def test_self_join_stays_within_dataset_and_excludes_only_query_row(spark):
    datasets = {
        None: generate_edge_case_points(900),
        1: generate_edge_case_points(300, 2)[:, :2],
        2: np.zeros((3, 1)),
    }
    first_df, second_df, third_df = (
        examples(spark, v, np.zeros(len(v)), key) for key, v in datasets.items()
    )
    df = first_df.union(second_df).union(third_df)
    with settings(spark, {TASK_ROWS: 40}):
        pairs = NeighbourSearch(7, exclude_self=True).join(df, df).collect()
    for fit_id, values in datasets.items():
        fit_pairs = [row for row in pairs if row.fit_id == fit_id]
        actual = sorted((row.row_id, row.rank, row.neighbour_id) for row in fit_pairs)
        assert (
            actual == brute_force_knn(values, values, min(7, len(values) - 1), True)[0]
        )


def test_multilevel_index_bounds_cell_size_and_stays_exact(spark):
    values = np.random.default_rng(3).lognormal(size=(4000, 2))
    points_df = examples(spark, values, np.zeros(4000))
    with settings(spark, {TASK_ROWS: 12}):
        index = CellIndex.of(points_df)
        pairs_df = NeighbourSearch(3).join(points_df.where("row_id < 12"), points_df)
    assert len(index.levels) > 1
    cell_sizes = [row[1] for row in index.points.groupBy("cell").count().collect()]
    assert sum(cell_sizes) == 4000 and max(cell_sizes) <= 12
    assert (
        collect_sorted_tuples(pairs_df, "row_id", "rank", "neighbour_id")
        == brute_force_knn(values[:12], values, 3)[0]
    )


@pytest.mark.parametrize("n_points", [1500, 6000])
def test_bounding_box_and_radius_pruning_reduce_cell_visits(
    spark, monkeypatch, n_points
):
    values = np.random.default_rng(5).lognormal(size=(n_points + 300, 5))
    queries_df, points_df = (
        examples(spark, subset, [0] * len(subset)) for subset in np.split(values, [300])
    )

    def count_cell_visits(depth_threshold):
        map_spy = mock.Mock(wraps=map_with_partner)
        monkeypatch.setattr("faultcast.operators.neighbours.map_with_partner", map_spy)
        monkeypatch.setattr(
            "faultcast.operators.neighbours._MANY_HALVINGS", depth_threshold
        )
        with settings(spark, {TASK_ROWS: 40}):
            actual = collect_sorted_tuples(
                NeighbourSearch().join(queries_df, points_df),
                "row_id",
                "rank",
                "neighbour_id",
            )
        assert actual == brute_force_knn(values[:300], values[300:], 5)[0]
        return sum(call.args[0].count() for call in map_spy.call_args_list[1:])

    assert count_cell_visits(5) < 0.9 * count_cell_visits(99)


def test_knn_breaks_distance_ties_by_lowest_row_id(spark):
    train_df = examples(spark, [[0], [0], [1], [-2], [3], [-3]], [1, 1, 0, 0, 1, 0])
    scored_df = NearestNeighbours().fit(train_df).score(examples(spark, [[0]], [0]))
    assert scored_df.first().score == 0.6
    with pytest.raises(DataError, match="5 neighbours"):
        NearestNeighbours().fit(train_df.where("row_id < 4"))


def assert_on_segments(
    synthetic, minority_ids, minority_points, min_nearest_fraction=1.0
):
    """Assert that synthetic rows lie between a minority row and one of its 5 nearest neighbours."""
    base_idx, neighbour_idx = (
        np.searchsorted(minority_ids, synthetic[name])
        for name in ("base_id", "neighbour_id")
    )
    assert (minority_ids[base_idx] == synthetic.base_id).all() and (
        minority_ids[neighbour_idx] == synthetic.neighbour_id
    ).all()
    distances = brute_force_knn(minority_points, minority_points, 5, exclude_self=True)[
        1
    ]
    is_near = (
        distances[base_idx, neighbour_idx]
        <= np.sort(distances, axis=1)[base_idx, 4] + 1e-9
    )
    assert is_near.mean() >= min_nearest_fraction
    u = synthetic.u.to_numpy()[:, None]
    assert ((0 <= u) & (u < 1)).all()
    interpolated = minority_points[base_idx] + u * (
        minority_points[neighbour_idx] - minority_points[base_idx]
    )
    assert np.allclose(np.stack(synthetic.features), interpolated)
    assert sorted(synthetic.row_id) == list(range(1, len(synthetic) + 1))


def test_smote_balances_each_dataset_for_either_minority_class(any_scale):
    values = generate_edge_case_points(300)
    labels = {0: np.arange(300) < 40, 1: np.arange(300) >= 6, 2: np.arange(300) < 150}
    first_df, second_df, third_df = (
        examples(any_scale, values, labels[key], key) for key in labels
    )
    synthetic = generate_synthetic_rows(
        first_df.union(second_df).union(third_df)
    ).toPandas()
    assert synthetic.groupby(["fit_id", "label"]).size().to_dict() == {
        (0, 1): 220,
        (1, 0): 288,
    }
    for fit_id, n_minority in [(0, 40), (1, 6)]:
        fit_rows = synthetic[synthetic.fit_id == fit_id]
        assert_on_segments(fit_rows, np.arange(n_minority), values[:n_minority])


def test_smote_sampling_is_uniform_and_independent_of_partitioning(spark):
    df = examples(
        spark, np.random.default_rng(4).normal(size=(9020, 2)), np.arange(9020) < 10
    )
    synthetic_df = generate_synthetic_rows(df)
    assert collect_sorted_tuples(
        generate_synthetic_rows(df.repartition(3, "row_id"))
    ) == collect_sorted_tuples(synthetic_df)
    pair_counts = [
        row[2]
        for row in synthetic_df.groupBy("base_id", "neighbour_id").count().collect()
    ]
    assert (
        len(pair_counts) == 50
        and sum(pair_counts) == 9000
        and 130 < min(pair_counts)
        and max(pair_counts) < 230
    )


@pytest.mark.parametrize("n_minority", [0, 5])
def test_smote_requires_six_minority_rows(spark, n_minority):
    with pytest.raises(DataError, match=f"there are {n_minority}"):
        generate_synthetic_rows(
            examples(spark, np.zeros((20, 1)), np.arange(20) < n_minority)
        )


def test_rows_are_replicated_to_subcells_in_bounded_batches():
    values = np.random.default_rng(0).normal(size=(2000, 3))
    columns = {"row_id": np.arange(2000), "features": list(values)}
    splits = _build_splits(
        VectorSpace(), pa.table(columns | {"halvings": np.full(2000, 7)})
    )
    table = pa.table(
        columns | {"cell": np.zeros(2000, int), "_within": np.full(2000, np.inf)}
    )
    batch_sizes = [
        batch.num_rows for batch in _route_to_subcells(VectorSpace(), table, splits)
    ]
    assert sum(batch_sizes) == 2000 * 2**7 and max(batch_sizes) <= 12_000


def test_large_cell_search_is_exact_without_replicating_rows(spark, monkeypatch):
    map_spy = mock.Mock(wraps=map_with_partner)
    monkeypatch.setattr("faultcast.operators.neighbours.map_with_partner", map_spy)
    points = generate_edge_case_points(24_000)
    queries = np.vstack([generate_edge_case_points(200, 1), [[-1e9] * 4]])
    pairs_df = NeighbourSearch().join(
        examples(spark, queries, np.zeros(201)),
        examples(spark, points, np.zeros(24_000)),
    )
    assert (
        collect_sorted_tuples(pairs_df, "row_id", "rank", "neighbour_id")
        == brute_force_knn(queries, points, 5)[0]
    )
    assert map_spy.call_count == 1 and map_spy.call_args.args[1].count() > 2**13


@pytest.mark.parametrize("batch_rows", [1, 2, 9])
def test_neighbour_lists_are_merged_and_deduplicated_across_batches(batch_rows):
    def make_row(fit_id, *neighbours):
        field_names = ("neighbour_id", "neighbour_label", "distance")
        return {
            "fit_id": fit_id,
            "_found": [dict(zip(field_names, (n, 0, dist))) for n, dist in neighbours],
        }

    rows = [
        make_row(None, (4, 1.0), (5, 3.0)),
        make_row(None, (4, 1.0)),
        make_row(None, (2, 1 + 1e-12)),
    ]
    batches = pa.Table.from_pylist([*rows, make_row(0, (7, 2.0))]).to_batches(
        batch_rows
    )
    merged = pa.Table.from_batches(merged_lists(2, batches)).to_pylist()
    assert merged == [make_row(None, (2, 1 + 1e-12), (4, 1.0)), make_row(0, (7, 2.0))]
