"""Test the distributed split search against the single-task, sort-based search."""

import pickle
from types import SimpleNamespace

import numpy as np
import pytest

from faultcast.models.trees import cuts
from faultcast.models.trees.branches import node_paths
from faultcast.models.trees.exits import as_branch
from faultcast.models.trees.growing import grow_branches
from faultcast.models.trees.settings import GrowthConfig, ForestShape
from faultcast.models.trees.trunk import TrunkGrowth
from faultcast.operators.training_sets import DatasetView, taken
from tests.support import measure_peak_memory

ROOT_NODE = {"tree": 3, "stage": 0, "path": "", "lineage": []}


def generate_edge_case_rows(seed, n_rows=150):
    """Generate rows with ties, adjacent floats, near-zero values and extreme magnitudes."""
    rng = np.random.default_rng(seed)
    near_one = 1 + rng.integers(6, size=n_rows) * np.finfo(float).eps
    wide_range = rng.choice([-1, 1], n_rows) * 10.0 ** rng.integers(-300, 300, n_rows)
    near_zero = rng.choice([-0.0, 0.0, 5e-324, -5e-324], n_rows)
    columns = [
        near_one,
        wide_range,
        near_zero,
        rng.normal(size=n_rows),
        *np.ones((5, n_rows)),
    ]
    labels = rng.random(n_rows) < 0.3 + 0.3 * (
        columns[seed % 4] > np.median(columns[seed % 4])
    )
    features = np.column_stack(columns)
    return {
        "row_id": np.arange(n_rows),
        "label": labels.astype(np.int8),
        "features": features,
    }


def grow_tree_with_summaries(rows, config, n_bins=4):
    """Grow a full tree as one trunk over three blocks; return it, its weights and all summaries."""
    inner_edges = np.sort(rows["features"], axis=0)[:: len(rows["label"]) // n_bins][
        1:n_bins
    ]
    edges = np.pad(inner_edges.T, [(0, 0), (1, 1)], constant_values=(-np.inf, np.inf))
    bins = (rows["features"][:, None] > inner_edges).sum(axis=1).T.astype(np.uint8)
    blocks = [
        (taken(rows, indices), {0: SimpleNamespace(edges=edges, bins=bins[:, indices])})
        for indices in np.split(np.arange(len(rows["label"])), [1, 60])
    ]
    grower = TrunkGrowth(config, 0, DatasetView(), max_levels=1000, max_nodes=1000)
    (trunk,) = grower.start(
        {"fit_id": 0, "width": len(edges), "path": "", "trees": [3]}
    )
    summaries = []
    while n_bytes := grower.summary_bytes(trunk):
        summaries.append(
            grower.merge([next(grower.summarise(block, [trunk])) for block in blocks])
        )
        assert len(pickle.dumps(summaries[-1])) < n_bytes + 600 * len(summaries[-1])
        grower.advance(trunk, summaries[-1])
    return trunk, grower.weights(trunk, rows), summaries


@pytest.mark.parametrize("n_cells", [8, 2**16])
@pytest.mark.parametrize("randomised", [False, True])
@pytest.mark.parametrize("seed", range(4))
def test_histogram_refinement_matches_sort_based_splits(
    monkeypatch, seed, randomised, n_cells
):
    monkeypatch.setattr(cuts, "_CELLS", n_cells)
    rows = generate_edge_case_rows(seed)
    config = GrowthConfig(ForestShape(4), randomised)
    trunk, weights, _ = grow_tree_with_summaries(rows, config)
    (actual,) = as_branch(0, trunk)
    (expected,) = grow_branches(
        [ROOT_NODE], rows | {"weights": weights[:, None]}, config
    ).to_pylist()
    assert sorted(trunk.nodes) == sorted(node_paths("", expected["slot"]))
    for name in ("slot", "n_rows", "n_defective"):
        assert actual[name] == expected[name]
    is_internal = np.array(actual["slot"]) >= 0
    assert (np.array(actual["threshold"]) == expected["threshold"])[is_internal].all()


def test_histogram_is_computed_only_for_smaller_child():
    trunk, _, summaries = grow_tree_with_summaries(
        generate_edge_case_rows(0), GrowthConfig(ForestShape(4), False)
    )
    histogram_paths = {
        path
        for summary in summaries
        for path in summary
        if isinstance(summary[path], np.ndarray)
    }
    assert len(histogram_paths) > 10
    for path in histogram_paths - {""}:
        assert 2 * trunk.nodes[path].counts[0] <= trunk.nodes[path[:-1]].counts[0]
        assert len(histogram_paths & {path[:-1] + "L", path[:-1] + "R"}) == 1


def test_shared_passes_split_large_input_into_task_sized_nodes():
    rng = np.random.default_rng(0)
    values = rng.integers(2, size=(8000, 9))
    labels = rng.integers(2, size=8000).astype(np.int8)
    rows = {
        "row_id": np.arange(8000),
        "label": labels,
        "features": values.astype(float),
    }
    edges = np.tile([-np.inf, 0.0, np.inf], (9, 1))
    block = rows, {0: SimpleNamespace(edges=edges, bins=values.T.astype(np.uint8))}
    grower = TrunkGrowth(GrowthConfig(ForestShape(4), True), 30, DatasetView())
    (trunk,) = grower.start({"fit_id": 0, "width": 9, "path": "", "trees": [3]})
    while grower.summary_bytes(trunk):
        grower.advance(trunk, grower.merge([next(grower.summarise(block, [trunk]))]))
    exit_node_sizes = [
        node.counts[cuts.POINTS] for node in trunk.nodes.values() if node.is_exit
    ]
    assert len(exit_node_sizes) > 150 and max(exit_node_sizes) <= 30


def test_summarise_preprocesses_fold_without_temporary_copies():
    rng = np.random.default_rng(0)
    ids = np.arange(20_000)
    values = rng.normal(size=(20_000, 17))
    values[::7, 2], values[::11, 3] = np.nan, -np.inf
    rows = {"row_id": ids, "label": (ids % 3 == 0).astype(np.int8), "features": values}
    rows["fold"] = ids % 10
    fold_view = DatasetView(
        {4: np.column_stack([np.arange(1, 17), rng.random(16), 1 + rng.random(16)])}
    )
    fold_rows = fold_view(rows, 4)
    edges = np.tile([-np.inf, 0.0, np.inf], (16, 1))
    bins = fold_rows["features"].T > 0
    block = rows, {4: SimpleNamespace(edges=edges, bins=bins.astype(np.uint8))}
    grower = TrunkGrowth(GrowthConfig(ForestShape(4), True), 30, fold_view)
    trunks = list(grower.start({"fit_id": 4, "width": 16, "path": "", "trees": [3]}))
    _, peak_bytes = measure_peak_memory(lambda: list(grower.summarise(block, trunks)))
    assert peak_bytes < 2.75 * values.nbytes
    for view in (fold_view, DatasetView()):
        np.testing.assert_equal(view.by_column(rows, 4), view(rows, 4))
