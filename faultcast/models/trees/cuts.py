"""Find the exact best split of a node spread over many blocks, using bounded-size summaries.

Counts are triples: stored points, the weighted rows they represent, and the defective rows.

The first scan aggregates counts per bin. Gini gain is convex in the left-side class counts, so the
gain of any split inside a *span* (a value interval) is bounded by sending all of one class in that
span left and none of the other. Later scans refine only the spans whose bound reaches the best
split between spans, until each holds a single value (Alsabti, Ranka and Singh, "CLOUDS", KDD 1998).
One refinement scan is usually enough.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from faultcast.models.trees.settings import split_threshold
from faultcast.operators.training_sets import Rows, concat_rows, taken

POINTS, ROWS, DEFECTIVE = range(3)

# Approximate number of cells that a scan divides a node's spans into, and the size of each cell.
_CELLS = 2**16
_CELL_BYTES = 56
_MIN_CELLS_PER_SPAN = 4


class Split(NamedTuple):
    """A node split.

    ``turn`` is the feature's index in the candidate order, and ``left`` the left child's counts.
    """

    turn: int
    threshold: float
    left: np.ndarray
    gain: float


def histogram(
    bins: np.ndarray, n_bins: int, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the counts per feature (row of ``bins``) and bin."""
    counts = np.empty((len(bins), n_bins, 3), np.int64)
    weights = weights.astype(np.float64)
    offsets = labels.astype(np.intp) * n_bins
    for hist, ids in zip(counts, bins):
        clean, hist[:, DEFECTIVE] = np.bincount(
            ids + offsets, weights, 2 * n_bins
        ).reshape(2, -1)
        hist[:, ROWS] = clean + hist[:, DEFECTIVE]
        hist[:, POINTS] = np.bincount(ids, minlength=n_bins)
    return downcast_counts(counts)


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest dtype that holds them, to reduce shuffle size."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def histogram_to_spans(counts: np.ndarray) -> Rows:
    """Return one span per non-empty bin of a histogram whose features are in candidate order.

    Each span has its ``own`` counts and the cumulative counts ``before`` it. Its values lie both
    between ``low`` and ``high`` and within its ``bin``.
    """
    features, bins = np.nonzero(counts[:, :, POINTS])
    bin_counts = counts[features, bins]
    inf = np.full(len(features), np.inf)
    before = counts.cumsum(axis=1)[features, bins] - bin_counts
    return dict(
        turn=features, bin=bins, low=-inf, high=inf, own=bin_counts, before=before
    )


def filter_candidate_spans(
    spans: Rows, totals: np.ndarray, use_first_feature: bool
) -> Rows:
    """Return the spans that may contain or border the best split.

    With ``use_first_feature``, that is the best split of the first candidate feature with any gain.
    """
    before = spans["before"].T
    span_counts = spans["own"].T
    after = before + span_counts
    end_gain = _gini_gain(after[ROWS], after[DEFECTIVE], totals)
    inner_bound = np.maximum(
        _gini_gain(after[ROWS] - span_counts[DEFECTIVE], before[DEFECTIVE], totals),
        _gini_gain(before[ROWS] + span_counts[DEFECTIVE], after[DEFECTIVE], totals),
    )
    bound = np.maximum(_gini_gain(before[ROWS], before[DEFECTIVE], totals), end_gain)
    bound = np.where(
        spans["low"] < spans["high"], np.maximum(bound, inner_bound), bound
    )
    min_gain = end_gain.max(initial=0)
    if use_first_feature and min_gain:
        relative_order = np.sign(spans["turn"] - spans["turn"][end_gain > 0].min())
        min_gain = np.array([0, end_gain[relative_order == 0].max(), np.inf])[
            relative_order + 1
        ]
    # The tolerance covers floating-point rounding in both values.
    return taken(spans, np.flatnonzero((bound > 0) & (bound * (1 + 1e-6) >= min_gain)))


def select_spans_to_refine(spans: Rows) -> Rows:
    """Return the ``index`` and number of ``cells`` of each span that the next scan refines.

    If there are too many, the smallest go first, which keeps the list of pending spans short.
    """
    unresolved = np.flatnonzero(spans["low"] < spans["high"])
    size_order = np.argsort(spans["own"][unresolved, POINTS], kind="stable")
    index = np.sort(unresolved[size_order[: _CELLS // _MIN_CELLS_PER_SPAN]])
    cells = np.minimum(spans["own"][index, POINTS], _CELLS // max(len(index), 1))
    return {"index": index, "cells": cells}


def max_cell_bytes(selection: Rows) -> int:
    """Return an upper bound on the size of the selected spans' cells, in bytes."""
    return _CELL_BYTES * int((selection["cells"] + 1).sum())


def count_cells(
    spans: Rows,
    selection: Rows,
    edges: np.ndarray,
    bins: np.ndarray,
    get_values: Callable[[int, np.ndarray], np.ndarray],
    counts: np.ndarray,
) -> Rows:
    """Count a batch of points into cells of the selected spans.

    A cell is a single value or, if its span has more points than cells, an equal-sized value range.
    ``edges`` and ``bins`` have one row per candidate feature, and ``get_values(feature, points)``
    fetches the feature values.
    """
    selected = taken(spans, selection["index"])
    low = np.maximum(
        selected["low"], np.nextafter(edges[selected["turn"], selected["bin"]], np.inf)
    )
    high = np.minimum(selected["high"], edges[selected["turn"], selected["bin"] + 1])
    n_bits = np.frexp(
        (_to_sortable_uint(high) - _to_sortable_uint(low)).astype(np.float64)
    )[1]
    excess = np.maximum(n_bits - np.frexp(selection["cells"])[1] + 1, 0)
    shifts = np.where(
        selected["own"][:, POINTS] > selection["cells"], excess, 0
    ).astype(np.uint64)

    is_selected = np.zeros(edges.shape, bool)
    is_selected[selected["turn"], selected["bin"]] = True
    parts = []
    for feature in np.unique(selected["turn"]):
        first, end = np.searchsorted(selected["turn"], [feature, feature + 1])
        points = np.flatnonzero(is_selected[feature].take(bins[feature]))
        values, inverse = np.unique_inverse(get_values(feature, points))
        value_counts = np.column_stack(
            [np.bincount(inverse, col.take(points)) for col in counts.T]
        )
        span = first + np.searchsorted(high[first : end - 1], values)
        in_range = np.flatnonzero((low[span] <= values) & (values <= high[span]))
        parts.append(
            taken({"span": span, "low": values, "own": value_counts}, in_range)
        )
    matched = concat_rows(parts)
    return {
        "span": selection["index"][matched["span"]].astype(np.int32),
        "cell": _to_sortable_uint(matched["low"]) >> shifts[matched["span"]],
        "low": matched["low"],
        "high": matched["low"],
        "own": matched["own"].astype(np.int64),
    }


def merge_cells(parts: list[Rows]) -> Rows:
    """Aggregate by span and cell, in sorted order: minimum value, maximum value, summed counts."""
    cells = concat_rows(parts)
    cells = taken(cells, np.lexsort((cells["cell"], cells["span"])))
    is_group_start = np.ones(len(cells["span"]), bool)
    is_group_start[1:] = (np.diff(cells["span"]) != 0) | (np.diff(cells["cell"]) != 0)
    group_starts = np.flatnonzero(is_group_start)
    return {
        "span": cells["span"][group_starts],
        "cell": cells["cell"][group_starts],
        "low": np.minimum.reduceat(cells["low"], group_starts),
        "high": np.maximum.reduceat(cells["high"], group_starts),
        "own": downcast_counts(
            np.add.reduceat(cells["own"], group_starts, dtype=np.int64)
        ),
    }


def refine_spans(spans: Rows, cells: Rows) -> Rows:
    """Replace each selected span with all of its cells and return the spans in sorted order."""
    parent = cells["span"]
    cell_counts = cells["own"].astype(np.int64)
    prefix_sums = cell_counts.cumsum(axis=0) - cell_counts
    before = (
        spans["before"][parent]
        + prefix_sums
        - prefix_sums[np.searchsorted(parent, parent)]
    )
    refined = taken(spans, parent)
    refined.update(low=cells["low"], high=cells["high"], own=cell_counts, before=before)
    merged = concat_rows(
        [refined, taken(spans, np.setdiff1d(np.arange(len(spans["turn"])), parent))]
    )
    return taken(merged, np.lexsort((merged["before"][:, ROWS], merged["turn"])))


def find_best_split(spans: Rows, totals: np.ndarray) -> Split:
    """Return the best split among single-value candidate spans.

    Ties go to the earlier candidate feature, then to the higher value.
    """
    left = spans["before"] + spans["own"]
    gains = _gini_gain(left[:, ROWS], left[:, DEFECTIVE], totals)
    best = np.lexsort((spans["low"], -spans["turn"], gains))[-1]
    threshold = split_threshold(*spans["low"][best : best + 2])
    return Split(
        int(spans["turn"][best]), float(threshold), left[best], float(gains[best])
    )


def _gini_gain(
    left_rows: np.ndarray, left_defective: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return a split's row-weighted Gini decrease times half the node's rows.

    The result is 0 if either side is empty.
    """
    rows = float(totals[ROWS])
    defective = float(totals[DEFECTIVE])
    size_product = left_rows * (rows - left_rows)
    return np.square(left_defective * rows - left_rows * defective) / np.maximum(
        size_product, 1
    )


def _to_sortable_uint(values: np.ndarray) -> np.ndarray:
    """Map doubles to unsigned integers with the same sort order."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(values < 0, ~bits, bits | 2**63)
