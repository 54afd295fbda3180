"""A bounding-box tree over one large cell, used to skip distance computations for distant pairs."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MAX_LEAF_POINTS = 1024
_HOME_BOX_POINTS = 2048
_SAMPLE_POINTS = 2048


class _BoxNode(NamedTuple):
    members: np.ndarray
    low: np.ndarray
    high: np.ndarray
    axis: int = 0
    halves: tuple = ()


def principal_axes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the median of the values and a rotation matrix onto their principal axes."""
    centre = np.median(values, axis=0)
    # Normalise to unit vectors so that a few extreme outliers do not dominate the axes.
    norms = np.linalg.norm(values - centre, axis=1, keepdims=True)
    directions = np.nan_to_num((values - centre) / np.where(norms > 0, norms, 1))
    return centre, np.linalg.eigh(directions.T @ directions).eigenvectors


class BoxTree:
    """A k-d tree over the points' principal axes, with a bounding box for each node."""

    def __init__(self, points: np.ndarray):
        self._centre, self._axes = principal_axes(
            points[:: 1 + len(points) // _SAMPLE_POINTS]
        )
        self._root = _build_box_node(self._rotated(points), np.arange(len(points)))

    def homes(
        self, queries: np.ndarray, min_points: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Assign each query to one node of at least ``min_points``; yield query and point indices."""
        rotated = self._rotated(queries)
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_idx = stack.pop()
            if len(node.members) <= max(_HOME_BOX_POINTS, 2 * min_points):
                yield query_idx, node.members
            elif query_idx.size:
                goes_right = (
                    rotated[query_idx, node.axis] > node.halves[0].high[node.axis]
                )
                stack += zip(
                    node.halves, (query_idx[~goes_right], query_idx[goes_right])
                )

    def near(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each leaf, yield the indices of the queries in range of its box and of its points."""
        rotated = self._rotated(queries)
        stack = [(self._root, np.arange(len(queries)))]
        # Add a tolerance for the rounding error of the rotation.
        squared_radii = np.square(radii + 1e-12 * (radii + np.abs(rotated).sum(axis=1)))
        while stack:
            node, query_idx = stack.pop()
            offsets = rotated.take(query_idx, axis=0)
            offsets -= np.minimum(np.maximum(offsets, node.low), node.high)
            query_idx = query_idx[
                ~(np.einsum("ij,ij->i", offsets, offsets) > squared_radii[query_idx])
            ]
            if query_idx.size and node.halves:
                stack += [(child, query_idx) for child in node.halves]
            elif query_idx.size:
                yield query_idx, node.members

    def _rotated(self, values: np.ndarray) -> np.ndarray:
        return (values - self._centre) @ self._axes


def _build_box_node(rotated: np.ndarray, indices: np.ndarray) -> _BoxNode:
    if len(indices) <= _MAX_LEAF_POINTS:
        return _BoxNode(
            indices, rotated[indices].min(axis=0), rotated[indices].max(axis=0)
        )
    sample = np.sort(rotated[indices[:: len(indices) // 256]], axis=0)
    n_trimmed = len(sample) // 10
    mid = len(indices) // 2
    axis = np.lexsort(
        (sample[-1] - sample[0], sample[-1 - n_trimmed] - sample[n_trimmed])
    )[-1]
    partitioned = indices[np.argpartition(rotated[indices, axis], mid)]
    left = _build_box_node(rotated, partitioned[:mid])
    right = _build_box_node(rotated, partitioned[mid:])
    bounds = np.minimum(left.low, right.low), np.maximum(left.high, right.high)
    return _BoxNode(indices, *bounds, axis, (left, right))
