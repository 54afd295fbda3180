"""Dense rank encoding of features, with a compact serialization for shuffles.

Each tree shuffles its own bootstrap sample, so bytes per sample determine a forest's shuffle size.
Scaling turns counts and short decimals into doubles that look random but stay close to a uniform
grid. Each distinct value is therefore encoded as a grid index (*tick*) plus a *residual*, the
difference between its bit pattern and the grid point's. The encoding is lossless: values that do
not fit a grid just have larger residuals.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Dissimilar chunks compress better separately, provided they have at least this many bytes.
_MIN_CHUNK_SIZE = 2**12

# The grid step estimate is refined first on values within this many ticks, then on all values.
_MAX_GRID_RESIDUAL = 2**12
_MAX_GRID_STEPS = 2**52


class RankedFeatures(NamedTuple):
    """Each feature's sorted distinct ``values``, and ``ranks`` of shape (n_features, n_samples)."""

    values: list[np.ndarray]
    ranks: np.ndarray

    def features(self) -> np.ndarray:
        """Decode the ranks into a feature matrix of shape (n_samples, n_features)."""
        return np.column_stack(
            [distinct.take(ranks) for distinct, ranks in zip(self.values, self.ranks)]
        )


def rank_features(features: np.ndarray) -> RankedFeatures:
    """Dense-rank each column of a feature matrix of shape (n_samples, n_features)."""
    values = []
    ranks = np.empty(features.T.shape, np.min_scalar_type(len(features)))
    for feature_idx, column in enumerate(features.T):
        distinct, ranks[feature_idx] = np.unique_inverse(column)
        values.append(distinct)
    return RankedFeatures(values, ranks)


class RankEncoder:
    """Encodes row selections of a feature matrix. Selections that follow ``order`` compress best."""

    def __init__(self, features: np.ndarray):
        values, ranks = rank_features(features.astype(np.float64, copy=False))
        cardinalities = [len(distinct) for distinct in values]
        self.order = ranks[np.argmax(cardinalities)].argsort()
        self._starts = np.cumsum([0, *cardinalities])
        self._codes = np.add(ranks.T, self._starts[:-1].astype(np.uint32), order="C")
        with np.errstate(all="ignore"):
            self._grids = np.array([_infer_grid(distinct) for distinct in values])
            flat_values = np.concatenate(values)
            origin, step = np.repeat(self._grids.T, cardinalities, axis=1)
            ticks = np.rint((flat_values - origin) / step)
        self._ticks = np.where(np.abs(ticks) <= _MAX_GRID_STEPS, ticks, 0).astype(
            np.int64
        )
        self._errors = flat_values.view(np.int64) - _grid_value_bits(
            self._ticks, self._grids, cardinalities
        )

    def packed(self, row_indices: np.ndarray) -> tuple:
        """Encode one or more rows as a tuple of built-in types for :func:`decode_selections`."""
        codes = self._codes.take(row_indices, axis=0).T.astype(np.intp, order="C")
        is_used = np.zeros(len(self._ticks), bool)
        is_used[codes] = True
        used_codes = np.flatnonzero(is_used)
        local_ranks = np.empty(len(is_used), np.int32)
        offsets = np.searchsorted(used_codes, self._starts)
        local_ranks[used_codes] = np.arange(len(used_codes)) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        rank_deltas = np.diff(local_ranks.take(codes), prepend=np.int32(0))
        arrays = (
            np.diff(self._ticks[used_codes], prepend=0),
            self._errors[used_codes],
            rank_deltas,
        )
        return (
            self._grids.tobytes(),
            np.diff(offsets).tolist(),
            *map(_compress_integers, arrays),
        )


def decode_selections(selections: Sequence[tuple]) -> RankedFeatures:
    """Decode and concatenate encoded selections, re-ranking their samples across all of them."""
    values, local_ranks = [], []
    for grids, cardinalities, *compressed in selections:
        tick_deltas, residuals, rank_deltas = map(_decompress_integers, compressed)
        bits = _grid_value_bits(
            tick_deltas.cumsum(dtype=np.int64),
            np.frombuffer(grids).reshape(-1, 2),
            cardinalities,
        )
        values.append(
            np.split((bits + residuals).view(np.float64), np.cumsum(cardinalities[:-1]))
        )
        local_ranks.append(rank_deltas.cumsum(axis=1, dtype=np.int32))
    ranks = np.hstack(local_ranks)
    lengths = [matrix.shape[1] for matrix in local_ranks]
    merged_values = []
    for feature_ranks, parts in zip(ranks, zip(*values)):
        distinct, inverse = np.unique_inverse(np.concatenate(parts))
        feature_ranks[:] = inverse.take(
            feature_ranks + np.repeat(np.cumsum([0, *map(len, parts[:-1])]), lengths)
        )
        merged_values.append(distinct)
    return RankedFeatures(
        merged_values, ranks.astype(np.min_scalar_type(max(map(len, merged_values))))
    )


def _infer_grid(distinct: np.ndarray) -> tuple[float, float]:
    """Estimate the origin and step of a uniform grid that fits most of the values, if one exists."""
    values = distinct[np.isfinite(distinct)]
    if len(values) < 4:
        return 0.0, 1.0
    # Use the third-smallest gap: an imputed value is off the grid and may cause the two smallest.
    origin_idx = np.diff(values).argpartition(2)[2]
    offsets = values - values[origin_idx]
    step = offsets[origin_idx + 1]
    for max_ticks in (_MAX_GRID_RESIDUAL, _MAX_GRID_STEPS):
        ticks = np.rint(offsets / step)
        if (nearby := np.flatnonzero((ticks != 0) & (np.abs(ticks) <= max_ticks))).size:
            step = np.partition(offsets[nearby] / ticks[nearby], nearby.size // 2)[
                nearby.size // 2
            ]
    return (values[origin_idx], step) if 0 < step < np.inf else (0.0, 1.0)


def _grid_value_bits(
    ticks: np.ndarray, grids: np.ndarray, cardinalities: Sequence[int]
) -> np.ndarray:
    origin, step = np.repeat(grids.T, cardinalities, axis=1)
    with np.errstate(over="ignore"):
        return (origin + ticks * step).view(np.int64)


def _compress_integers(numbers: np.ndarray) -> tuple:
    """Compress integers using zigzag encoding, byte stream splitting and zstd."""
    zigzag = (numbers << 1 ^ numbers >> (8 * numbers.itemsize - 1)).view(
        f"u{numbers.itemsize}"
    )
    n_bytes = np.min_scalar_type(zigzag.max()).itemsize
    payload = b"".join(
        (zigzag >> 8 * byte_idx).astype(np.uint8).tobytes()
        for byte_idx in range(n_bytes)
    )
    chunk_size = max(numbers.shape[-1], _MIN_CHUNK_SIZE)
    chunks = (
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    )
    return (
        numbers.shape,
        n_bytes,
        b"".join(pa.compress(chunk, "zstd", asbytes=True) for chunk in chunks),
    )


def _decompress_integers(compressed: tuple) -> np.ndarray:
    shape, n_bytes, payload = compressed
    zigzag = np.zeros(shape, f"u{n_bytes}")
    byte_streams = np.frombuffer(
        pa.decompress(payload, zigzag.nbytes, "zstd", asbytes=True), np.uint8
    )
    for byte_idx, stream in enumerate(byte_streams.reshape(n_bytes, *shape)):
        zigzag |= stream.astype(zigzag.dtype) << 8 * byte_idx
    return (zigzag >> 1 ^ -(zigzag & 1)).view(f"i{n_bytes}")
