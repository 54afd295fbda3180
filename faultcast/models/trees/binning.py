"""Assign every feature value to a coarse bin, once for all levels of all trees.

Bin edges are sample quantiles. They affect the cost of finding a split, never the split chosen.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame

from faultcast.operators.sweeps import BLOCK_SCHEMA, BlockTable, Record, ModelStates
from faultcast.operators.training_sets import Rows, DatasetView
from faultcast.runtime import materialize

_BINS = 256
_SAMPLE_PER_BIN = 8


def bin_blocks(blocks: BlockTable, fits: DataFrame, view: DatasetView) -> BlockTable:
    """Materialize each block with the bin ``edges`` and one-byte ``bins`` of its ``fits``.

    Both arrays have one row per feature. Bin ``b`` holds the values in ``(edges[b], edges[b + 1]]``.
    """
    sketch = _QuantileSketch(_BINS, view)
    edges = ModelStates.fitted(fits, sketch.start, sketch, blocks)
    return BlockTable(
        materialize(edges.map_blocks(blocks, sketch.apply, BLOCK_SCHEMA)), blocks.most
    )


@dataclass(frozen=True)
class _QuantileSketch:
    """Computes bin edges in one pass. Each summary is a row count and an evenly spaced sample."""

    n_bins: int
    view: DatasetView

    def start(self, fit: Record) -> Iterator[SimpleNamespace]:
        yield SimpleNamespace(fit_id=fit["fit_id"], width=fit["width"], edges=None)

    def summary_bytes(self, fit: SimpleNamespace) -> int:
        return (
            8 * (fit.width + 1) * _SAMPLE_PER_BIN * self.n_bins
            if fit.edges is None
            else 0
        )

    def summarise(self, block: Rows, fits: list[SimpleNamespace]) -> Iterator[tuple]:
        for fit in fits:
            features = self.view(block, fit.fit_id)["features"]
            yield len(features), features

    def merge(self, summaries: list[tuple[int, np.ndarray]]) -> tuple[int, np.ndarray]:
        counts, samples = zip(*summaries)
        sizes = np.array([len(sample) for sample in samples])
        weights = np.repeat(np.array(counts) / np.maximum(sizes, 1), sizes)
        sample_size = min(sizes.sum(), _SAMPLE_PER_BIN * self.n_bins)
        positions = (np.arange(sample_size) + 0.5) * sum(counts) / max(sample_size, 1)
        return (
            sum(counts),
            np.concatenate(samples)[np.searchsorted(weights.cumsum(), positions)],
        )

    def advance(self, fit: SimpleNamespace, summary: tuple[int, np.ndarray]) -> None:
        sample = np.sort(summary[1], axis=0)
        inner_edges = sample[np.arange(1, self.n_bins) * len(sample) // self.n_bins]
        outer_edge = np.full(fit.width, np.inf)
        fit.edges = np.vstack([-outer_edge, inner_edges, outer_edge]).T.copy()

    def apply(
        self, blocks: list[Rows], fits: list[SimpleNamespace]
    ) -> Iterator[Record]:
        for block in blocks:
            bins_by_fit = {}
            for fit in fits:
                columns = self.view(block, fit.fit_id)["features"].T
                bins = np.empty(columns.shape, np.uint8)
                for slot, values in enumerate(columns):
                    bins[slot] = np.searchsorted(fit.edges[slot, 1:-1], values)
                bins_by_fit[fit.fit_id] = SimpleNamespace(edges=fit.edges, bins=bins)
            yield {"block": pickle.dumps((block, bins_by_fit))}
