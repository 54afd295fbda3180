"""A spatial partitioning shared by the neighbour searches of all cross-validation folds.

Each fold fits imputation and scaling on its own training rows, so distances differ between folds.
Rows are stored once, unscaled, and assigned to cells using a common scaling: per feature, the
largest of the folds' scales and the midpoint of their fill values. A distance in the common space
exceeds the distance in any fold by at most ``slack``, which accounts for the differing fill values,
so a search that widens its radius by ``slack`` misses no cell. Within a cell, a task excludes the
fold's held-out rows and computes distances with that fold's scaling. Held-out rows can therefore
shift cell boundaries but never change a result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from faultcast.functions.unrolled import unrolled_array
from faultcast.operators.blocks import column_to_matrix
from faultcast.operators.distances import VectorSpace, search_cell, radius_with_ties
from faultcast.operators.preparation import Preparation, scaled_sql
from faultcast.operators.training_sets import DatasetView, prepared


@dataclass(frozen=True)
class FoldSpace(VectorSpace):
    """Vectors of ``width`` raw values plus a fold id, partitioned using the ``common`` scaling."""

    view: DatasetView
    common: np.ndarray
    width: int
    slack: float

    @classmethod
    def of(cls, preparation: Preparation, folds: Sequence[int]) -> FoldSpace:
        """Build the space for a few ``folds``. Partitioning ignores features dropped by any fold."""
        view = DatasetView.of(preparation, folds)
        width = 1 + int(
            max(
                (steps[:, 0].max(initial=-1) for steps in view.steps.values()),
                default=-1,
            )
        )
        fills, scales = np.full((2, max(len(view.steps), 1), width), np.nan)
        for index, steps in enumerate(view.steps.values()):
            positions = steps[:, 0].astype(int)
            fills[index, positions], scales[index, positions] = steps[:, 1], steps[:, 2]
        shared = np.flatnonzero(np.isfinite([fills, scales]).all(axis=(0, 1)))
        half_min = fills[:, shared].min(axis=0) / 2
        half_max = fills[:, shared].max(axis=0) / 2
        scale = scales[:, shared].max(axis=0)
        slack = radius_with_ties(float(np.linalg.norm((half_max - half_min) / scale)))
        # If the folds share no feature, an infinite scale maps all vectors to the same point.
        common = np.column_stack(
            [shared, half_min + half_max, scale] if shared.size else [0, 0, np.inf]
        )
        return cls(view, common, width, slack)

    def vector(self) -> Column:
        """Return the raw ``features``, with null or non-finite values as NaN, then ``fit_id``."""
        template = (
            "if(abs(features[{0}]) < double('inf'), features[{0}], double('nan'))"
        )
        return unrolled_array(
            [*map(template.format, range(self.width)), "double(fit_id)"]
        )

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Apply the common imputation and scaling to ``vectors``."""
        return prepared(vectors, self.common)

    def place(self) -> Column:
        """Apply the common imputation and scaling to the ``features`` column."""
        scaled_exprs = [
            scaled_sql(
                f"features[{int(position)}]", f"double('{fill}')", f"double('{scale}')"
            )
            for position, fill, scale in self.common.tolist()
        ]
        return unrolled_array(scaled_exprs)

    def search(self, k: int, queries: pa.Table, cell: pa.Table) -> pa.Table:
        """Search a cell one fold at a time, using the other folds' points as candidates."""
        query_folds = column_to_matrix(queries)[:, -1].astype(int)
        point_folds = column_to_matrix(cell)[:, -1] if cell.num_rows else np.zeros(0)
        results = []
        for fold in np.unique(query_folds).tolist():
            fold_queries = queries.filter(query_folds == fold)
            candidates = cell.filter(point_folds != fold)
            preprocess = partial(prepared, steps=self.view.steps[fold])
            results.append(search_cell(k, fold_queries, candidates, preprocess))
        return pa.concat_tables(results)
