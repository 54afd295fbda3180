"""The search that a task does within one cell: blocks of distances by matrix product."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from faultcast.operators.blocks import array_column, column_to_matrix, with_arrays
from faultcast.operators.boxes import BoxTree

# Distances are compared at 9 decimals, so that rounding noise does not break ties; ids do.
TIE_SCALE = 1e9

FOUND_SCHEMA = (
    "_found array<struct<neighbour_id long, neighbour_label int, distance double>>"
)

_NEIGHBOUR_COLUMNS = ["neighbour_id", "neighbour_label", "distance"]
_PAIRS_PER_CHUNK = 2**19
_PROBES_AT_ONCE = 2**12

# A wide radius rules out no pair, so few are measured at a time, and few wait to be ranked.
_PAIRS_PER_DISTANCE_BATCH = 2**12
_MAX_PENDING_PAIRS = 2**16

# Up to so many points are compared with every probe; a larger cell is divided into boxes first.
SMALL_CELL_POINTS = 2**13

# The positions of probes and of points, and their distances.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]

# The centre of some points, and their side of the product that bounds the distances to them.
_DistanceFilter = tuple[np.ndarray, np.ndarray]


class VectorSpace:
    """Where stored vectors lie, and how a cell is searched. Here they lie at their own values.

    Two vectors' places are never farther apart than their distance plus the ``slack``.
    """

    slack = 0.0

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """The coordinates that decide each vector's cell."""
        return vectors

    def place(self) -> Column:
        """Likewise for the column ``features``."""
        return F.col("features")

    def search(self, k: int, probes: pa.Table, cell: pa.Table) -> pa.Table:
        """What :func:`search_cell` finds."""
        return search_cell(k, probes, cell)


def search_cell(
    k: int,
    probes: pa.Table,
    cell: pa.Table,
    units: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> pa.Table:
    """List as ``_found`` each probe's up to ``k`` nearest points of the cell within its ``radius``.

    An infinite radius shrinks to one that holds ``k`` points, and all that tie with them.
    Vectors are measured after their conversion to ``units``.
    """
    radii = probes["radius"].to_numpy().copy()
    found = []
    if cell.num_rows:
        search = (
            _search_brute_force
            if cell.num_rows <= SMALL_CELL_POINTS
            else _search_box_tree
        )
        places = units(column_to_matrix(probes))
        points = units(column_to_matrix(cell))
        found = list(search(k, places, points, cell["row_id"].to_numpy(), radii))

    probe, point, distance = _concat_pairs(found)
    ids, labels = (
        cell[name].take(point).combine_chunks() for name in ("row_id", "label")
    )
    neighbours = pa.record_batch([ids, labels, distance], _NEIGHBOUR_COLUMNS)
    lists = array_column(
        neighbours.to_struct_array(), np.bincount(probe, minlength=len(radii))
    )
    return with_arrays(probes, radius=radii, _found=lists)


def radius_with_ties(distance: np.ndarray | Column) -> np.ndarray | Column:
    """A radius that holds every point which ties with one at this distance."""
    return distance * (1 + 1e-12) + 2 / TIE_SCALE


def merged_lists(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the ``k`` nearest of ``_found`` per run of rows with equal other columns."""
    unfinished = []
    for batch in filter(len, batches):
        lists = pa.Table.from_batches([*unfinished, batch]).combine_chunks()
        merged = _merge_neighbour_lists(k, lists)
        yield from merged.slice(0, merged.num_rows - 1).to_batches()
        unfinished = merged.slice(merged.num_rows - 1).cast(batch.schema).to_batches()
    yield from unfinished


def _merge_neighbour_lists(k: int, lists: pa.Table) -> pa.Table:
    keys = lists.drop_columns("_found")
    begins_run = _group_start_mask(
        *(part for key in keys.columns for part in _nulls_first_sort_keys(key))
    )
    found = lists["_found"].combine_chunks()
    run = (begins_run.cumsum() - 1)[found.value_parent_indices().to_numpy()]
    pairs = found.flatten()
    ids, labels, distance = map(pairs.field, _NEIGHBOUR_COLUMNS)
    distance = distance.to_numpy()
    ranking = [run, np.rint(distance * TIE_SCALE), *_nulls_first_sort_keys(ids)]
    details = [*_nulls_first_sort_keys(labels), distance]
    order = np.lexsort([*ranking, *details][::-1])
    run = run[order]
    is_next = _group_start_mask(*(key[order] for key in ranking))
    rank = is_next.cumsum()
    # A cell at the very edge of the near ones may be searched twice, so an example may come twice.
    is_kept = is_next | _group_start_mask(*(key[order] for key in details))
    is_kept &= rank - rank[np.searchsorted(run, run)] < k
    best = array_column(pairs.take(order[is_kept]), np.bincount(run[is_kept]))
    return with_arrays(keys.filter(begins_run), _found=best)


def _nulls_first_sort_keys(numbers: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Keys that order whole numbers, with nulls first."""
    validity = [np.asarray(pc.is_valid(numbers))] if numbers.null_count else []
    return [*validity, np.asarray(numbers.fill_null(0))]


def _group_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each entry is the first, or differs from the one before it in any key."""
    return np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))


def _search_brute_force(
    k: int,
    places: np.ndarray,
    points: np.ndarray,
    point_ids: np.ndarray,
    radii: np.ndarray,
) -> Iterator[_Pairs]:
    """The nearest points of one run of places after another. Shrinks ``radii`` in place."""
    for chunk, bounds in _iter_lower_bounds(places, _build_distance_filter(points)):
        if np.isinf(radii[chunk]).any():
            radii[chunk] = np.minimum(
                radii[chunk], _estimate_radius(places[chunk], points, bounds, k)
            )
        probe, point, distance = _within(places[chunk], points, bounds, radii[chunk])
        yield _top_k_pairs(k, [(probe + chunk.start, point, distance)], point_ids)


def _search_box_tree(
    k: int,
    places: np.ndarray,
    points: np.ndarray,
    point_ids: np.ndarray,
    radii: np.ndarray,
) -> Iterator[_Pairs]:
    """Likewise, but a place is compared only with the boxes that its radius reaches."""
    boxes, screens = BoxTree(points), {}

    def screen(members: np.ndarray) -> _DistanceFilter:
        if (box := (members[0], len(members))) not in screens:
            screens[box] = _build_distance_filter(points[members])
        return screens[box]

    for start in range(0, len(places), _PROBES_AT_ONCE):
        run = slice(start, start + _PROBES_AT_ONCE)
        pending = []
        n_new = 0
        unbounded = start + np.flatnonzero(np.isinf(radii[run]))
        for own, members in boxes.homes(places[unbounded], k):
            own, around = unbounded[own], points[members]
            for chunk, bounds in _iter_lower_bounds(places[own], screen(members)):
                radii[own[chunk]] = _estimate_radius(
                    places[own[chunk]], around, bounds, k
                )
        for own, members in boxes.near(places[run], radii[run]):
            own, around = own + start, points[members]
            for chunk, bounds in _iter_lower_bounds(places[own], screen(members)):
                some = own[chunk]
                probe, point, distance = _within(
                    places[some], around, bounds, radii[some]
                )
                pending.append((some[probe], members[point], distance))
                if (n_new := n_new + len(probe)) > _MAX_PENDING_PAIRS:
                    pending = [_prune_pairs(k, pending, point_ids, radii)]
                    n_new = 0
        yield _prune_pairs(k, pending, point_ids, radii)


def _prune_pairs(
    k: int, pairs: list[_Pairs], point_ids: np.ndarray, radii: np.ndarray
) -> _Pairs:
    """The best of the pairs. The ``radii`` of probes that have ``k`` shrink to just hold those."""
    probe, _, distance = best = _top_k_pairs(k, pairs, point_ids)
    last = _ranks_within_probe(probe) == k - 1
    radii[probe[last]] = np.minimum(
        radii[probe[last]], radius_with_ties(distance[last])
    )
    return best


def _within(
    places: np.ndarray, points: np.ndarray, bounds: np.ndarray, radii: np.ndarray
) -> _Pairs:
    """The pairs that their lower bounds do not rule out, measured exactly."""
    ruled_out = bounds > np.square(radii).astype(np.float32)[:, None]
    probe, point = np.divmod(np.flatnonzero(~ruled_out), len(points))
    distance = np.empty(len(probe))
    for start in range(0, len(probe), _PAIRS_PER_DISTANCE_BATCH):
        run = slice(start, start + _PAIRS_PER_DISTANCE_BATCH)
        distance[run] = np.linalg.norm(places[probe[run]] - points[point[run]], axis=1)
    return probe, point, distance


def _top_k_pairs(k: int, pairs: list[_Pairs], point_ids: np.ndarray) -> _Pairs:
    """Each probe's ``k`` nearest among the pairs, in order."""
    probe, point, distance = _concat_pairs(pairs)
    rounded = np.rint(distance * TIE_SCALE)
    # One plain sort by a coarser distance rules out most pairs, and none that could be kept.
    coarse = probe << 32 | np.abs(rounded).view(np.int64) >> 32
    counts = np.bincount(probe)
    last = counts.cumsum() - np.maximum(counts - k, 0) - 1
    near = np.flatnonzero(coarse <= np.sort(coarse)[last][probe])
    order = near[np.lexsort((point_ids[point[near]], rounded[near], probe[near]))]
    best = order[_ranks_within_probe(probe[order]) < k]
    return probe[best], point[best], distance[best]


def _ranks_within_probe(probes_in_order: np.ndarray) -> np.ndarray:
    return np.arange(probes_in_order.size) - np.searchsorted(
        probes_in_order, probes_in_order
    )


def _concat_pairs(pairs: list[_Pairs]) -> _Pairs:
    none = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    return tuple(map(np.concatenate, zip(none, *pairs, strict=True)))


def _estimate_radius(
    places: np.ndarray, points: np.ndarray, bounds: np.ndarray, needed: int
) -> np.ndarray:
    """A distance within which each place has ``needed`` points, and all that tie with those."""
    if len(points) < needed:
        return np.full(len(places), np.inf)
    close = np.argpartition(bounds, needed - 1, axis=1)[:, :needed]
    farthest = np.linalg.norm(points[close] - places[:, None], axis=2).max(axis=1)
    return radius_with_ties(farthest)


def _build_distance_filter(points: np.ndarray) -> _DistanceFilter:
    centre = np.median(points, axis=0)
    centred, squares, ones = _squared_distance_terms(points - centre)
    return centre, np.vstack([-2 * centred.T, ones, squares]).astype(np.float32)


def _squared_distance_terms(
    centred: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    margin = 4 * (centred.shape[1] + 4) * float(np.finfo(np.float32).eps)
    return centred, (1 - margin) * np.square(centred).sum(axis=1), np.ones(len(centred))


def _iter_lower_bounds(
    places: np.ndarray, screen: _DistanceFilter
) -> Iterator[tuple[slice, np.ndarray]]:
    """Tight lower bounds on the squared distances to all points, for a few places at a time.

    One single-precision matrix product screens the pairs; its rounding error is taken off, so no
    pair is ruled out wrongly. The survivors are measured exactly afterwards.
    """
    centre, right = screen
    left = np.column_stack(_squared_distance_terms(places - centre)).astype(np.float32)
    step = max(_PAIRS_PER_CHUNK // right.shape[1], 1)
    for start in range(0, len(places), step):
        chunk = slice(start, start + step)
        yield chunk, left[chunk] @ right
