"""Task-local part of the Jaccard similarity join: candidate generation and verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from faultcast.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges
from faultcast.llm.shingle_sets import ShingleSets

LINK_SCHEMA = "doc_id long, other_id long, similarity double, root long"
PREFIX_OVERLAP = 2


def tile_links(
    tile: pa.Table, n_words: int, percent: int, every_link: bool
) -> pa.Table | None:
    """Find similar pairs of probe (``scans``) and indexed (``listed``) sets in different groups.

    Unless ``every_link`` is set, linked groups are merged immediately and not compared again, so a
    cluster of near-duplicates costs about one comparison per document. ``root`` is the smallest
    ``group`` ID among the merged groups.
    """
    tile = tile.sort_by([("centrality", "descending"), ("doc_id", "ascending")])
    shingle_sets = ShingleSets.of(tile["packed"], n_words)
    index = _InvertedIndex(tile)
    group_ids = tile["group"].to_numpy().copy()
    in_probe = np.zeros(len(shingle_sets.shingles), bool)
    links = []
    for probe in np.flatnonzero(tile["scans"].to_numpy()):
        in_probe[shingle_sets[probe]] = True
        for candidates in _iter_growing_batches(index.candidates(probe, group_ids)):
            candidates = candidates[group_ids[candidates] != group_ids[probe]]
            sizes = shingle_sets.sizes[candidates]
            hits = in_probe[
                shingle_sets.members[
                    concat_ranges(shingle_sets.offsets[candidates], sizes)
                ]
            ]
            intersection = np.add.reduceat(
                hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64
            )
            union = sizes + shingle_sets.sizes[probe] - intersection
            is_similar = 100 * intersection >= percent * union
            for candidate, similarity in zip(
                candidates[is_similar], (intersection / union)[is_similar]
            ):
                min_group, max_group = sorted((group_ids[probe], group_ids[candidate]))
                if min_group != max_group:
                    links.append((probe, candidate, similarity))
                    if not every_link:
                        group_ids[group_ids == max_group] = min_group
        in_probe[shingle_sets[probe]] = False
    if not links:
        return None
    probes, candidates, similarities = map(np.array, zip(*links))
    doc_ids = tile["doc_id"].to_numpy()
    min_ids, max_ids = np.sort([doc_ids[probes], doc_ids[candidates]], axis=0)
    return pa.table(
        {
            "doc_id": max_ids,
            "other_id": min_ids,
            "similarity": similarities,
            "root": group_ids[probes],
        }
    )


class _InvertedIndex:
    """Inverted index from key to the entries of a tile's ``listed`` sets."""

    def __init__(self, tile: pa.Table):
        entries = tile["entries"].combine_chunks()
        lengths = entries.value_lengths().to_numpy()
        flat_entries = entries.flatten()
        self._offsets = lengths_to_offsets(lengths)
        self._owner = lengths_to_run_ids(lengths)
        self._key, self._room, self._weight, self._active = (
            flat_entries.field(name).to_numpy(zero_copy_only=False)
            for name in ("key", "room", "weight", "is_active")
        )
        self._size = tile["size"].to_numpy()
        self._is_listed = tile["listed"].to_numpy()
        indexed_entries = np.flatnonzero(self._is_listed[self._owner])
        self._by_key = indexed_entries[
            np.argsort(self._key[indexed_entries], kind="stable")
        ]
        sorted_keys = self._key[self._by_key]
        self._first = np.searchsorted(sorted_keys, self._key)
        # An indexed set scans a posting list only up to its own entry, so each pair is visited once.
        self._end = np.searchsorted(sorted_keys, self._key, "right")
        self._end[self._by_key] = np.arange(len(sorted_keys))

    def candidates(self, probe: int, group_ids: np.ndarray) -> np.ndarray:
        """Return indexed sets in other groups with enough prefix overlap, highest overlap first."""
        probe_entries = np.arange(self._offsets[probe], self._offsets[probe + 1])
        lengths = self._end[probe_entries] - self._first[probe_entries]
        postings = self._by_key[concat_ranges(self._first[probe_entries], lengths)]
        in_other_group = group_ids[self._owner[postings]] != group_ids[probe]
        probe_entries = np.repeat(probe_entries, lengths)[in_other_group]
        postings = postings[in_other_group]
        candidates = self._owner[postings]
        is_eligible = (self._room[probe_entries] >= self._size[candidates]) & (
            self._room[postings] >= self._size[probe]
        )
        is_eligible &= self._active[probe_entries] | self._active[postings]
        overlap = np.bincount(
            candidates[is_eligible], self._weight[probe_entries[is_eligible]]
        )
        selected = np.flatnonzero(overlap >= PREFIX_OVERLAP)
        return selected[np.argsort(-overlap[selected], kind="stable")]


def _iter_growing_batches(items: np.ndarray) -> Iterator[np.ndarray]:
    start = 0
    while start < len(items):
        yield items[start : 4 * start + 4]
        start = 4 * start + 4
