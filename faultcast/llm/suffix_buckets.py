"""Byte-level steps of suffix-array deduplication that run inside tasks.

A window is the first ``length`` bytes of a suffix, and its anchor (minimizer) is the q-gram in it
with the smallest hash. Equal windows have equal anchors at equal offsets. A segment is a run of
overlapping windows that share one occurrence of an anchor; ``lead`` is the anchor's offset in the
segment's first window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from faultcast.llm.arrays import (
    is_run_start,
    lengths_to_run_ids,
    to_byte_buffers,
    mix64,
)

SEGMENT_SCHEMA = "start int, end int, times int, length int, bucket long, lead int"

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_WINDOW_BATCH_SIZE = 2**18
_INITIAL_DEPTH = 4


@dataclass(frozen=True)
class ByteWindows:
    """Segmentation and duplicate detection for sliding windows of ``length`` bytes."""

    length: int

    @property
    def anchor_length(self) -> int:
        """The q-gram length, chosen so that few q-grams repeat by chance."""
        return max(1, self.length // 4)

    @property
    def n_leads(self) -> int:
        """The number of possible anchor offsets within a window."""
        return self.length - self.anchor_length + 1

    def segments(self, data: bytes) -> Iterator[tuple[int, ...]]:
        """Yield a text's segments as tuples matching ``SEGMENT_SCHEMA``.

        Consecutive identical segments, as in periodic text, are run-length encoded: one tuple
        covers ``times`` repeats from ``start`` to ``end``.
        """
        for (content, *fields), run in groupby(
            self._each_segment(data), lambda seg: seg[1:]
        ):
            start = next(run)[0]
            n_repeats = 1 + sum(1 for _ in run)
            length = len(content)
            end = start + length + (n_repeats - 1) * (length - self.length + 1)
            yield start, end, n_repeats, length, *fields

    def repeated_spans(self, segments: pa.Table) -> pa.Table:
        """Return the spans of windows that occur more than once within the same ``bucket``.

        Segments with identical bytes are duplicates in full, so only one of them needs refinement,
        and only if its bucket also contains other distinct segments.
        """
        content_ids = (
            segments["content"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        is_duplicate = (
            np.bincount(content_ids, segments["times"].to_numpy())[content_ids] > 1
        )
        duplicates = segments.select(["doc", "start", "end"]).filter(is_duplicate)
        keys = np.column_stack([segments["bucket"], segments["lead"], content_ids])
        unique_keys, first_indices = np.unique(keys, axis=0, return_index=True)
        if not (
            to_refine := _drop_singleton_buckets(first_indices, unique_keys[:, 0])[0]
        ).size:
            return duplicates
        return pa.concat_tables(
            [
                duplicates,
                self._refined(segments.take(to_refine)).cast(duplicates.schema),
            ]
        )

    def _refined(self, segments: pa.Table) -> pa.Table:
        data, offsets = to_byte_buffers(segments["content"].combine_chunks())
        segment_ids = lengths_to_run_ids(np.diff(offsets))
        bucket_ids = np.unique(segments["bucket"].to_numpy(), return_inverse=True)[1]
        alignment_shift = (
            (2 * bucket_ids + 1) * self.length
            - segments["lead"].to_numpy()
            - offsets[:-1]
        )
        positions = np.arange(len(data))
        suffix_lengths = offsets[1:][segment_ids] - positions
        repeated = np.sort(
            find_shared_suffixes(
                data,
                positions + alignment_shift[segment_ids],
                suffix_lengths,
                self.length,
            )
        )
        is_span_start = is_run_start(repeated - np.arange(len(repeated)))
        first = repeated[is_span_start]
        last = repeated[np.roll(is_span_start, -1)]
        text_shift = (segments["start"].to_numpy() - offsets[:-1])[segment_ids[first]]
        bounds = {"start": first + text_shift, "end": last + text_shift + self.length}
        return pa.table({"doc": segments["doc"].take(segment_ids[first])} | bounds)

    def _each_segment(self, data: bytes) -> Iterator[tuple[int, bytes, int, int]]:
        overlap, q = self.length - 1, self.anchor_length
        for chunk_start in range(0, len(data) - overlap, _WINDOW_BATCH_SIZE):
            chunk = data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + overlap]
            anchors = self._anchors(chunk)
            starts = np.flatnonzero(is_run_start(anchors)).tolist()
            ends = [*starts[1:], len(anchors)]
            for start, end, anchor_pos in zip(starts, ends, anchors[starts].tolist()):
                bucket = xxh3_64_intdigest(chunk[anchor_pos : anchor_pos + q]) - 2**63
                yield chunk_start + start, chunk[
                    start : end + overlap
                ], bucket, anchor_pos - start

    def _anchors(self, data: bytes) -> np.ndarray:
        """Return the position of each window's anchor, breaking ties by leftmost position."""
        hashes = _BYTE_HASHES.take(np.frombuffer(data, np.uint8))
        for step in _doubling_steps(1, self.anchor_length):
            hashes = hashes[:-step] * (_BYTE_HASHES[step % 256] | 1) + hashes[step:]
        min_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        for step in _doubling_steps(1, self.n_leads):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        return min_keys & 2**31 - 1


def find_shared_suffixes(
    data: np.ndarray, group_ids: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes that share their first ``depth`` bytes with another in the same group.

    This is bucket-pointer refinement (Schuermann and Stoye, 2007), stopped at ``depth``. Suffixes
    are first bucketed by their leading bytes. Each bucket is then sorted by the buckets of the
    suffixes at a fixed offset ahead. Those were refined in the previous step, so the sorted depth
    doubles. A suffix is dropped once it is alone in its bucket or shorter than the sorted depth.
    """
    sorted_depth = min(_INITIAL_DEPTH, depth)
    suffixes = np.flatnonzero(suffix_lengths >= sorted_depth)
    keys = group_ids[suffixes]
    for offset in range(sorted_depth):
        keys = keys << 8 | data[suffixes + offset]
    suffixes, buckets = _drop_singleton_buckets(suffixes, keys)
    for step in _doubling_steps(sorted_depth, depth):
        sorted_depth += step
        pointers = np.zeros(len(data) + step, np.int32)
        pointers[suffixes] = buckets
        next_buckets = pointers[suffixes + step]
        is_active = (next_buckets > 0) & (suffix_lengths[suffixes] >= sorted_depth)
        suffixes, buckets = _drop_singleton_buckets(
            suffixes[is_active], (buckets << 32 | next_buckets)[is_active]
        )
    return suffixes


def _drop_singleton_buckets(
    suffixes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes with a non-unique key, sorted by key, and their 1-based bucket ids."""
    order = np.argsort(keys, kind="stable")
    is_bucket_start = is_run_start(keys[order])
    is_shared = ~(is_bucket_start & np.roll(is_bucket_start, -1))
    return suffixes[order[is_shared]], np.cumsum(is_bucket_start[is_shared])


def _doubling_steps(current: int, target: int) -> Iterator[int]:
    while current < target:
        yield min(current, target - current)
        current *= 2
