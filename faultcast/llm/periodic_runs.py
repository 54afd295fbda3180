"""Detect and collapse periodic runs: word sequences that repeat with a fixed period.

When a text is compared with itself shifted by ``lag`` words, a run of period ``lag`` matches along
a *diagonal* for its full length minus one period. This overlap is at least ``k`` words, so every
run contains two equal k-grams ``lag`` words apart. The search is seed-and-extend: each such pair is
a *seed* that is extended along its diagonal. Tracking how far each lag has been covered lets the
search skip seeds inside an existing match.

Pairing all equal k-grams would be quadratic in the run length. However, a run's shortest repeating
unit never occurs strictly inside two concatenated copies of itself, so for lags up to ``k`` it is
enough to pair each k-gram with its *next* occurrence. Longer lags guarantee twice the overlap and
are seeded with k-grams twice as long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.arrays import (
    Words,
    iter_bounded_slices,
    ngram_hashes,
    lengths_to_offsets,
    lengths_to_run_ids,
    to_byte_buffers,
)
from faultcast.llm.columns import nest_row, text_bytes, unnest_row

_RESULT_SCHEMA = "runs array<struct<start long, length long, period long>>, n_dropped long, kept binary"
_INITIAL_STRIDE = 64


class Run(NamedTuple):
    """A span of ``length`` words at word index ``start`` that repeats every ``period`` words."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunFinder:
    """Finds maximal runs of at least ``min_length`` words and ``min_repeats`` periods."""

    min_length: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_repeats < 3:
            raise ValueError("min_length must be positive, and min_repeats at least 3")

    def overlap(self, period: int) -> int:
        """Return the minimum self-overlap, in words, of a run with this period."""
        return max(self.min_length, self.min_repeats * period) - period

    @property
    def seed_length(self) -> int:
        """The minimum self-overlap across all periods."""
        return min(map(self.overlap, range(1, self.min_length + 1)))

    def runs(self, words: np.ndarray) -> list[Run]:
        """Return the runs in an array of dictionary-encoded words, sorted by start and period."""
        k, min_lag = self.seed_length, 1
        ngram_ids = _extend_ngram_ids(words, 1, k)
        found_runs = []
        covered_until = {}
        while (seeds := _find_next_occurrences(ngram_ids)).size:
            lags = seeds[:, 1]
            # Seeds are in text order, so the first seed on a diagonal marks the start of its match.
            for start, lag in seeds[(min_lag <= lags) & (lags <= k)].tolist():
                if start >= covered_until.get(lag, 0):
                    covered_until[lag] = end = _extended(words, start + k, lag)
                    if end - start >= self.overlap(lag):
                        found_runs.append(Run(start, end + lag - start, lag))
            ngram_ids = _extend_ngram_ids(ngram_ids, k, 2 * k)
            min_lag = k + 1
            k = 2 * k
        return sorted(found_runs, key=lambda run: (run.start, run.period))

    def suspects(self, words: Words) -> np.ndarray:
        """Return the indices of texts with a duplicate seed hash. Only these can contain a run."""
        hashes, counts = ngram_hashes(words.hashes(), words.counts, self.seed_length)
        n_bits = len(counts).bit_length()
        keys = np.sort(hashes.view(np.int64) << n_bits | lengths_to_run_ids(counts))
        return np.unique(keys[1:][keys[1:] == keys[:-1]] & (1 << n_bits) - 1)


def with_collapsed_runs(docs: DataFrame, finder: RunFinder = RunFinder()) -> DataFrame:
    """Add a ``runs`` column and collapse each run in ``text`` to its first period.

    Runs are detected on the original text and may overlap. Each dropped word is removed with its
    leading whitespace, and ``n_dropped`` counts these words. Texts without runs, including empty
    and null texts, are unchanged. Does not shuffle, and preserves duplicate rows.
    """

    @F.arrow_udf(_RESULT_SCHEMA)
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_bounded_slices(texts):
                yield _collapse_runs(texts[row_slice], finder)

    return unnest_row(
        nest_row(docs, found=collapse(text_bytes())),
        text=F.coalesce(F.col("found.kept").cast("string"), "row.text"),
        runs=F.col("found.runs"),
        n_dropped=F.col("found.n_dropped"),
    )


def _collapse_runs(texts: pa.Array, finder: RunFinder) -> pa.StructArray:
    words = Words.of(texts)
    word_array = words.as_array()
    word_offsets = lengths_to_offsets(words.counts)
    # Shift the offsets because each text in `words.data` is preceded by a space.
    text_offsets = to_byte_buffers(texts)[1] + np.arange(len(texts) + 1)
    results = [((), 0, None)] * len(texts)
    for row in finder.suspects(words).tolist():
        word_slice = slice(word_offsets[row], word_offsets[row + 1])
        if runs := finder.runs(
            word_array[word_slice].dictionary_encode().indices.to_numpy()
        ):
            spans = _find_dropped_spans(runs)
            word_ends = words.starts[word_slice] + words.lengths[word_slice]
            cuts = [
                text_offsets[row] + 1,
                *word_ends[spans.ravel() - 1],
                text_offsets[row + 1],
            ]
            collapsed = b"".join(
                words.data[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2])
            )
            results[row] = (list(map(tuple, runs)), np.diff(spans).sum(), collapsed)
    run_type = pa.struct(dict.fromkeys(Run._fields, pa.int64()))
    fields = {"runs": pa.list_(run_type), "n_dropped": pa.int64(), "kept": pa.binary()}
    return pa.array(results, pa.struct(fields))


def _find_dropped_spans(runs: list[Run]) -> np.ndarray:
    """Return the merged ``[start, end)`` word spans that collapsing the runs removes."""
    spans = []
    for start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return np.array(spans)


def _extend_ngram_ids(
    ngram_ids: np.ndarray, length: int, target_length: int
) -> np.ndarray:
    """Derive ids for n-grams of ``target_length`` words from those of ``length`` words."""
    while length < target_length:
        step = min(length, target_length - length)
        pairs = ngram_ids[:-step].astype(np.int64) << 32 | ngram_ids[step:]
        ngram_ids = np.unique_inverse(pairs).inverse_indices
        length = length + step
    return ngram_ids


def _find_next_occurrences(ngram_ids: np.ndarray) -> np.ndarray:
    """Return (position, lag to next occurrence) for each n-gram that recurs, in text order."""
    order = np.argsort(ngram_ids, kind="stable")
    lags = np.zeros(len(ngram_ids), np.int64)
    lags[order[:-1]] = np.diff(order) * (np.diff(ngram_ids[order]) == 0)
    positions = np.flatnonzero(lags)
    return np.column_stack([positions, lags[positions]])


def _extended(words: np.ndarray, at: int, lag: int) -> int:
    """Extend a match from ``at`` and return the first position that does not match at ``lag``."""
    stride = _INITIAL_STRIDE
    while (shifted := words[at + lag : at + lag + stride]).size:
        mismatches = words[at : at + shifted.size] != shifted
        if mismatches.any():
            return at + int(mismatches.argmax())
        at, stride = at + shifted.size, 2 * stride
    return at
