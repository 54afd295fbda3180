"""NumPy utilities for Arrow text columns: size-bounded slicing, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**21

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def iter_bounded_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``; a larger text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a column without nulls."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`to_byte_buffers`; ``offsets`` are measured in elements of ``data``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def count_pairs(
    rows: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, item) pairs and their counts. Values must be below 2**31."""
    pairs = np.sort(rows.astype(np.int64) << 32 | items.astype(np.int64))
    starts = np.flatnonzero(is_run_start(pairs))
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which delimit words."""
    return (data == 32) | (data - np.uint8(9) < 5)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts: their byte spans in ``data`` and the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False) -> Words:
        """Split the texts into words, lowercasing A-Z if ``fold_case`` is set."""
        data, offsets = to_byte_buffers(texts)
        data = np.insert(data, offsets, 32)
        if fold_case:
            data += (data - np.uint8(65) < 26) * np.uint8(32)
        space_mask = is_space(data)
        boundaries = np.flatnonzero(space_mask[1:] != space_mask[:-1]) + 1
        starts = boundaries[::2].copy()
        counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
        return cls(data, starts, boundaries[1::2] - starts, counts)

    def as_array(self) -> pa.Array:
        """Return the words of all texts as one binary array."""
        return from_byte_buffers(
            self.data[~is_space(self.data)], lengths_to_offsets(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words up to 16 bytes are read as two uint64 values."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        starts, lengths = self.starts, self.lengths
        head = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(head + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        over_8 = np.flatnonzero(lengths > 8)
        tail = (
            uint64_view[starts[over_8] + 8]
            & _LOW_BYTE_MASKS[np.minimum(lengths[over_8] - 8, 8)]
        )
        hashes[over_8] = mix64(hashes[over_8] + tail)
        over_16 = over_8[lengths[over_8] > 16]
        view = memoryview(padded)
        spans = zip(starts[over_16].tolist(), lengths[over_16].tolist())
        hashes[over_16] = [
            xxhash.xxh3_64_intdigest(view[start : start + n]) for start, n in spans
        ]
        return hashes


def ngram_hashes(
    word_hashes: np.ndarray, counts: np.ndarray, n: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the word n-grams within each text, and the n-gram count per text.

    With ``keep_short``, a text with 1 to ``n - 1`` words produces one hash of all its words.
    """
    padded = np.zeros(len(word_hashes) + (len(counts) + 1) * (n - 1), np.uint64)
    starts = lengths_to_offsets(counts + n - 1)[:-1]
    padded[concat_ranges(starts, counts)] = word_hashes
    window_hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for offset in range(n):
        window_hashes += padded[offset : offset + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
    ngram_counts = np.maximum(counts - n + 1, (counts > 0) & keep_short)
    return mix64(window_hashes[concat_ranges(starts, ngram_counts)]), ngram_counts
