"""Token cache that encodes each distinct word once per Python worker."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from faultcast.llm.arrays import from_byte_buffers, lengths_to_offsets, to_byte_buffers

Built = TypeVar("Built")

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 2**13

_OTHER, _SPACE, _PUNCTUATION, _LETTER = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(b" \t\r\n")] = _SPACE
_BYTE_CLASSES[list(b".,;:!?)#$%&*")] = _PUNCTUATION
_BYTE_CLASSES[list(string.ascii_letters.encode() + string.digits.encode())] = _LETTER


def read_vocabulary(name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file by absolute path or from ``directory`` (default: TOKENIZER_DIR)."""
    return Path(directory or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


def cache_per_worker(
    spark: SparkSession, source: Any, factory: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Return a getter for tasks that lazily computes ``factory(source)`` once per Python worker.

    ``source`` is broadcast, so it must be plain data of a fixed size, such as a vocabulary file.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(state["source"])
        return state["built"]

    return get_or_create


def is_safe_split(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets, including the end, where both sides can be tokenized separately.

    The byte-level split pattern always starts a new match where whitespace follows a visible
    character, where punctuation follows an alphanumeric character, and at a space before an
    alphanumeric character. Only ASCII characters are used to detect these boundaries.
    """
    byte_classes = _BYTE_CLASSES.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] < byte_classes[:-1]) & (
        byte_classes[1:] != _OTHER
    )
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & (byte_classes[1:] == _LETTER)
    return is_boundary


class WordCache:
    """Memory-bounded cache of the token IDs that ``encode`` returns for byte strings."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode_words(self, words: pa.Array, word_counts: np.ndarray) -> pa.ListArray:
        """Return token IDs per text, given the flattened words and each text's word count."""
        dict_array = words.dictionary_encode()
        token_ids = self._distinct_ids(dict_array.dictionary).take(dict_array.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(lengths_to_offsets(word_counts)), token_ids.values
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return token IDs per text. The tokenizer must use the byte-level split pattern."""
        data, offsets = to_byte_buffers(texts)
        is_boundary = is_safe_split(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return self.encode_words(
            from_byte_buffers(data, boundaries),
            np.diff(np.searchsorted(boundaries, offsets)),
        )

    def _distinct_ids(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(words.take(misses))]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        batches = [
            words.take(indices)
            for indices in np.array_split(misses, 1 + len(misses) // _WORDS_PER_CALL)
        ]
        token_ids = [self._encode(batch) for batch in batches if batch]
        self._words = pa.concat_arrays([self._words, *batches])
        self._ids = pa.concat_arrays([self._ids, *token_ids])
        return self._ids.take(cache_indices)
