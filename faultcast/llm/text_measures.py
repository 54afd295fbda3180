"""Per-text counts and tokenizer metrics for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from sentencepiece import SentencePieceProcessor

from faultcast.llm import arrays
from faultcast.llm.word_cache import TOKEN_IDS_TYPE, WordCache

TEXT_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, n_tokens long, chars_per_token double, fallback_share double, "
    "token_entropy double"
)

# Recognized Unicode scripts. Letters in other scripts, and texts with no letters, count as "Other".
SCRIPTS = (
    "Other",
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Han",
    "Hiragana",
    "Katakana",
    "Hangul",
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WINDOW_SIZE = 3


class TextProfiler:
    """Computes text metrics using a SentencePiece model with byte fallback."""

    def __init__(self, model_proto: bytes):
        tokenizer = SentencePieceProcessor(model_proto=model_proto)
        self._cache = WordCache(
            lambda words: pa.array(
                tokenizer.encode(words.to_pylist(), num_threads=1), TOKEN_IDS_TYPE
            )
        )
        self._is_fallback = np.array(
            tokenizer.is_byte(list(range(tokenizer.vocab_size())))
        )
        self._script_of = _build_bmp_script_table()

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``TEXT_METRICS_SCHEMA`` fields. Texts must be non-null, valid UTF-8."""
        words = arrays.Words.of(texts)
        data, offsets = arrays.to_byte_buffers(texts)
        n_word_bytes = np.diff(
            arrays.lengths_to_offsets(words.lengths)[
                arrays.lengths_to_offsets(words.counts)
            ]
        )
        metrics = {
            "n_words": words.counts,
            "word_chars": n_word_bytes - _count_per_text(data >> 6 == 2, offsets),
            "n_symbols": _count_per_text(_IS_SYMBOL[data], offsets),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": _count_repeated_words(words),
            "script": pa.array(SCRIPTS).take(self._main_scripts(data, offsets)),
        }
        metrics |= self._fertility(words, metrics["word_chars"])
        return pa.record_batch(metrics).to_struct_array()

    def _fertility(
        self, words: arrays.Words, word_chars: np.ndarray
    ) -> dict[str, np.ndarray]:
        ids = self._cache.encode_words(words.as_array(), words.counts)
        n_tokens = ids.value_lengths().to_numpy().astype(np.int64)
        text_ids, token_ids, counts = arrays.count_pairs(
            arrays.lengths_to_run_ids(n_tokens), ids.flatten().to_numpy()
        )
        probs = counts / n_tokens[text_ids]

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_ids, values, len(n_tokens)).astype(float)

        return {
            "n_tokens": n_tokens,
            "chars_per_token": word_chars / np.maximum(n_tokens, 1),
            "fallback_share": sum_per_text(counts * self._is_fallback[token_ids])
            / np.maximum(n_tokens, 1),
            "token_entropy": sum_per_text(-probs * np.log2(probs)),
        }

    def _main_scripts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        char_starts = np.flatnonzero((data >= 0xC0) & (data < 0xF0))
        a, b, c = (
            data.take(char_starts + i, mode="clip").astype(np.int32) for i in range(3)
        )
        code_points = np.where(
            a < 0xE0, (a & 31) << 6 | b & 63, (a & 15) << 12 | (b & 63) << 6 | c & 63
        )
        script_counts = np.zeros((len(offsets) - 1, len(SCRIPTS) + 1), np.int64)
        text_ids = np.searchsorted(offsets, char_starts, "right") - 1
        np.add.at(script_counts, (text_ids, self._script_of[code_points]), 1)
        is_ascii_letter = (data | 32) - np.uint8(97) < 26
        script_counts[:, SCRIPTS.index("Latin")] += _count_per_text(
            is_ascii_letter, offsets
        )
        return script_counts[:, :-1].argmax(axis=1)


def _build_bmp_script_table() -> np.ndarray:
    """Map each BMP code point to its index in ``SCRIPTS``, or -1 for unclassified non-letters."""
    characters = "".join(map(chr, range(2**16)))
    script_ids = np.full(len(characters), -1, np.int8)
    for script_id, script in enumerate(("Letter", *SCRIPTS[1:])):
        for match in regex.finditer(rf"\p{{{script}}}+", characters):
            script_ids[match.start() : match.end()] = script_id
    return script_ids


def _count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.array([np.count_nonzero(part) for part in np.split(mask, offsets[1:-1])])


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten().dictionary_encode()
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    line_text_ids = arrays.lengths_to_run_ids(lines_per_text.value_lengths().to_numpy())
    text_ids, line_ids, counts = arrays.count_pairs(
        line_text_ids, lines.indices.to_numpy()
    )
    return np.bincount(
        text_ids, (counts - 1) * is_nonblank[line_ids], len(texts)
    ).astype(np.int64)


def _count_repeated_words(words: arrays.Words) -> np.ndarray:
    hashes, n_ngrams = arrays.ngram_hashes(words.hashes(), words.counts, _WINDOW_SIZE)
    hashes += arrays.lengths_to_run_ids(n_ngrams).view(np.uint64)
    order = np.argsort(hashes)
    is_group_start = arrays.is_run_start(hashes[order])
    ngram_starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(words.counts)[:-1], n_ngrams
    )
    repeated_starts = ngram_starts[
        order[~(is_group_start & np.roll(is_group_start, -1))]
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(_WINDOW_SIZE):
        is_repeated[repeated_starts + offset] = True
    return _count_per_text(is_repeated, arrays.lengths_to_offsets(words.counts))
