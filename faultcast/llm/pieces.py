"""Pre-tokenisation: split text into the pieces that byte-level BPE encodes independently."""

from __future__ import annotations

import unicodedata

import regex
import tiktoken

# The split pattern used by the public byte-level vocabularies. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
_LETTER, _DIGIT, _SYMBOL = "a0#"

# Populated lazily on the workers. A `functools.cache` wrapper is pickled by reference, which would
# require this package to be installed there.
_CLASS_FILTERS: dict[str, tiktoken.Encoding] = {}


def split_pieces(text: str) -> list[str]:
    """Split ``text`` into the matches of ``SPLIT_PATTERN``.

    Which characters count as letters or digits depends on the regex engine's Unicode version.
    Characters newer than Python's Unicode database are classified the way tiktoken classifies
    them, so models see the same pieces in training and inference.
    """
    if text.isascii() or text.isprintable():
        return _SPLIT_REGEX.findall(text)
    matches = _SPLIT_REGEX.finditer("".join(map(_substitute_character, text)))
    return [text[match.start() : match.end()] for match in matches]


def _substitute_character(character: str) -> str:
    """Replace an unassigned character with one of the same class in every Unicode version."""
    if unicodedata.category(character) != "Cn":
        return character
    if _build_class_filter(r"\p{L}").encode_ordinary(character):
        return _LETTER
    return (
        _DIGIT if _build_class_filter(r"\p{N}").encode_ordinary(character) else _SYMBOL
    )


def _build_class_filter(pattern: str) -> tiktoken.Encoding:
    """Return a cached encoding with no merges that emits only the bytes matching ``pattern``."""
    if pattern not in _CLASS_FILTERS:
        ranks = {bytes([byte]): byte for byte in range(256)}
        _CLASS_FILTERS[pattern] = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
    return _CLASS_FILTERS[pattern]
