"""Byte-pair encoding of a single piece of text using dynamic programming over its prefixes.

A token sequence is a valid encoding if and only if every adjacent token pair is the encoding of its
own bytes. Each prefix therefore has exactly one valid last token: the one that ends there and can
follow the last token of the preceding prefix. This avoids replaying merges and takes time linear in
the length of the piece.
"""

from __future__ import annotations

import base64
import math
import os


class Vocabulary:
    """A byte-level BPE vocabulary whose merge ranks also serve as token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self._parts = {
            rank: parts
            for token, rank in ranks.items()
            if (parts := _find_last_merge(token, ranks))
        }
        if any(part > rank for rank, parts in self._parts.items() for part in parts):
            raise ValueError(
                "Every token must rank after the two that it is merged from"
            )
        self._merges = {parts: rank for rank, parts in self._parts.items()}
        reachable = {
            t: rank for t, rank in ranks.items() if len(t) == 1 or rank in self._parts
        }
        self.longest = max(map(len, reachable))
        # Maps every token prefix to its id, or to None if it is not a reachable token itself.
        self.prefixes = {
            t[:n]: None for t in reachable for n in range(1, len(t))
        } | reachable

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode back to the same pair.

        Undoes their merges in reverse order. The pair is invalid if the parts at the boundary ever
        have a merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        parts, merges = self._parts, self._merges
        rank_limit = math.inf
        while merges.get((left, right), math.inf) >= rank_limit:
            if left in parts and (left > right or right not in parts):
                rank_limit, left = left, parts[left][1]
            elif right in parts:
                rank_limit, right = right + 1, parts[right][0]
            else:
                return True
        return False


class PrefixTable:
    """A byte string and the last token of each prefix, updated incrementally on every edit."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.data = b""
        self._last: list[int] = []

    def tokens(self, n_bytes: int | None = None) -> list[int]:
        """Return the token ids for the first ``n_bytes`` bytes, or for all bytes by default."""
        last_tokens = self._last
        lengths = self.vocabulary.lengths
        end = len(last_tokens) if n_bytes is None else n_bytes
        reversed_tokens = []
        while end:
            reversed_tokens.append(token := last_tokens[end - 1])
            end -= lengths[token]
        return reversed_tokens[::-1]

    def append(self, suffix: bytes) -> None:
        """Append bytes. Existing entries remain valid even if the overall encoding changes."""
        self.data += suffix
        self._fill(len(self.data))

    def rewrite(self, data: bytes) -> None:
        """Replace the contents with ``data``, reusing the entries that are still valid."""
        start = len(os.path.commonprefix((self.data, data)))
        if len(data) - start > self.vocabulary.longest:
            suffix_len = len(
                os.path.commonprefix((self.data[start:][::-1], data[start:][::-1]))
            )
            self.replace(
                start, len(self.data) - suffix_len, data[start : len(data) - suffix_len]
            )
        else:
            self.data = data[:start]
            del self._last[start:]
            self.append(data[start:])

    def replace(self, start: int, end: int, replacement: bytes) -> int:
        """Replace ``data[start:end]`` and return the number of recomputed entries.

        Each entry depends on at most ``vocabulary.longest`` preceding entries. Once that many
        consecutive entries match the old table, the rest can be reused.
        """
        new_end = start + len(replacement)
        window = self.vocabulary.longest
        old_tail = self._last[end:]
        self.data = self.data[:start] + replacement + self.data[end:]
        del self._last[start:]
        for offset in range(window, len(old_tail), window):
            self._fill(new_end + offset)
            if self._last[-window:] == old_tail[offset - window : offset]:
                self._last += old_tail[offset:]
                return len(replacement) + offset
        self._fill(len(self.data))
        return len(self.data) - start

    def _fill(self, n_bytes: int) -> None:
        data, last_tokens = self.data, self._last
        prefixes = self.vocabulary.prefixes
        may_follow = self.vocabulary.may_follow
        min_start = max(0, len(last_tokens) + 1 - self.vocabulary.longest)
        for end in range(len(last_tokens) + 1, n_bytes + 1):
            while data[min_start:end] not in prefixes:
                min_start += 1
            start = min_start
            # Exactly one candidate is valid, so the final single-byte candidate needs no check.
            while (token := prefixes.get(data[start:end])) is None or (
                0 < start < end - 1 and not may_follow(last_tokens[start - 1], token)
            ):
                start += 1
            last_tokens.append(token)


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int] | None:
    """Return the pair of ids whose merge produces ``token``, or None if no merge produces it."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in zip(parts, parts[1:])
        ]
        if min(pair_ranks) == math.inf:
            return None
        index = pair_ranks.index(min(pair_ranks))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None
