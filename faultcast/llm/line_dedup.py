"""Deduplication of repeated line sequences using content-defined chunking.

Chunk boundaries are determined by a rolling hash over the hashes of the last few lines, so a
passage is split at the same points wherever it appears. Chunks are first matched by fingerprint
alone. Content is fetched and compared only for chunks with a duplicate fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.columns import unnest_row
from faultcast.llm.groups import hash_partition_id, with_group_facts
from faultcast.llm.spans import find_spans, with_span_content, remove_spans
from faultcast.operators.ordered import with_row_number
from faultcast.runtime import materialize

_CHUNK_SCHEMA = "start int, length int, fingerprint long"
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MODULUS = 2**61 - 1

# Maximum number of chunks sharing a fingerprint that are compared in a single pass.
_SMALL_GROUP_CHUNKS = 64


@dataclass(frozen=True)
class LineChunker:
    """Splits text where the rolling hash of the last ``window`` lines is a multiple of ``divisor``.

    A chunk has at least ``min_lines`` lines, and a boundary is forced at ``max_lines`` or at the end
    of the text. A remainder shorter than ``min_lines`` does not form its own chunk; the preceding
    chunk is emitted both with and without it. Blank lines are ignored for hashing and line counts,
    and belong to the line that follows them.
    """

    window: int = 2
    divisor: int = 2
    min_lines: int = 2
    max_lines: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.window, self.divisor, self.min_lines) < 1
            or self.max_lines < self.min_lines
        ):
            raise ValueError(
                "Chunk settings must be positive, with min_lines <= max_lines"
            )

    def chunks(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield the start, length and fingerprint of each chunk, excluding its trailing newline."""
        for start, end in self._bounds(data):
            yield start, end - start, self.fingerprint(data[start:end])

    def fingerprint(self, chunk: bytes) -> int:
        """Return a signed 64-bit hash. A collision costs an extra comparison but never loses text."""
        return xxhash.xxh3_64_intdigest(chunk) - 2**63

    def _bounds(self, data: bytes) -> list[tuple[int, int]]:
        base_power = pow(_HASH_BASE, self.window, _HASH_MODULUS)
        hashes, bounds = [0] * self.window, []
        rolling_hash = n_lines = offset = start = end = 0
        for line in data.split(b"\n"):
            offset += len(line) + 1
            if not line.strip():
                continue
            hashes.append(xxhash.xxh3_64_intdigest(line))
            rolling_hash = (
                rolling_hash * _HASH_BASE
                + hashes[-1]
                - hashes[-1 - self.window] * base_power
            ) % _HASH_MODULUS
            n_lines, end = n_lines + 1, offset - 1
            is_boundary = n_lines >= self.min_lines and rolling_hash % self.divisor == 0
            if is_boundary or n_lines == self.max_lines:
                bounds.append((start, end))
                n_lines, start = 0, offset
        if n_lines >= self.min_lines:
            bounds.append((start, end))
        elif n_lines and bounds:
            bounds.append((bounds[-1][0], end))
        return bounds


def remove_duplicate_chunks(
    docs: DataFrame, chunker: LineChunker = LineChunker()
) -> DataFrame:
    """Remove from ``text`` every chunk of lines identical to an earlier chunk in the corpus.

    Chunks are ordered by ``doc_id`` (nulls first), then by offset. Every row is returned, with
    ``removed_spans`` (byte offsets into the original text) and ``n_removed`` (bytes removed). Null
    texts stay null, texts with fewer than ``min_lines`` lines are unchanged, and a later duplicate
    of a whole document is left with no words. Rows with the same id and text count as one document.
    """
    chunks = materialize(find_spans(docs, chunker.chunks, _CHUNK_SCHEMA))
    candidates = with_group_facts(
        chunks, ["fingerprint"], "doc", "n > 1", n=F.count("*")
    )
    duplicates = _find_duplicate_chunks(with_span_content(candidates, docs))
    deduplicated = remove_spans(
        docs, duplicates.selectExpr("doc", "start", "start + length + 1 as end")
    )
    return unnest_row(
        deduplicated,
        text=F.when(F.isnotnull("row.text"), F.col("kept").cast("string")),
        removed_spans=F.col("removed"),
        n_removed=F.col("n_removed"),
    )


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunks whose ``content`` duplicates an earlier chunk, shuffling those bytes once.

    When the number ``n`` of chunks sharing a fingerprint is large, they are salted and compared per
    salt. Only the first occurrence within each salt retains its content for a second pass.
    """
    n, order = F.col("n"), ["doc", "start"]
    salt = hash_partition_id(
        F.ceil(n / F.greatest(F.sqrt(n), F.lit(_SMALL_GROUP_CHUNKS))), *order
    )
    ranked = with_row_number(
        chunks.withColumn("part", salt), ["fingerprint", "part", "content"], order
    )
    needs_second_pass = (F.col("rank") == 1) & (n > _SMALL_GROUP_CHUNKS)
    first_pass = materialize(
        ranked.withColumn("content", F.when(needs_second_pass, F.col("content")))
    )
    second_pass = with_row_number(
        first_pass.where("content is not null"), ["fingerprint", "content"], order
    )
    return first_pass.unionByName(second_pass).where("rank > 1")
