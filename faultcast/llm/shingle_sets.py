"""Document shingle sets and their rarest-first prefixes, for prefix filtering in similarity joins.

With shingles ordered by document frequency, two distinct sets that meet the similarity threshold
share at least two shingles within their prefixes: the first ``size - required overlap + 2``. A
shingle that occurs in only one document cannot match, so it is left out of the prefix. Most
documents have enough unique shingles to be pruned before the join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultcast.llm import arrays
from faultcast.llm.columns import text_bytes
from faultcast.llm.groups import hash_partition_id
from faultcast.llm.relay import BUNDLE_SCHEMA, MessageRouter, opened
from faultcast.llm.spans import packed, unpack

# Counts are quantized to one byte on a log scale for the shuffle; 1 and 2 remain exact.
_LEVELS_PER_DOUBLING = 8
_COUNT_AT_LEVEL = np.exp2(np.arange(256) / _LEVELS_PER_DOUBLING)

_PROFILE_SCHEMA = (
    "doc_id long, size long, digest binary, packed binary, n_own long, prefix array<long>, "
    "centrality double, list_reads double, subset_reads double"
)


@dataclass(frozen=True)
class ShingleSets:
    """Concatenated shingle sets of a batch of texts. ``members`` index the sorted ``shingles``."""

    shingles: np.ndarray
    members: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, compressed_texts: pa.ChunkedArray, n_words: int) -> ShingleSets:
        """Build sets of 64-bit hashes of ``n_words``-word shingles, lowercasing ASCII letters."""
        words = arrays.Words.of(unpack(compressed_texts), fold_case=True)
        hashes, counts = arrays.ngram_hashes(
            words.hashes(), words.counts, n_words, keep_short=True
        )
        shingles, shingle_ids = np.unique(hashes, return_inverse=True)
        text_ids, members, _ = arrays.count_pairs(
            arrays.lengths_to_run_ids(counts), shingle_ids
        )
        sizes = np.bincount(text_ids, minlength=len(counts))
        return cls(shingles, members, sizes, arrays.lengths_to_offsets(sizes))

    def __getitem__(self, text: int) -> np.ndarray:
        return self.members[self.offsets[text] : self.offsets[text + 1]]


def compute_set_profiles(
    docs: DataFrame, n_words: int, percent: int, block_bytes: int, fan_out: int
) -> DataFrame:
    """Return each row's ``doc_id`` and set ``size``, plus a profile for similarity join candidates.

    The profile holds the set's ``digest``, its compressed text (``packed``), the number of shingles
    unique to it (``n_own``), the rest of its ``prefix``, how common the prefix shingles are
    (``centrality``), and the estimated posting list entries it would read as a heavy set
    (``list_reads``) or as a light set (``subset_reads``).

    Document frequencies are pre-aggregated per block. A block sends one five-byte count request per
    distinct shingle, so a shingle that occurs in every document causes no skew. Requests and
    responses go through ``MessageRouter``, so a block shuffles at most ``fan_out`` rows per hop.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + n_bytes // block_bytes
    texts = docs.select(
        F.col("doc_id").cast("long"), packed(text_bytes()).alias("packed")
    )
    blocks = texts.withColumn(
        "block", hash_partition_id(n_blocks, "doc_id", "packed")
    ).groupBy("block")
    schema = StructType.fromDDL(_PROFILE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    router = MessageRouter(n_blocks, fan_out)

    def send_requests(block):
        messages = _build_count_requests(
            block, ShingleSets.of(block["packed"], n_words), n_blocks
        )
        return router.posted(messages, block["block"][0].as_py(), "counter")

    def send_responses(requests):
        return router.posted(
            _build_count_responses(opened(requests)),
            requests["receiver"][0].as_py(),
            "block",
        )

    def build_profiles(block, responses):
        sets = ShingleSets.of(block["packed"], n_words)
        levels = np.zeros(0, np.uint8)
        if responses.num_rows:
            sorted_responses = opened(responses).sort_by("counter")
            levels, _ = arrays.to_byte_buffers(
                sorted_responses["counts"].combine_chunks()
            )
        frequencies = _COUNT_AT_LEVEL[levels]
        return pa.Table.from_pylist(
            _build_block_profiles(block, sets, frequencies, percent), arrow_schema
        )

    requests = router.delivered(
        blocks.applyInArrow(send_requests, BUNDLE_SCHEMA), "counter"
    )
    responses = router.delivered(
        requests.applyInArrow(send_responses, BUNDLE_SCHEMA), "block"
    )
    return blocks.cogroup(responses).applyInArrow(build_profiles, schema)


def _build_count_requests(
    block: pa.Table, sets: ShingleSets, n_counters: int
) -> pa.Table:
    """Build one request row per counter partition.

    A hash's upper 32 bits select the counter and its lower 32 bits are the key. Key collisions
    inflate frequencies and large counts are quantized to one byte, consistently across blocks. This
    only affects the shingle order, and any global order yields the same matching pairs.
    """
    counter_ids = ((sets.shingles >> 32) * n_counters >> 32).astype(np.int64)
    starts = np.flatnonzero(arrays.is_run_start(counter_ids))
    offsets = np.append(starts, len(counter_ids))
    counts = _quantize_counts(np.bincount(sets.members))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(starts)),
            "counter": counter_ids[starts],
            "keys": arrays.from_byte_buffers(sets.shingles.astype(np.uint32), offsets),
            "counts": arrays.from_byte_buffers(counts, offsets),
        }
    )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    keys, _ = arrays.to_byte_buffers(requests["keys"].combine_chunks())
    counts, offsets = arrays.to_byte_buffers(requests["counts"].combine_chunks())
    key_ids = np.unique(keys.view(np.uint32), return_inverse=True)[1]
    totals = arrays.from_byte_buffers(
        _quantize_counts(np.bincount(key_ids, _COUNT_AT_LEVEL[counts]))[key_ids],
        offsets,
    )
    return requests.select(["block", "counter"]).append_column("counts", totals)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(_LEVELS_PER_DOUBLING * np.log2(counts)), 255).astype(
        np.uint8
    )


def _build_block_profiles(
    block: pa.Table, sets: ShingleSets, frequencies: np.ndarray, percent: int
) -> list[dict]:
    n_shared = np.diff(
        arrays.lengths_to_offsets(frequencies[sets.members] > 1)[sets.offsets]
    )
    min_overlap = -(-sets.sizes * percent // 100)
    rows = [
        {"doc_id": i, "size": n}
        for i, n in zip(block["doc_id"].to_pylist(), sets.sizes)
    ]
    for row_idx in np.flatnonzero((n_shared >= min_overlap) & (min_overlap > 0)):
        members = sets[row_idx]
        n_unique = len(members) - n_shared[row_idx]
        rarest_first = members[np.argsort(frequencies[members], kind="stable")]
        prefix = rarest_first[n_unique : len(members) - min_overlap[row_idx] + 2]
        n_other_docs = frequencies[prefix] - 1.0
        # Assume that shingles with similar frequencies come from the same passage.
        frequency_bins = np.log2(n_other_docs).astype(int)
        rows[row_idx] |= {
            "digest": xxhash.xxh3_128_digest(sets.shingles[members]),
            "packed": block["packed"][row_idx].as_py(),
            "n_own": n_unique,
            "prefix": sets.shingles[prefix].view(np.int64),
            "centrality": np.log1p(n_other_docs).sum() / (n_unique + len(prefix)),
            "list_reads": n_other_docs.sum(),
            "subset_reads": n_other_docs
            @ (np.bincount(frequency_bins)[frequency_bins] - 1)
            / 2,
        }
    return rows
