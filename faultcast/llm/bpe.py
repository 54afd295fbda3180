"""Byte-level BPE encoding and decoding of a corpus. No shuffle is required."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.arrays import iter_bounded_slices, to_byte_buffers
from faultcast.llm.columns import nest_row, unnest_row, valid_text
from faultcast.llm.pieces import split_pieces
from faultcast.llm.prefix_table import PrefixTable, Vocabulary, parse_ranks
from faultcast.llm.word_cache import (
    TOKEN_IDS_TYPE,
    WordCache,
    is_safe_split,
    cache_per_worker,
    read_vocabulary,
)

RANK_FILE = "byte_bpe_50k.tiktoken"

_DECODE_BATCH_SIZE = 256


def with_token_ids(docs: DataFrame, rank_file: str = RANK_FILE) -> DataFrame:
    """Add ``token_ids`` by encoding each text with the merge ranks in a ``.tiktoken`` file.

    There are no special tokens. Null or empty text has no token ids, and invalid UTF-8 is encoded
    as U+FFFD. Duplicate rows are preserved.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, read_vocabulary(rank_file), _build_cached_encoder
    )

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_bounded_slices(texts):
                yield get_encoder().encode_texts(texts[row_slice])

    return docs.withColumn("token_ids", encode(valid_text()))


def with_decoded_bytes(sequences: DataFrame, rank_file: str = RANK_FILE) -> DataFrame:
    """Add ``decoded``, the bytes obtained by decoding ``token_ids``.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    get_lookup = cache_per_worker(
        sequences.sparkSession, read_vocabulary(rank_file), _build_token_lookup
    )

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
                yield _decode_token_ids(
                    id_lists.slice(start, _DECODE_BATCH_SIZE), get_lookup()
                )

    return sequences.withColumn("decoded", decode("token_ids"))


def with_round_trip(docs: DataFrame, rank_file: str = RANK_FILE) -> DataFrame:
    """Apply :func:`with_token_ids` and :func:`with_decoded_bytes` in one Python worker per task."""
    spark = docs.sparkSession
    vocab_data = read_vocabulary(rank_file)
    get_encoder = cache_per_worker(spark, vocab_data, _build_cached_encoder)
    get_lookup = cache_per_worker(spark, vocab_data, _build_token_lookup)

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_bounded_slices(texts):
                ids = get_encoder().encode_texts(texts[row_slice])
                columns = {
                    "token_ids": ids,
                    "decoded": _decode_token_ids(ids, get_lookup()),
                }
                yield pa.record_batch(columns).to_struct_array()
        pa.default_memory_pool().release_unused()

    nested_df = nest_row(docs, both=round_trip(valid_text()))
    return unnest_row(
        nested_df, token_ids=F.col("both.token_ids"), decoded=F.col("both.decoded")
    )


def with_updated_token_ids(docs: DataFrame, rank_file: str = RANK_FILE) -> DataFrame:
    """Incrementally update ``token_ids``, the encoding of an earlier version of ``text``.

    The result matches :func:`with_token_ids`, but only the words from the first change to the last
    are re-encoded, so appending to a long text is cheap. Null ``token_ids`` are treated as empty.
    """
    spark = docs.sparkSession
    vocab_data = read_vocabulary(rank_file)
    get_encoder = cache_per_worker(spark, vocab_data, _build_cached_encoder)
    get_lookup = cache_per_worker(spark, vocab_data, _build_token_lookup)

    @F.arrow_udf("array<int>")
    def reencode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, id_lists in batches:
            for row_slice in iter_bounded_slices(texts):
                old_ids = (
                    ids.values or pa.array([], pa.int32())
                    for ids in id_lists[row_slice]
                )
                new_texts = texts[row_slice].cast(pa.binary()).to_pylist()
                parts = [
                    _split_around_edit(*row, get_lookup())
                    for row in zip(old_ids, new_texts)
                ]
                edited_ids = get_encoder().encode_texts(
                    pa.array([part[1] for part in parts])
                )
                segments = (
                    [head, ids.values, tail]
                    for (head, _, tail), ids in zip(parts, edited_ids)
                )
                yield pa.array(map(np.concatenate, segments), TOKEN_IDS_TYPE)

    return docs.withColumn("token_ids", reencode(valid_text(), "token_ids"))


def _split_around_edit(
    ids: pa.Array, new: bytes, tokens: pa.Array
) -> tuple[pa.Array, bytes, pa.Array]:
    """Return the reusable prefix ids, the bytes to re-encode and the reusable suffix ids."""
    old, offsets = to_byte_buffers(tokens.take(ids))
    prefix_len = len(os.path.commonprefix((old.tobytes(), new)))
    suffix_len = len(
        os.path.commonprefix((old[prefix_len:][::-1].tobytes(), new[prefix_len:][::-1]))
    )
    head_len = np.flatnonzero(is_safe_split(old[:prefix_len])).max(initial=0)
    tail_len = suffix_len - np.flatnonzero(
        is_safe_split(old[len(old) - suffix_len :])
    ).min(initial=suffix_len)
    edit_start, edit_end = np.searchsorted(offsets, [head_len, len(old) - tail_len])
    return ids[:edit_start], new[head_len : len(new) - tail_len], ids[edit_end:]


def _build_cached_encoder(rank_file: bytes) -> WordCache:
    vocabulary = Vocabulary(parse_ranks(rank_file))
    # Uncached words arrive sorted, so most only add a short suffix to a prefix of the previous one.
    table = PrefixTable(vocabulary)

    def encode(word: bytes) -> list[int]:
        ids = []
        for piece in map(str.encode, split_pieces(word.decode())):
            if piece in vocabulary.ranks:
                ids.append(vocabulary.ranks[piece])
            else:
                table.rewrite(piece)
                ids += table.tokens()
        return ids

    return WordCache(
        lambda words: pa.array(map(encode, words.to_numpy(False)), TOKEN_IDS_TYPE)
    )


def _build_token_lookup(rank_file: bytes) -> pa.Array:
    tokens_by_rank = {rank: token for token, rank in parse_ranks(rank_file).items()}
    return pa.array(
        map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
    )


def _decode_token_ids(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    id_lists = pa.concat_arrays([id_lists])
    ids = id_lists.values
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    token_bytes = tokens.take(pc.if_else(in_range, ids, None))
    token_lists = pa.ListArray.from_arrays(
        id_lists.offsets, token_bytes, mask=id_lists.is_null()
    )
    return pc.binary_join(token_lists, b"")
