"""Tests for prefix-based byte-pair encoding, using tiktoken as the reference."""

import hashlib
import random
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from faultcast.llm import queries
from faultcast.llm.bpe import (
    RANK_FILE,
    with_decoded_bytes,
    with_updated_token_ids,
    with_token_ids,
)
from faultcast.llm.pieces import SPLIT_PATTERN
from faultcast.llm.prefix_table import PrefixTable, Vocabulary, parse_ranks
from faultcast.llm.word_cache import TOKEN_IDS_TYPE, WordCache, read_vocabulary
from faultcast.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collected,
    documents,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import frame

MULTILINGUAL_TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_STRATEGY = st.text("aaeinrst-=.0 é語", max_size=40).map(str.encode)


@cache
def vocabulary():
    return Vocabulary(parse_ranks(read_vocabulary(RANK_FILE)))


@cache
def library(rank_file=RANK_FILE, pattern=SPLIT_PATTERN):
    ranks = parse_ranks(read_vocabulary(rank_file))
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def make_word_cache(encode):
    return WordCache(
        lambda words: pa.array(map(encode, words.to_pylist()), TOKEN_IDS_TYPE)
    )


def reference_encode_piece(piece):
    return library(pattern="(?s).+").encode_ordinary(piece.decode())


@settings(deadline=None, max_examples=300)
@given(PIECE_STRATEGY, PIECE_STRATEGY, PIECE_STRATEGY)
def test_append_and_rewrite_match_tiktoken(prefix, suffix, new_suffix):
    table = PrefixTable(vocabulary())
    table.append(prefix)
    table.append(suffix)
    assert table.tokens() == reference_encode_piece(prefix + suffix)
    assert table.tokens(len(prefix)) == reference_encode_piece(prefix)
    table.rewrite(prefix + new_suffix)
    assert table.tokens() == reference_encode_piece(prefix + new_suffix)


@settings(deadline=None, max_examples=50)
@given(st.integers(0, 2000), st.integers(0, 20), PIECE_STRATEGY)
def test_replace_reencodes_only_near_the_edit(start, n_replaced, replacement):
    original = "".join(generate_words(0, 500)).encode()[:2020]
    table = PrefixTable(vocabulary())
    table.append(original)
    n_computed = table.replace(start, start + n_replaced, replacement)
    assert table.tokens() == reference_encode_piece(
        original[:start] + replacement + original[start + n_replaced :]
    )
    assert n_computed <= len(replacement) + 2 * vocabulary().longest
    table.rewrite(original)
    assert table.tokens() == reference_encode_piece(original)


def test_pretokenization_matches_tiktoken_across_unicode_versions(spark):
    code_points = [
        code_point
        for code_point in range(0, 0x40000, 23)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    # The apostrophe joins the preceding piece after a symbol, but not after a letter or digit.
    text = " ".join(f"{chr(code_point)}'s" for code_point in code_points)
    (row,) = with_token_ids(documents(spark, [text])).collect()
    assert row.token_ids == library().encode_ordinary(text)


def test_tokens_unreachable_by_merges_are_never_emitted():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 256, b"xyz": 257}
    table = PrefixTable(Vocabulary(ranks))
    table.append(b"abxyz")
    assert table.tokens() == [256, *b"xyz"]
    with pytest.raises(ValueError, match="rank after"):
        Vocabulary(ranks | {b"abc": 258, b"ab": 259})


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \n\t \x85\x1c'sa1.,-é", max_size=14), max_size=4))
def test_word_splitting_preserves_tokens(texts):
    word_cache = make_word_cache(lambda word: library().encode_ordinary(word.decode()))
    actual = word_cache.encode_texts(pa.array(texts, pa.string())).to_pylist()
    assert actual == [library().encode_ordinary(text) for text in texts]


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr("faultcast.llm.word_cache._CACHE_BYTES", 500)
    word_cache = make_word_cache(list)
    for text in (generate_text(seed, 80) for seed in range(6)):
        assert word_cache.encode_texts(pa.array([text])).to_pylist() == [
            list(text.encode())
        ]


@pytest.mark.parametrize("rank_file", [RANK_FILE, MULTILINGUAL_TOKENIZER_FILE])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, rank_file):
    texts = [*EDGE_CASE_TEXTS, "a <|endoftext|>", generate_text(1, 400_000), "one"]
    docs = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "0 as token_ids"
    )
    rows = collected(with_decoded_bytes(with_token_ids(docs, rank_file), rank_file))
    for row, text in zip(rows, texts, strict=True):
        assert row.token_ids == library(rank_file).encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()


def test_incremental_update_matches_full_reencoding(spark):
    rng = random.Random(0)
    rows = [("new", None), (None, [64]), ("a", [64])]
    for seed in range(300):
        old_text = (
            generate_text(seed, rng.randrange(12))
            .replace("ka", " ")
            .replace("lo", "é'")
        )
        start, end = sorted(rng.choices(range(len(old_text) + 1), k=2))
        new_text = (
            old_text[:start]
            + "".join(rng.choices(" \nsé", k=rng.randrange(4)))
            + old_text[end:]
        )
        rows.append((new_text, library().encode_ordinary(old_text)))
    updated = with_updated_token_ids(
        frame(spark, rows, "text string, token_ids array<int>")
    )
    assert updated.collect() == [
        (text, library().encode_ordinary(text or "")) for text, _ in rows
    ]


def test_handles_invalid_utf8_and_unknown_token_ids(spark):
    invalid_utf8_df = spark.sql("select cast(x'61ff' as string) as text")
    assert (
        with_decoded_bytes(with_token_ids(invalid_utf8_df)).first().decoded
        == "a�".encode()
    )
    token_id_rows = [(None,), ([64, None],), ([-1],), ([10**6],), ([64],)]
    decoded = with_decoded_bytes(
        frame(spark, token_id_rows, "token_ids array<int>")
    ).collect()
    assert [row.decoded for row in decoded] == [None, None, None, None, b"a"]


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, warehouse):
    expected = []
    for doc in collected(read_table(spark, warehouse, "documents")):
        token_ids = library().encode_ordinary(doc.text)
        hash_inputs = (" ".join(map(str, token_ids)), doc.text)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((doc.doc_id, len(token_ids), *digests))
    assert collected(queries.bpe_round_trip(spark, warehouse)) == expected


def test_empty_input_returns_no_rows(spark):
    assert queries.with_round_trip(documents(spark, [])).collect() == []
