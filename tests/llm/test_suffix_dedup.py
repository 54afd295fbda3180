"""Compare duplicate substring removal with a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultcast.llm import queries, suffix_buckets
from faultcast.llm.suffix_buckets import find_shared_suffixes
from faultcast.llm.suffix_dedup import remove_duplicate_substrings
from faultcast.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collected,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_suffix_dedup(texts, length):
    """Yield the removed spans and retained bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + length])
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    for data in encoded_texts:
        mask = bytearray(b"." * len(data))
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                mask[i : i + length] = b"x" * length
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(rb"\.+", mask)
        )
        yield [run.span() for run in re.finditer(b"x+", mask)], kept_bytes


def collect_results(df):
    return [
        (list(map(tuple, row.removed_spans)), row.kept_bytes) for row in collected(df)
    ]


@settings(deadline=None)
@given(st.text("ab", max_size=60), st.integers(1, 20))
def test_refinement_finds_suffixes_with_common_prefix(text, depth):
    counts = Counter(text[i : i + depth] for i in range(len(text) - depth + 1))
    suffix_lengths = np.arange(len(text), 0, -1)
    actual = find_shared_suffixes(
        np.frombuffer(text.encode(), np.uint8),
        0 * suffix_lengths,
        suffix_lengths,
        depth,
    )
    assert sorted(actual) == [
        i for i in range(len(text)) if counts[text[i : i + depth]] > 1
    ]


@pytest.mark.parametrize("length, max_bucket", [(400, 1024), (400, 2), (11, 3)])
def test_shared_substring_removal_matches_reference(spark, length, max_bucket):
    rng = random.Random(length)
    passage = generate_text(0, 200).replace("a", "ä")
    texts = [
        generate_text(seed, rng.randrange(60))
        + passage[rng.randrange(300) :][: rng.randrange(380, 900)]
        + generate_text(-seed - 1000, rng.randrange(3))
        for seed in range(1, 40)
    ]
    at_threshold = generate_text(50, 90)[:400]
    below_threshold = generate_text(51, 90)[:399]
    split_text = generate_text(52, 120)[:600]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
    ]
    texts += [
        split_text,
        split_text[:300],
        split_text[300:],
        "z" * 400,
        "y" * 401,
        generate_text(53, 70) * 2,
    ]
    texts += EDGE_CASE_TEXTS
    deduped_df = remove_duplicate_substrings(
        documents(spark, texts), length, max_bucket
    )
    assert collect_results(deduped_df) == list(reference_suffix_dedup(texts, length))


@pytest.mark.parametrize("max_bucket", [1024, 5])
def test_hash_collisions_do_not_affect_results(spark, monkeypatch, max_bucket):
    monkeypatch.setattr(suffix_buckets, "xxh3_64_intdigest", lambda data: data[0] % 2)
    passage = generate_text(0, 150)
    texts = [
        generate_text(seed, 100) + passage[: 390 + 7 * seed] for seed in range(1, 20)
    ]
    texts += [texts[0], generate_text(50, 300), *EDGE_CASE_TEXTS]
    deduped_df = remove_duplicate_substrings(
        documents(spark, texts), max_bucket=max_bucket
    )
    assert collect_results(deduped_df) == list(reference_suffix_dedup(texts, 400))


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    long_text = generate_text(1, 60_000)
    duplicate_text = generate_text(2, 100)
    rows = [
        (None, long_text[261_900:262_700]),
        (1, long_text),
        (2, duplicate_text),
        (2, duplicate_text),
        (3, None),
    ]
    ids, texts = zip(*rows)
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, texts, ids))
    ).checkpoint()
    assert collect_results(deduped_df) == list(reference_suffix_dedup(texts, 400))
    shortened = long_text[:261_900] + long_text[262_700:]
    assert [row.text for row in collected(deduped_df)] == ["", shortened, "", "", None]


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_job_reports_sha256_of_retained_bytes(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = collected(read_table(spark, data_dir, "documents"))
    expected = [
        (doc.doc_id, size := len(doc.text.encode()), size - len(kept_bytes), len(spans))
        + (hashlib.sha256(kept_bytes).hexdigest(),)
        for doc, (spans, kept_bytes) in zip(
            docs, reference_suffix_dedup([doc.text for doc in docs], 400)
        )
    ]
    assert [
        row[:5] for row in collected(queries.repeated_strings(spark, data_dir))
    ] == expected
