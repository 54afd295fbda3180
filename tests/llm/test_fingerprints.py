"""Test that MinHash fingerprints estimate the Jaccard similarity of shingle sets."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from faultcast.llm.fingerprints import MinHash, fingerprint_to_hex, with_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collected,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import split_words
from tests.support import frame


def estimate_similarities(spark, minhash, n_shared, n_unique):
    def make_text(pair_id, side):
        shared = [f"s{pair_id}x{i}" for i in range(n_shared)]
        return " ".join(shared + [f"{side}{pair_id}x{i}" for i in range(n_unique)])

    pairs = frame(
        spark,
        [(make_text(i, "a"), make_text(i, "b")) for i in range(200)],
        "a string, b string",
    )
    fingerprints = pairs.select(
        *[minhash.fingerprint(F.col(side)).alias(side) for side in "ab"]
    )
    return np.array(
        fingerprints.select(minhash.likeness(F.col("a"), F.col("b"))).collect()
    ).ravel()


def reference_hash(*parts):
    """Compute Spark's signed xxhash64 of byte strings or (integer, byte width) pairs."""
    state = 42
    for part in parts:
        data = (
            part
            if isinstance(part, bytes)
            else part[0].to_bytes(part[1], "little", signed=True)
        )
        state = xxh64_intdigest(data, state)
    return (state + 2**63) % 2**64 - 2**63


def reference_fingerprint(text, n_bins, n_bits):
    word_hashes = [
        (reference_hash(word.encode()), 8) for word in split_words((text or "").lower())
    ]
    shingles = [
        reference_hash(*word_hashes[i : i + 5])
        for i in range(max(len(word_hashes) - 4, 1))
    ]
    minima = {
        (value + 2**63) * n_bins >> 64: value
        for value in sorted(shingles, reverse=True)
    }
    bits = 0
    for bin_idx in range(n_bins):
        probes = [
            reference_hash((bin_idx, 4), (attempt, 4)) % n_bins for attempt in range(8)
        ]
        probes += sorted(
            minima,
            key=lambda other: reference_hash((bin_idx, 4), (other - n_bins // 2, 8)),
        )
        fill_value = next(minima[other] for other in probes if other in minima)
        bits |= (
            minima.get(bin_idx, reference_hash((bin_idx, 4), (fill_value, 8)))
            % 2**n_bits
            << bin_idx * n_bits
        )
    return list(np.frombuffer(bits.to_bytes(n_bins * n_bits // 8, "little"), "<i8"))


@pytest.mark.parametrize(("n_bins", "n_bits"), [(128, 8), (64, 1), (16, 16)])
def test_binning_densification_and_packing_match_reference(spark, n_bins, n_bits):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n_words, n_words) for n_words in (4, 5, 6, 12, 60, 2000)),
    ]
    rows = collected(
        with_fingerprints(documents(spark, texts), MinHash(n_bins, n_bits))
    )
    assert [row.fingerprint for row in rows] == [
        reference_fingerprint(t, n_bins, n_bits) for t in texts
    ]


@pytest.mark.parametrize("n_bits", [1, 4, 8])
@pytest.mark.parametrize("n_shared, n_own", [(2, 1), (30, 10), (400, 50)])
def test_estimates_are_unbiased_for_few_words_and_few_bits(
    spark, n_bits, n_shared, n_own
):
    estimates = estimate_similarities(
        spark, MinHash(n_bits=n_bits, n_words=1), n_shared, n_own
    )
    assert estimates.mean() == pytest.approx(
        n_shared / (n_shared + 2 * n_own), abs=0.02
    )
    assert estimates.std() < (0.1 if n_bits == 1 else 0.07)


def test_unrelated_texts_have_low_similarity(spark):
    estimates = estimate_similarities(spark, MinHash(), 0, 40)
    assert estimates.min() == 0 and estimates.max() < 0.05


def test_fingerprints_handle_edge_cases_and_ignore_case_and_whitespace(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "two\tWORDS"]
    docs = with_fingerprints(
        with_conflicting_columns(documents(spark, texts)).selectExpr(
            "*", "0 fingerprint"
        )
    )
    fingerprints = [
        row.hex
        for row in collected(
            docs.withColumn("hex", fingerprint_to_hex(docs.fingerprint))
        )
    ]
    assert {len(bytes.fromhex(hex_str)) for hex_str in fingerprints} == {128}
    assert [fingerprints.index(hex_str) for hex_str in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        4,
    ]


def test_plan_has_no_shuffle_or_python_udf(spark, capsys):
    with_fingerprints(spark.range(3).selectExpr("string(id) as text")).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_rejects_invalid_parameters():
    for kwargs in ({"n_bins": 100}, {"n_bits": 3}, {"n_bins": 4}):
        with pytest.raises(ValueError):
            MinHash(**kwargs)
