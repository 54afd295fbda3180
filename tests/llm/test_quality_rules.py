"""Test text counts against SQL, token fertility against the tokenizer, and quality thresholds."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from faultcast.llm import queries, queries_sql
from faultcast.llm.quality_rules import (
    MODEL_FILE,
    SCRIPT_BOUNDS,
    compute_language_bounds,
    with_text_metrics,
    with_quality_flags,
)
from faultcast.llm.word_cache import read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collected,
    documents,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_tables_equal, frame, run_duckdb_sql


def assert_counts_match_sql(spark, data_dir):
    expected = run_duckdb_sql(queries_sql.TEXT_COUNTS, data_dir)
    actual = queries.quality_verdicts(spark, data_dir).toArrow()
    assert_tables_equal(actual.select(range(expected.num_columns)), expected)
    return actual


def test_job_matches_sql_counts_and_keeps_high_quality_documents(spark, warehouse):
    results = assert_counts_match_sql(spark, warehouse).to_pandas().set_index("doc_id")
    labels = (
        run_duckdb_sql("SELECT * FROM labels", warehouse)
        .to_pandas()
        .set_index("doc_id")
    )
    pass_rates = (
        results[~results.base_failed]
        .join(labels, how="inner")
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.5
    assert not results.kept[results.base_failed].any()


def test_edge_case_counts_match_sql(spark, tmp_path):
    repetitive_texts = ["a b c d a b c\n#<>\n \n#<>\n \n#<>\r\n#<>", "x x x x"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        generate_text(1, 3000),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_counts_match_sql(spark, str(tmp_path))


def test_fertility_matches_per_word_tokenization(spark):
    tokenizer = SentencePieceProcessor(model_proto=read_vocabulary(MODEL_FILE))
    texts = [
        *EDGE_CASE_TEXTS,
        "привет мир, ok",
        "λόγος",
        "ሰላም",
        "文字 a",
        "7 + 7",
        "long " * 500_000,
    ]
    rows = collected(
        with_text_metrics(with_conflicting_columns(documents(spark, texts)))
    )
    for row, text in zip(rows, texts, strict=True):
        token_ids = [
            i
            for word_tokens in tokenizer.encode((text or " ").encode().split() or [b""])
            for i in word_tokens
        ]
        probabilities = [
            count / len(token_ids) for count in Counter(token_ids).values()
        ]
        assert row.n_tokens == len(token_ids)
        assert row.chars_per_token * len(token_ids) == pytest.approx(row.word_chars)
        assert row.fallback_share * len(token_ids) == pytest.approx(
            sum(map(tokenizer.is_byte, token_ids))
        )
        assert row.token_entropy == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )
    scripts = [row.script for row in rows[-6:]]
    assert scripts == ["Cyrillic", "Greek", "Other", "Han", "Other", "Latin"]


def test_each_rule_reports_expected_rejection_reason(spark):
    # Synthetic, deliberately corrupted texts.
    undecodable = " ".join(word + "" for word in generate_words(1, 200))
    digit_separated = " ".join("7".join(word) for word in generate_words(2, 200))
    pipe_separated = " | ".join(generate_words(3, 200))
    vocabulary = "ab ad am an as at be by do go the and".split()
    low_entropy = " ".join(random.Random(0).choices(vocabulary, k=200))
    texts = [
        undecodable,
        digit_separated,
        "too short",
        pipe_separated,
        pipe_separated,
        low_entropy,
    ]
    docs = documents(spark, texts + [generate_text(seed, 200) for seed in range(60)])
    docs = with_conflicting_columns(
        docs.withColumn("lang", F.when(docs.doc_id != 4, "en"))
    )
    metrics_df = with_text_metrics(docs).checkpoint()
    flagged_df = with_quality_flags(metrics_df, compute_language_bounds(metrics_df))
    reasons = [row.rejected_by for row in collected(flagged_df)]
    assert reasons[:4] == [
        "fallback_share",
        "chars_per_token",
        "base",
        "chars_per_token",
    ]
    assert (
        reasons[4] == "chars_per_token"
    ), "without a language, the script's fences apply"
    assert reasons[5:] == ["token_entropy"] + [None] * 60


def compute_thresholds(rows):
    """Compute thresholds from the quartiles of these rows alone, without blending in a prior."""
    chars, fallback, evenness = np.percentile(
        np.array([row[3:] for row in rows]), [25, 75], 0
    ).T
    lower_bounds = [
        q1 - max(1.5 * (q3 - q1), 0.08 * q1) for q1, q3 in (chars, evenness)
    ]
    return np.array(
        [lower_bounds[0], 2 * chars[1], 2 * fallback[1] + 0.08, lower_bounds[1]]
    )


def test_thresholds_blend_observed_and_prior_bounds_by_sample_size(spark):
    rng = random.Random(0)
    sizes = {
        ("a", "Latin"): 49,
        ("b", "Latin"): 50,
        ("c", "Latin"): 3,
        ("d", "Latin"): 1,
    }
    sizes |= {(None, "Latin"): 30, ("a", "Greek"): 5}
    gauss_params = [(3, 0.3), (0.05, 0.04), (0.8, 0.03)]
    rows = [
        (*group, False, *(round(abs(rng.gauss(*params)), 3) for params in gauss_params))
        for group, size in sizes.items()
        for _ in range(size)
    ]
    groups = [*sizes, ("new", "Latin"), ("a", "Han")]
    test_rows = [
        (
            *rng.choice(groups),
            False,
            rng.uniform(0, 8),
            rng.uniform(0, 0.5),
            rng.random(),
        )
        for _ in range(4000)
    ]

    def is_within_bounds(lang, script, _, chars, fallback, evenness):
        limits = np.array(SCRIPT_BOUNDS[script])
        script_rows = [row for row in rows if row[1] == script]
        for sample in filter(
            None, (script_rows, [row for row in script_rows if lang and row[0] == lang])
        ):
            limits += min(len(sample) / 50, 1) * (compute_thresholds(sample) - limits)
        return (
            limits[0] <= chars <= limits[1]
            and fallback <= limits[2]
            and evenness >= limits[3]
        )

    schema = """lang string, script string, base_failed boolean, chars_per_token double,
                 fallback_share double, evenness double"""
    bounds = compute_language_bounds(frame(spark, rows, schema))
    flagged_rows = with_quality_flags(frame(spark, test_rows, schema), bounds).collect()
    assert [row.kept for row in flagged_rows] == [
        is_within_bounds(*row[:6]) for row in flagged_rows
    ]
    assert len(flagged_rows) == 4000 and sum(row.kept for row in flagged_rows) > 100


def test_empty_input(spark):
    metrics_df = with_text_metrics(documents(spark, []))
    assert (
        with_quality_flags(metrics_df, compute_language_bounds(metrics_df)).collect()
        == []
    )
