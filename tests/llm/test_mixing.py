"""Compare source targets with iterative redistribution and check the invariants of pivotal rounding."""

import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from faultcast.llm import queries
from faultcast.llm.mixing import MixConfig, pivotal_rounding
from tests.llm.corpus import (
    collected,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_source_targets(sizes, weights, total_share=1.5, max_copies=2):
    capped = {}
    while True:
        budget = total_share * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_copies * sizes[s]
            for s in uncapped
            if shares[s] > max_copies * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_matches_targets(rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_source_targets(
        sizes, dict(zip(sorted_sources, cycle((5, 2, 1))))
    )
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )


def test_pivotal_rounding_preserves_expected_values_and_total():
    copies = np.array([0.1, 0.5, 1.7, 1.0, 0.9, 0.0])
    sizes = np.array([50, 7, 7, 3, 1, 0])
    rng = np.random.default_rng(0)
    outcomes = np.array([pivotal_rounding(copies, sizes, rng) for _ in range(4000)])
    assert outcomes @ sizes == pytest.approx(copies @ sizes)
    assert (outcomes != np.round(outcomes)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(copies, abs=0.025)


def test_multilevel_rounding_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    texts = ["w " * rng.randrange(40) for _ in range(500)] + [
        None,
        "w " * 20,
        "w " * 20,
        " ",
    ]
    sources = rng.choices(["hot", "hot", "Z", "é", "", "b", None], k=503) + ["wordless"]
    docs = documents(spark, texts, [*range(500), None, 1, 1, 2], sources)
    config = MixConfig((5, 2, 1), total_share=1.5, fan_in=6)
    rows = config.plan(docs).collect()
    assert len(rows) == len(texts)
    assert_matches_targets(rows)
    assert Counter(config.plan(docs.repartition(5)).collect()) == Counter(rows)


def test_named_weights_upsample_and_drop_whole_rows(spark):
    texts = ["a b", "a b", "c d", generate_text(1, 100_000), None]
    docs = documents(
        spark, texts, [1, 1, None, 3, 4], ["books", "books", None, "spam", "books"]
    )
    rows = collected(
        MixConfig({"books": 1, None: 1}, max_copies=3).apply(
            with_conflicting_columns(docs)
        )
    )
    assert [(row.doc_id, row.text) for row in rows] == [(None, "c d")] * 3 + [
        (1, "a b")
    ] * 6


def test_job_meets_source_targets(spark, warehouse):
    rows = queries.source_mix(spark, warehouse).collect()
    assert_matches_targets(rows)
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in rows)


def test_empty_input(spark):
    assert queries.TRAINING_MIX.plan(documents(spark, [])).collect() == []
