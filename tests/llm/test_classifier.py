"""Tests for the quality classifier: FTRL updates, held-out accuracy and edge cases."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from faultcast.functions.draws import random_int64
from faultcast.llm import queries
from faultcast.llm.classifier import Ftrl, HashedNgrams, QualityModel, train
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collected,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, pairwise_auc, run_duckdb_sql, collect_sorted_tuples

# Every third text is synthetic spam.
TEXTS = [
    generate_text(i, 60) if i % 3 else generate_text(i, 60).upper().replace(" ", "!! ")
    for i in range(90)
]
LABELS = [(i, int(i % 3 > 0)) for i in range(90)]
FTRL = Ftrl(HashedNgrams(n_slots=64), alpha=0.5, beta=1.0, l1=0.05, l2=0.1)


def make_labels_df(spark, rows):
    return frame(spark, rows, "doc_id long, quality int")


def test_features_are_l2_normalized_and_sensitive_to_word_order():
    row_indices, feature_indices, values = HashedNgrams().of(
        pa.array(["a b c", "", "c b a"])
    )
    assert np.bincount(row_indices, values**2) == pytest.approx([2, 1, 2])
    assert (
        len(
            set(feature_indices[row_indices == 0])
            ^ set(feature_indices[row_indices == 2])
        )
        == 4
    )


def plain_weight(z, n):
    denominator = (FTRL.beta + math.sqrt(n)) / FTRL.alpha + FTRL.l2
    return 0 if abs(z) <= FTRL.l1 else (math.copysign(FTRL.l1, z) - z) / denominator


def reference_ftrl_pass(state, doc_ids):
    """Apply the published FTRL-Proximal update, one example and one feature at a time."""
    z, n = map(list, state)
    for doc_id in doc_ids:
        x = dict(zip(*FTRL.features.of(pa.array([TEXTS[doc_id]]))[1:]))
        weights = {i: plain_weight(z[i], n[i]) for i in x}
        error = (
            1 / (1 + math.exp(-sum(weights[i] * x[i] for i in x))) - LABELS[doc_id][1]
        )
        for i in x:
            gradient = error * x[i]
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / FTRL.alpha
            z[i], n[i] = z[i] + gradient - sigma * weights[i], n[i] + gradient**2
    return z, n


def test_features_are_sqrt_frequencies_of_unigrams_bigrams_and_word_classes():
    words = "the cat saw the the Cat 42 saw the cat !".split()
    shapes = [
        re.sub("[a-z]", "a", re.sub("[0-9]", "0", word[0] + word[-1])) for word in words
    ]
    word_classes = zip(shapes, map(str.__eq__, words, ["", *words]))
    counts = Counter([*words, *zip(words, words[1:]), *word_classes])
    expected = [1, *(math.sqrt(count / counts.total()) for count in counts.values())]
    assert sorted(HashedNgrams().of(pa.array([" ".join(words)]))[2]) == pytest.approx(
        sorted(expected)
    )


@pytest.mark.parametrize("n_shards", [1, 4])
def test_training_matches_reference_ftrl_with_shard_averaging_per_epoch(
    spark, n_shards
):
    labels = make_labels_df(spark, LABELS)
    shuffled_ids = collect_sorted_tuples(
        labels.select(random_int64(42, "examples", "doc_id"), "doc_id")
    )
    shards = [
        [i for random_key, i in shuffled_ids if random_key % n_shards == shard]
        for shard in range(n_shards)
    ]
    state = np.zeros((2, 64))
    for _ in range(2):
        state = np.mean([reference_ftrl_pass(state, shard) for shard in shards], axis=0)
    model = train(
        documents(spark, TEXTS), labels, ftrl=FTRL, n_epochs=2, n_shards=n_shards
    )
    assert model.weights == pytest.approx(list(map(plain_weight, *state)), abs=1e-6)


def test_train_save_load_and_score_with_edge_case_rows(spark, output):
    texts = [*TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 400_000), TEXTS[1], TEXTS[0]]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[*range(len(texts) - 2), 1, None])
    )
    edge_case_labels = [
        (None, 1),
        (1, 1),
        (2, None),
        (4, 7),
        (10**6, 0),
        (90, 0),
        (91, 0),
    ]
    train(
        docs, make_labels_df(spark, LABELS[:60] + edge_case_labels), max_rows=50
    ).save(output)
    rows = collected(QualityModel.load(output).score(docs))
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows)
    assert [int(row.score > 0.5) for row in rows[62:92]] == [
        label for _, label in LABELS[60:]
    ]
    assert rows[0].score == rows[1].score and rows[2].score == rows[3].score


def test_model_is_independent_of_held_out_labels_and_partitioning(spark):
    flipped_labels = [
        (i, 1 - y if zlib.crc32(str(i).encode()) % 5 == 0 else y) for i, y in LABELS
    ]
    docs = documents(spark, TEXTS)
    baseline = queries.fit_quality_model(docs, make_labels_df(spark, LABELS))
    perturbed = queries.fit_quality_model(
        docs.repartition(5), make_labels_df(spark, flipped_labels)
    )
    assert baseline.weights.any() and np.array_equal(
        baseline.weights, perturbed.weights
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, ["some text", None])
    scored = train(docs, make_labels_df(spark, [])).score(docs)
    assert [row.score for row in scored.collect()] == [0.5, 0.5]


def test_quality_scores_are_accurate_on_held_out_documents(spark, warehouse):
    scores = queries.quality_scores(spark, warehouse).toArrow().to_pandas()
    held_out = scores[scores.held_out].merge(
        run_duckdb_sql("SELECT * FROM labels", warehouse).to_pandas()
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(i).encode()) % 5 == 0 for i in scores.doc_id
    ]
    assert (held_out.predicted == held_out.quality).mean() > 0.96
    assert pairwise_auc(held_out.quality, held_out.score) > 0.98


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert train(docs, make_labels_df(spark, LABELS)).score(docs).collect() == []
