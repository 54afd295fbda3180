"""Compare seed-and-extend run detection with a brute-force search. All repeated text is synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultcast.llm import periodic_runs
from faultcast.llm.periodic_runs import RunFinder, with_collapsed_runs
from faultcast.llm.queries import loop_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collected,
    documents,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.llm.plain import reference_loop_stats, reference_periodic_runs


def found(sequence, finder=RunFinder()):
    return finder.runs(np.unique(sequence, return_inverse=True)[1])


def generate_nested_repeats(seed):
    """Generate nested repeats over three words, so the same seed n-grams recur within one period."""
    rng = random.Random(seed)
    sequence = rng.choices("abc", k=rng.randint(1, 4))
    while len(sequence) < 300:
        repeated = sequence * rng.randint(2, 4)
        sequence = repeated[: len(repeated) - rng.randint(0, 1)] + rng.choices(
            "abc", k=seed % 3
        )
    return sequence


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 12), st.integers(3, 4))
def test_short_runs_match_reference(sequence, min_length, min_repeats):
    expected = reference_periodic_runs(sequence, min_length, min_repeats)
    assert found(sequence, RunFinder(min_length, min_repeats)) == expected


@pytest.mark.parametrize("seed", range(30))
def test_nested_runs_match_reference(seed):
    assert found(generate_nested_repeats(seed)) == reference_periodic_runs(
        generate_nested_repeats(seed)
    )


def test_fibonacci_word_has_runs_at_every_scale():
    shorter, longer = "a", "ab"
    while len(longer) < 900:
        shorter, longer = longer, longer + shorter
    runs = found(list(longer))
    assert runs == reference_periodic_runs(longer)
    assert {run.period for run in runs} >= {8, 13, 21, 34, 55, 89, 144}


@pytest.mark.parametrize("period", [1, 7, 8, 9, 16, 17, 32, 33, 100])
def test_ignores_run_one_word_below_minimum_length(period):
    length = max(24, 3 * period)
    run_words = [i % period for i in range(length)]
    assert found([-1, *run_words, -2]) == [(1, length, period)]
    assert found([-1, *run_words[:-1], -2]) == []


def test_long_run_is_extended_only_once(monkeypatch):
    original_extended = periodic_runs._extended
    calls = []
    monkeypatch.setattr(
        periodic_runs,
        "_extended",
        lambda *args: calls.append(1) or original_extended(*args),
    )
    assert found(np.arange(200_000) % 3) == [(0, 200_000, 3)]
    assert len(calls) == 1


def test_collapsing_removes_only_repeated_words_and_preceding_whitespace(spark):
    texts = [
        " so\n\n" + "né \tno " * 13 + "\nend ",
        *EDGE_CASE_TEXTS[:-1],
        generate_text(1, 400_000),
    ]
    rows = collected(
        with_collapsed_runs(with_conflicting_columns(documents(spark, texts)))
    )
    assert [row.text for row in rows] == [" so\n\nné \tno \nend ", *texts[1:]]
    assert (rows[0].runs, rows[0].n_dropped) == ([(1, 26, 2)], 24)
    assert all((row.runs, row.n_dropped) == ([], 0) for row in rows[1:])


def test_loop_report_matches_reference(spark):
    tied_text = " ".join(["a"] * 24 + ["b", "c"] * 24 + ["d"] * 24)
    nested_texts = ["\n".join(generate_nested_repeats(seed)) for seed in range(8)]
    texts = [
        *EDGE_CASE_TEXTS,
        tied_text,
        tied_text,
        " ".join(generate_words(1, 20) * 4),
        *nested_texts,
    ]
    ids = [None, 1, 1, *range(3, len(texts))]
    report = loop_report(with_conflicting_columns(documents(spark, texts, ids))).drop(
        "n_dropped"
    )
    assert collected(report) == [
        (doc_id, *reference_loop_stats(text)) for doc_id, text in zip(ids, texts)
    ]


def test_empty_input(spark):
    assert loop_report(documents(spark, [])).collect() == []
