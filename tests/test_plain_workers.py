"""Test that executors need only NumPy and PyArrow, without this package installed."""

from tests.plain_workers import run_with_plain_workers

ALL_CLASSIFIERS_SCRIPT = """
from faultcast.queries.experiments import baseline_comparison
from faultcast.queries.neighbours import knn_codebase_validation

assert baseline_comparison(spark, data_dir).count() == 5
assert knn_codebase_validation(spark, data_dir).count() == 40
"""


def test_every_classifier_trains_and_scores(data_root, tmp_path):
    run_with_plain_workers(ALL_CLASSIFIERS_SCRIPT, data_root / "sf0.001", tmp_path)
