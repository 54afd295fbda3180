"""Test that concurrent fits share materialized rows and are throttled when storage is limited."""

import threading
import time
from functools import partial

from pyspark.ml.classification import LogisticRegression

from faultcast.models.trees import groves
from faultcast.models.trees.forest import RandomForest
from faultcast.models.trees.settings import ForestShape
from faultcast.operators.labelled import LabelledTable
from faultcast.operators.training_sets import TrainingSets
from faultcast.plans import grid_search
from faultcast.runtime import in_parallel, materialize
from tests.support import frame, collect_sorted_tuples


def make_small_table(spark):
    rows = [(n, n / 100, float(n % 7), n % 4 == 0) for n in range(60)]
    schema = "id long, x double, y double, defects boolean"
    return LabelledTable.of(frame(spark, rows, schema), ids=["id"])


def test_concurrent_forest_fits_shuffle_at_most_two_batches_at_once(spark, monkeypatch):
    training_data = TrainingSets.of(make_small_table(spark).examples())
    forest = RandomForest(ForestShape(3))
    map_groups = groves.map_groups
    tree_runs = groves.tree_runs
    active_threads = set()
    concurrency_counts = []
    barrier = threading.Barrier(3)

    def synchronized_tree_runs(*args):
        barrier.wait(300)
        return tree_runs(*args)

    def tracked_map_groups(*args):
        active_threads.add(threading.get_ident())
        time.sleep(3)
        concurrency_counts.append(len(active_threads))
        return map_groups(*args)

    def tracked_materialize(df):
        materialized_df = materialize(df)
        active_threads.discard(threading.get_ident())
        return materialized_df

    for name, wrapper in {
        "tree_runs": synchronized_tree_runs,
        "map_groups": tracked_map_groups,
        "materialize": tracked_materialize,
    }.items():
        monkeypatch.setattr(groves, name, wrapper)
    first_model, *other_models = in_parallel(
        spark, *[partial(forest.fit, training_data)] * 3
    )
    assert len(concurrency_counts) == 3 and max(concurrency_counts) <= 2
    assert all(
        collect_sorted_tuples(model.nodes())
        == collect_sorted_tuples(first_model.nodes())
        for model in other_models
    )


def test_grid_search_fits_sequentially_when_cache_budget_is_exceeded(
    spark, output, monkeypatch
):
    original_fit = LogisticRegression._fit
    active_threads = set()
    concurrency_counts = []

    def tracked_fit(classifier, df):
        active_threads.add(threading.get_ident())
        model = original_fit(classifier, df)
        concurrency_counts.append(len(active_threads))
        active_threads.discard(threading.get_ident())
        return model

    monkeypatch.setattr(LogisticRegression, "_fit", tracked_fit)
    monkeypatch.setattr(grid_search, "_CACHED_PER_CORE", 0, raising=False)
    classifier = LogisticRegression(maxIter=3)
    param_grid = [{classifier.regParam: penalty} for penalty in (0.1, 0.01)]
    search = grid_search.GridSearch(classifier, param_grid, n_folds=2)
    assert search.run(make_small_table(spark), output.path).candidates.count() == 2
    assert concurrency_counts == [1] * 5
