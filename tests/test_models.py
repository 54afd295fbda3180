"""Test naive Bayes and logistic regression against reference formulas, and model persistence."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import classification

from faultcast.models.logistic import LogisticRegression
from faultcast.models.mllib import MllibLearner
from faultcast.models.naive_bayes import NaiveBayes
from faultcast.models.predictor import Predictor
from faultcast.operators.labelled import LabelledTable
from faultcast.operators.training_sets import TrainingSets
from faultcast.plans.holdout import default_learners
from faultcast.runtime import BROADCAST_BYTES, TASK_ROWS
from faultcast.schema import METRICS, DataError
from tests.support import (
    collect_column,
    examples,
    frame,
    impute_and_scale,
    settings,
    collect_sorted_tuples,
)


def generate_collinear_data(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    values = impute_and_scale(
        rng.lognormal(0, 1.5, (n_rows, 1)) * rng.lognormal(0, 0.2, (n_rows, 4))
    )
    return values, rng.logistic(size=n_rows) < 3 * values[:, 0] - values[:, 1] - 1.5


def judged(pdf):
    labelled_pdf = pdf.dropna(subset="defects")
    return labelled_pdf[list(METRICS)].to_numpy(float), labelled_pdf.defects.to_numpy(
        int
    )


def logistic_probability(values, weights, intercept):
    return np.exp(-np.logaddexp(0, -(values @ weights + intercept)))


def assert_is_optimum(values, labels, weights, intercept, objective):
    weights = np.asarray(weights)
    residuals = logistic_probability(values, weights, intercept) - labels
    assert np.abs([residuals.sum(), *(residuals @ values + weights)]).max() < 1e-6
    log_odds = values @ weights + intercept
    loss = np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
    assert objective == pytest.approx(loss + weights @ weights / 2, rel=1e-10)


def gaussian_posterior(train, labels, rows):
    log_joint = []
    for label in (0, 1):
        class_rows = train[labels == label]
        variance = class_rows.var(axis=0) + 1e-9 * train.var(axis=0).max()
        nll_terms = np.log(variance) + (rows - class_rows.mean(axis=0)) ** 2 / variance
        log_joint.append(np.log(len(class_rows)) - nll_terms.sum(axis=1) / 2)
    return np.exp(log_joint[1] - np.logaddexp(*log_joint))


@pytest.mark.parametrize("limits", [{}, {TASK_ROWS: 200, BROADCAST_BYTES: 0}])
def test_logistic_regression_converges_to_optimum_per_dataset(spark, limits):
    separable = np.array([[-1.0], [1.0]]), np.array([0, 1])
    imbalanced = generate_collinear_data(2000, 1)[0], np.arange(2000) < 2
    datasets = {
        None: generate_collinear_data(3000),
        1: separable,
        2: imbalanced,
        3: (np.ones((4, 2)), np.ones(4)),
    }
    dfs = [examples(spark, *data, fit_id) for fit_id, data in datasets.items()]
    with settings(spark, limits):
        model = LogisticRegression().fit(
            dfs[0].union(dfs[1]).union(dfs[2]).union(dfs[3])
        )
    fits = model.coefficients.collect()
    assert {fit.fit_id for fit in fits} == {None, 1, 2}
    for fit in fits:
        assert fit.converged and fit.iterations < 20
        assert_is_optimum(
            *datasets[fit.fit_id], fit.weights, fit.intercept, fit.objective
        )


@pytest.mark.parametrize(
    ("limits", "jobs_per_step"),
    [({}, 1), ({TASK_ROWS: 100}, 2), ({BROADCAST_BYTES: 2000}, 3)],
    ids=["few blocks", "a deeper reduction", "steps in tasks"],
)
def test_input_is_materialised_once_and_scanned_once_per_iteration(
    spark, tmp_path, limits, jobs_per_step
):
    data = generate_collinear_data(12_000)
    sc = spark.sparkContext
    n_rows_computed = sc.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_computed.add(batch.num_rows)
            yield batch

    def fit_and_count_jobs(max_iterations):
        sc.setJobGroup(job_group := f"{tmp_path}/{max_iterations}", "")
        (fit,) = (
            LogisticRegression(max_iterations=max_iterations)
            .fit(training_sets)
            .coefficients.collect()
        )
        return fit, len(sc.statusTracker().getJobIdsForGroup(job_group))

    df = examples(spark, *data)
    with settings(spark, limits):
        training_sets = TrainingSets.of(df.mapInArrow(count_rows, df.schema))
        (_, n_baseline_jobs), (fit, n_jobs) = fit_and_count_jobs(1), fit_and_count_jobs(
            1000
        )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert fit.converged and n_rows_computed.value == 12_000
    assert n_jobs - n_baseline_jobs == jobs_per_step * (fit.iterations - 1)
    assert_is_optimum(*data, fit.weights, fit.intercept, fit.objective)


def test_reports_non_convergence_at_max_iterations(spark, caplog):
    model = LogisticRegression(max_iterations=2).fit(
        examples(spark, *generate_collinear_data(100))
    )
    assert collect_sorted_tuples(model.coefficients, "iterations", "converged") == [
        (2, False)
    ]
    assert "before they converged" in caplog.text


@pytest.mark.parametrize("learner", [LogisticRegression(c=0.5), NaiveBayes()], ids=type)
def test_scores_match_mllib(spark, learner):
    df = examples(spark, *generate_collinear_data(300)).coalesce(1)
    if isinstance(learner, NaiveBayes):
        estimator = classification.NaiveBayes(modelType="gaussian")
    else:
        reg_param = 1 / (learner.c * 300)
        estimator = classification.LogisticRegression(
            regParam=reg_param, standardization=False
        )
    mllib_scores = collect_column(MllibLearner(estimator).fit(df).score(df), "score")
    assert collect_column(learner.fit(df).score(df), "score") == pytest.approx(
        mllib_scores, abs=1e-3
    )


@pytest.mark.parametrize("name", [*default_learners(), "mllib"])
def test_loaded_predictor_matches_original_on_edge_case_rows(spark, output, name):
    schema = "id long, x double, y double, void double, defects boolean"
    rows = [
        (n, n / 100, None if n % 7 == 0 else n % 3, None, n % 4 == 0) for n in range(40)
    ]
    table = LabelledTable.of(frame(spark, rows, schema), ids=["id"])
    learners = default_learners() | {
        "mllib": MllibLearner(classification.DecisionTreeClassifier())
    }
    predictor = Predictor.fit(table, learners[name])
    predictor.save(output)

    edge_case_rows = [
        (1, 1e140, -1e140),
        (2, None, np.nan),
        (3, -np.inf, 0.5),
        (4, 0.1, 1),
        (5, 0.1, 1),
    ]
    unseen_df = frame(spark, [(*row, 3.0, None) for row in edge_case_rows], schema)
    scores = collect_column(
        Predictor.load(output).score(unseen_df, "id"), "score", "id"
    )
    assert list(scores) == list(
        collect_column(predictor.score(unseen_df, "id"), "score", "id")
    )
    assert (
        len(scores) == 5
        and ((0 <= scores) & (scores <= 1)).all()
        and scores[3] == scores[4]
    )


def test_single_class_data_fits_naive_bayes_but_cannot_be_classified(spark):
    rows = [(1, 1, True), (2, 2, True), (3, 3, None)]
    table = LabelledTable.of(
        frame(spark, rows, "id int, x int, defects boolean"), ids=["id"]
    )
    with pytest.raises(DataError, match="both classes"):
        Predictor.fit(table, LogisticRegression())
    predictor = Predictor.fit(table, NaiveBayes())
    assert collect_sorted_tuples(
        predictor.model.parameters(), "label", "prior", "variance"
    ) == [(1, 1, 1 + 1e-9)]
    with pytest.raises(DataError, match="both classes"):
        predictor.score(table.frame, "id")


@pytest.mark.parametrize("learner", [LogisticRegression(c=100), NaiveBayes()], ids=type)
def test_scores_are_valid_probabilities_on_overflow(spark, learner):
    model = learner.fit(examples(spark, *generate_collinear_data(100)))
    signs = np.array(np.meshgrid(*[[-1, 1]] * 4)).reshape(4, -1).T
    scores = collect_column(
        model.score(examples(spark, 1.7e308 * signs, np.zeros(16))), "score"
    )
    assert set(scores) <= {0.0, 1.0}


def test_naive_bayes_handles_hundreds_of_features(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(60, 200))
    labels = np.arange(60) % 2
    wide_pdf = pd.DataFrame(values).add_prefix("x").assign(id=range(60), defects=labels)
    table = LabelledTable.of(spark.createDataFrame(wide_pdf).coalesce(1), ids=["id"])
    scores = collect_column(
        Predictor.fit(table, NaiveBayes()).score(table.frame, "id"), "score", "id"
    )
    assert np.allclose(
        scores,
        gaussian_posterior(impute_and_scale(values), labels, impute_and_scale(values)),
    )
