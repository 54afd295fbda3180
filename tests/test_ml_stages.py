"""Test fitting, persistence and streaming inference for the ML pipeline stages."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, classification

from faultcast.ml.chain import score_with_pipeline, fit_pipeline, load_or_fit_pipeline
from faultcast.ml.classifiers import (
    ForestClassifier,
    NeighboursClassifier,
    NewtonClassifier,
    TreeClassifier,
)
from faultcast.ml.preparer import MetricPreparer
from faultcast.models.predictor import Predictor
from faultcast.models.trees.forest import RandomForest
from faultcast.models.trees.settings import ForestShape
from faultcast.operators.labelled import LabelledTable
from faultcast.schema import DataError
from faultcast.streaming.sinks import append_to, read_appended
from tests.support import collect_column, frame, impute_and_scale, collect_sorted_tuples

INPUT_SCHEMA = (
    "id long, `a.b` int, `v(g)` double, void double, same double, defects boolean"
)
TRAIN_ROWS = [
    (n, n % 7 or None, np.sin(n), None, 0.1, n % 7 + np.sin(3 * n) > 4)
    for n in range(120)
]
UNSEEN_ROWS = [
    (1, None, np.inf, 5.0, 0.1, None),
    (2, 6, np.nan, None, 3.1, True),
    (3, 1, 0, 1, None, None),
]


def make_labelled_table(spark, rows=TRAIN_ROWS):
    return LabelledTable.of(frame(spark, rows, INPUT_SCHEMA).coalesce(2), ids=["id"])


def test_preprocessing_is_fitted_on_training_rows_only(spark):
    unlabelled_row = (999, 10**9, -1e30, 7.0, 8.0, None)
    model = fit_pipeline(
        make_labelled_table(spark, [*TRAIN_ROWS, unlabelled_row]),
        classification.DecisionTreeClassifier(),
    )
    assert model.stages[0].getInputCols() == ["a.b", "v(g)", "same"]
    train, unseen = (
        np.array([row[1:5] for row in rows], float)
        for rows in (TRAIN_ROWS, UNSEEN_ROWS)
    )
    scored_df = score_with_pipeline(
        model, frame(spark, [*UNSEEN_ROWS, unlabelled_row], INPUT_SCHEMA), "id"
    ).where("id < 9")
    features = collect_column(scored_df, "features", "id")
    assert features == pytest.approx(
        impute_and_scale(train, np.where(np.isinf(unseen), np.nan, unseen))
    )
    assert list(features[0]) == [0, 0, 0]
    assert (
        collect_sorted_tuples(
            score_with_pipeline(
                model, frame(spark, UNSEEN_ROWS[:1], INPUT_SCHEMA), "id"
            )
        )
        == collect_sorted_tuples(scored_df)[:1]
    )


@pytest.mark.parametrize(
    "stage",
    [
        ForestClassifier(numTrees=6, maxDepth=3),
        TreeClassifier(minSplit=5),
        NewtonClassifier(c=0.5),
        NeighboursClassifier(k=3),
    ],
    ids=type,
)
def test_loaded_pipeline_scores_match_underlying_learner(spark, output, stage):
    table = make_labelled_table(spark)
    unseen_df = frame(spark, UNSEEN_ROWS, INPUT_SCHEMA)
    actual_df = score_with_pipeline(
        load_or_fit_pipeline(output, table, stage), unseen_df, "id"
    ).drop("features")
    expected_df = Predictor.fit(table, stage.learner()).score(unseen_df, "id")
    assert np.array(collect_sorted_tuples(actual_df)) == pytest.approx(
        np.array(collect_sorted_tuples(expected_df))
    )


@pytest.mark.parametrize("kind", ["forest", "boosted trees"])
def test_loaded_pipeline_streaming_scores_match_batch_scores(spark, output, kind):
    gbt = classification.GBTClassifier(maxIter=2, maxDepth=2, seed=1)
    stage = ForestClassifier(numTrees=5) if kind == "forest" else gbt
    table = make_labelled_table(spark)
    source_df = (output / "landed").write(table.frame)
    stream_reader = spark.readStream.schema(source_df.schema).option(
        "maxFilesPerTrigger", 1
    )
    loaded_model = load_or_fit_pipeline(output / "model", table, stage)
    scores_df = score_with_pipeline(
        loaded_model, stream_reader.parquet((output / "landed").path), "id"
    )
    append_to(scores_df, output / "scores").awaitTermination()
    expected = collect_sorted_tuples(
        score_with_pipeline(fit_pipeline(table, stage), source_df, "id")
    )
    assert collect_sorted_tuples(read_appended(output / "scores")) == expected and len(
        expected
    ) == len(TRAIN_ROWS)


def test_stages_persist_params_and_do_not_require_id_columns(spark, output):
    stages = [
        MetricPreparer(inputCols=["a.b"], outputCol="x"),
        ForestClassifier(
            numTrees=3, featuresCol="x", labelCol="defects", probabilityCol="p"
        ),
    ]
    Pipeline(stages=stages).save(output.path)
    pipeline = Pipeline.load(output.path)
    df = make_labelled_table(spark).frame.drop("id")
    forest = pipeline.getStages()[1]
    assert forest.copy({forest.maxDepth: 2}).learner() == RandomForest(
        ForestShape(3, 2)
    )
    scored_df = pipeline.fit(df).transform(df)
    assert scored_df.columns == [*df.columns, "x", "p", "prediction"]
    assert scored_df.where("prediction = double(defects)").count() > 100


def test_rejects_non_probabilistic_classifier_and_single_class_data(spark):
    with pytest.raises(TypeError, match="no probabilities"):
        fit_pipeline(make_labelled_table(spark), classification.LinearSVC())
    with pytest.raises(DataError, match="both classes"):
        fit_pipeline(make_labelled_table(spark, UNSEEN_ROWS), TreeClassifier())
