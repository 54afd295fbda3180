"""Combine preprocessing and a classifier into a single ``PipelineModel`` over raw metrics.

The classifier can be any estimator from MLlib or :mod:`faultcast.ml.classifiers` that outputs
probabilities and uses the default column names.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.numbers import quoted
from faultcast.functions.quality import prediction
from faultcast.ml.preparer import MetricPreparer
from faultcast.models.mllib import defect_probability, require_probabilities
from faultcast.operators.labelled import LabelledTable
from faultcast.schema import DataError
from faultcast.sources.storage import Folder


def fit_pipeline(table: LabelledTable, classifier: Estimator) -> PipelineModel:
    """Fit the preprocessing stage and the classifier on the table's labelled rows."""
    require_probabilities(classifier)
    row_id = F.col(quoted(table.ids[0])).alias("row_id")
    train_df = table.judged().select(row_id, table.label, *map(quoted, table.features))
    if train_df.select("label").distinct().count() < 2:
        raise DataError("Training needs rows of both classes")
    preparer = MetricPreparer(inputCols=list(table.features))
    return Pipeline(stages=[preparer, classifier]).fit(train_df)


def load_or_fit_pipeline(
    model_path: Folder, table: LabelledTable, classifier: Estimator
) -> PipelineModel:
    """Load the pipeline from ``model_path``, fitting and saving it first if no earlier run has."""
    if not model_path.is_finished():
        model = fit_pipeline(table, classifier)
        with model_path.publishing() as staging:
            model.save(staging.path)
    return PipelineModel.load(model_path.path)


def score_with_pipeline(
    model: PipelineModel, df: DataFrame, id_column: str, *passthrough_columns: str
) -> DataFrame:
    """Score a batch or streaming DataFrame.

    Returns the ID, ``passthrough_columns``, preprocessed ``features``, score and prediction.
    """
    transformed_df = model.transform(df.withColumn("row_id", F.col(quoted(id_column))))
    features = vector_to_array(F.col("features")).alias("features")
    scores_df = transformed_df.select(
        *map(quoted, (id_column, *passthrough_columns)), features, defect_probability()
    )
    return scores_df.select("*", prediction())
