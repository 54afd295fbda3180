"""Mean imputation and standard scaling as one pipeline stage."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.numbers import double_array, quoted
from faultcast.functions.unrolled import unrolled_array
from faultcast.operators.preparation import Preparation, scaled_sql


class _PreparerParams(
    HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**params)


class MetricPreparer(_PreparerParams, Estimator):
    """Estimator that imputes and scales the numeric ``inputCols`` into the ``outputCol`` vector.

    Unlike a pipeline of MLlib's ``Imputer``, ``VectorAssembler`` and ``StandardScaler``, it fits in
    a single pass, treats infinities as missing, does not truncate the mean of an integer column,
    uses the population standard deviation, and drops an all-missing column instead of failing.
    """

    def _fit(self, dataset: DataFrame) -> MetricPreparerModel:
        input_columns = self.getInputCols()
        features_df = dataset.select(double_array(input_columns).alias("features"))
        # Spark would constant-fold a literal key and lose the partitioning of the statistics.
        zero = F.hash("features").bitwiseAND(0)
        preparation = Preparation.fit(
            features_df.withColumns({"fit_id": zero, "label": zero})
        )
        preparation.require_classes(1)
        steps = preparation.table.first().steps
        return MetricPreparerModel(
            inputCols=[input_columns[step.position] for step in steps],
            fills=[step.fill for step in steps],
            scales=[step.scale for step in steps],
            outputCol=self.getOutputCol(),
        )


class MetricPreparerModel(_PreparerParams, Model):
    """Preprocesses batch or streaming data in one projection. Missing values become exactly 0."""

    fills = Param(
        Params._dummy(), "fills", "each column's mean", TypeConverters.toListFloat
    )
    scales = Param(
        Params._dummy(), "scales", "each column's divisor", TypeConverters.toListFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        steps = zip(
            self.getInputCols(),
            *map(self.getOrDefault, ("fills", "scales")),
            strict=True,
        )
        scaled_exprs = [
            scaled_sql(
                f"double({quoted(name)})", f"double('{fill}')", f"double('{scale}')"
            )
            for name, fill, scale in steps
        ]
        return dataset.withColumn(
            self.getOutputCol(), array_to_vector(unrolled_array(scaled_exprs))
        )
