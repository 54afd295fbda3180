"""Mean imputation and standard scaling, fitted on training rows only.

MLlib's ``StandardScaler`` divides by the sample standard deviation and, like its ``Imputer``, fits
one dataset per call. Here a single aggregation fits both steps for every ``fit_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.unrolled import unrolled_array
from faultcast.operators.joins import Lookup
from faultcast.operators.labelled import feature_name
from faultcast.operators.moments import class_moments, standardise_moments
from faultcast.schema import DataError


def scaled_sql(value: str, fill: str, scale: str) -> str:
    """Return SQL that imputes and scales a double."""
    return f"if(abs({value}) < double('inf'), ({value} - {fill}) / {scale}, 0D)"


_STEP_FIELD_TYPES = {"position": "int", "fill": "double", "scale": "double"}
_IMPUTE_TEMPLATE = (
    "if(abs(features[{position}]) < double('inf'), features[{position}], {fill})"
)
_SCALE_TEMPLATE = scaled_sql("features[{position}]", "{fill}", "{scale}")


class Preparation:
    """Fitted ``steps`` per dataset: the position, fill value and scale of each retained feature.

    Features with no training values are dropped, so transformed arrays can be shorter than the raw
    ones; :meth:`statistics` maps their indices back to feature names.
    """

    def __init__(self, table: DataFrame):
        self._lookup = Lookup(
            table,
            ["fit_id"],
            fewest_classes=F.min("n_classes"),
            width=F.max(F.size("steps")),
            only_steps=F.expr("if(count(*) = 1, first(steps), null)"),
        )

    @classmethod
    def fit(cls, examples: DataFrame) -> Preparation:
        """Fit imputation and scaling statistics for each dataset in the training ``examples``."""
        return cls.from_moments(class_moments(examples))

    @classmethod
    def from_moments(cls, moments: DataFrame) -> Preparation:
        """Derive the statistics from the moments of the raw training rows."""
        steps = (
            "sort_array(collect_set(struct(position, n_filled, fill, scale))) as steps"
        )
        n_classes = "size(collect_set(label)) as n_classes"
        return cls(
            standardise_moments(moments)
            .groupBy("fit_id")
            .agg(F.expr(steps), F.expr(n_classes))
        )

    def require_classes(self, n_classes: int = 2) -> None:
        """Raise ``DataError`` if nothing was fitted or a dataset has under ``n_classes`` classes."""
        if self._lookup.is_empty:
            raise DataError(
                "There are no labelled rows with feature values to train on"
            )
        if self._lookup.facts["fewest_classes"] < n_classes:
            raise DataError("Training needs rows of both classes")

    @property
    def table(self) -> DataFrame:
        """The fitted state, which is all that has to be saved."""
        return self._lookup.table

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute and scale the ``features`` column. Missing values become exactly 0."""
        return self._with(df, features=_SCALE_TEMPLATE)

    def imputed_and_scaled(self, df: DataFrame) -> DataFrame:
        """Add the ``imputed`` features in their original units, and the ``scaled`` features."""
        return self._with(df, imputed=_IMPUTE_TEMPLATE, scaled=_SCALE_TEMPLATE)

    def statistics(self, features: Sequence[str]) -> DataFrame:
        """Return each retained feature's name, statistics and transformed array index (``slot``)."""
        steps = self.table.select("fit_id", F.posexplode("steps").alias("slot", "step"))
        name = feature_name(features, "step.position")
        return steps.select(
            "fit_id", "slot", name, "step.n_filled", "step.fill", "step.scale"
        )

    def _with(self, df: DataFrame, **templates: str) -> DataFrame:
        # With a single dataset, inline its statistics as literals to avoid the join.
        if single_dataset_steps := self._lookup.facts["only_steps"]:
            steps = [_step_literals(step) for step in single_dataset_steps]
            return df.withColumns(
                {
                    name: _build_feature_array(templates[name], steps)
                    for name in templates
                }
            )
        steps = [
            _step_column_refs(slot) for slot in range(self._lookup.facts["width"] or 0)
        ]
        n_features = F.zeroifnull(F.array_size("steps"))
        columns = {
            name: F.slice(_build_feature_array(templates[name], steps), 1, n_features)
            for name in templates
        }
        return (
            self._lookup.join(df, "left")
            .withColumns(columns)
            .drop("steps", "n_classes")
        )


def _step_literals(step: dict[str, float]) -> dict[str, str]:
    return {
        name: f"{sql_type}('{step[name]}')"
        for name, sql_type in _STEP_FIELD_TYPES.items()
    }


def _step_column_refs(slot: int) -> dict[str, str]:
    return {name: f"get(steps, {slot}).{name}" for name in _STEP_FIELD_TYPES}


def _build_feature_array(template: str, steps: Sequence[dict[str, str]]) -> Column:
    return unrolled_array([template.format(**step) for step in steps])
