"""Conversion of a wide table into the two schemas that the other operators use.

*Examples* have the columns ``fit_id, row_id, label, features``. ``fit_id`` identifies the dataset
that a row belongs to, such as a fold, a code base or a raw file. Splitting, preprocessing,
rebalancing and all classifiers handle each ``fit_id`` independently, so thousands of models take as
many Spark jobs as one. ``row_id`` is unique within a dataset, and ``features`` is an array of
doubles. Before preprocessing it may contain missing values: nulls, NaN or infinities.

*Long format* has one row per input row and feature, with the columns ``feature`` and ``value``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from faultcast.functions.numbers import double_array, finite, quoted
from faultcast.functions.text import to_flag, trim_whitespace
from faultcast.runtime import materialize
from faultcast.schema import TARGET, DataError

ROW_ID = "_row_id"


@dataclass(frozen=True)
class LabelledTable:
    """A wide table with its target, id and feature columns. The first of ``ids`` is the row key."""

    frame: DataFrame
    target: str
    ids: Sequence[str]
    features: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, target: str = TARGET, ids: Sequence[str] = ()
    ) -> LabelledTable:
        """Build a table using every numeric column except the target and ``ids`` as a feature.

        The first id must be a unique integer. Without one, row ids are generated in read order, and
        random splits are then reproducible only if the input is partitioned the same way.
        """
        for role, name in [("Target", target), *(("Id", name) for name in ids)]:
            if name not in df.columns:
                raise DataError(f"{role} column '{name}' not found among {df.columns}")
        features = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, NumericType)
            and field.name not in (target, *ids)
        ]
        if not features:
            raise DataError("The table has no numeric columns to use as features")
        if not ids:
            df, ids = materialize(with_row_ids(df)), [ROW_ID]
        return cls(df, target, tuple(ids), tuple(features))

    @property
    def label(self) -> Column:
        """The target as 1 (true), 0 (false) or null (unlabelled). Any other value fails the job."""
        value = F.col(quoted(self.target))
        data_type = self.frame.schema[self.target].dataType
        if isinstance(data_type, BooleanType):
            return value.cast("int").alias("label")
        if isinstance(data_type, NumericType):
            value = finite(value)
            flag = F.when(value.isin(0, 1), value == 1)
        else:
            flag = to_flag(trim_whitespace(value.cast("string")))
        error_message = F.concat(
            F.lit(f"Target '{self.target}' is neither true nor false: "), value
        )
        validated = F.coalesce(
            flag, F.when(value.isNotNull(), F.raise_error(error_message))
        )
        return validated.cast("int").alias("label")

    def judged(self) -> DataFrame:
        """Return the rows that have a label."""
        return self.frame.where(self.label.isNotNull())

    def examples(self, by: str | None = None) -> DataFrame:
        """Return the labelled rows as examples: one dataset, or one per value of column ``by``."""
        return to_examples(self.judged(), self.ids[0], self.features, self.label, by=by)

    def class_values(self, *extra_cols: str) -> DataFrame:
        """Return the labelled rows' non-missing values in long format, with their ``label``."""
        long_df = unpivot_features(
            self.judged(), self.features, *extra_cols, self.label
        )
        return long_df.where("value is not null")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique surrogate key. The ids are stable only once the result is materialized."""
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def to_examples(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    *extra_cols: Column | str,
    by: str | None = None,
) -> DataFrame:
    """Convert a wide table to the examples schema, passing ``extra_cols`` through."""
    row_id = F.col(quoted(id_column)).cast("long")
    # Spark would constant-fold a literal 0 into every join on fit_id, causing a nested loop join.
    fit_id = row_id.bitwiseAND(0) if by is None else F.col(quoted(by)).cast("long")
    feature_array = double_array(features).alias("features")
    return df.select(
        fit_id.alias("fit_id"), row_id.alias("row_id"), *extra_cols, feature_array
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], *extra_cols: Column | str
) -> DataFrame:
    """Unpivot ``features`` to long format, keeping ``extra_cols``. Missing values become null."""
    exploded_df = df.select(
        *extra_cols, F.posexplode(double_array(features)).alias("position", "value")
    )
    columns = {"value": finite(F.col("value")), "feature": feature_name(features)}
    return exploded_df.withColumns(columns).drop("position")


def feature_name(features: Sequence[str], position: str = "position") -> Column:
    """Look up the name of the feature at a zero-based position."""
    return F.get(F.lit(list(features)), position).alias("feature")


def feature_table(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Return every ``position`` and ``feature``, so reports can include features without data."""
    positions = spark.range(len(features), numPartitions=1).selectExpr(
        "int(id) as position"
    )
    return positions.select("position", feature_name(features))


def class_counts(examples: DataFrame) -> DataFrame:
    """Return ``n_clean`` and ``n_defective`` for each dataset."""
    return examples.groupBy("fit_id").agg(
        F.expr("count_if(label = 0) as n_clean"),
        F.expr("count_if(label = 1) as n_defective"),
    )
