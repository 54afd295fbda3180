"""Gaussian naive Bayes, fitted with a single aggregation and scored with a single projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.numbers import array_sum, flush_to_zero, sigmoid
from faultcast.functions.unrolled import clamped_feature_sql, unrolled_sum
from faultcast.operators.joins import Lookup
from faultcast.operators.moments import class_moments, standardise_moments
from faultcast.operators.preparation import Preparation
from faultcast.runtime import in_parallel

# Fraction of the largest feature variance that is added to every variance so that none is zero.
_VAR_SMOOTHING = 1e-9


@dataclass(frozen=True)
class NaiveBayes:
    """Uses class frequencies as priors and an independent Gaussian per class and feature."""

    def fit(self, examples: DataFrame) -> NaiveBayesModel:
        """Train on preprocessed examples."""
        return NaiveBayesModel.from_moments(class_moments(examples))


class NaiveBayesModel:
    """Holds each dataset's class counts and per-class feature means and variances."""

    def __init__(self, gaussians: DataFrame):
        self._lookup = Lookup(gaussians, ["fit_id"], width=F.max(F.size("gaussians")))

    @classmethod
    def from_moments(cls, moments: DataFrame) -> NaiveBayesModel:
        """Build the model from the moments of preprocessed examples."""

        def build_pivot_sql(label: int, expression: str, name: str) -> str:
            return f"max(if(label = {label}, {expression}, null)) as {name}_{label}"

        stat_exprs = {"n": "n_rows", "mean": "mean", "variance": "squares / n_rows"}
        pivot_exprs = [
            build_pivot_sql(label, stat_exprs[name], name)
            for label in (0, 1)
            for name in stat_exprs
        ]
        partitioned_df = moments.repartition("fit_id")
        feature_stats_df = partitioned_df.groupBy("fit_id", "position").agg(
            *map(F.expr, pivot_exprs)
        )
        overall_variance = """
            coalesce((n_0 * variance_0 + n_1 * variance_1) / (n_0 + n_1)
                     + n_0 / (n_0 + n_1) * n_1 / (n_0 + n_1) * pow(mean_0 - mean_1, 2),
                     variance_0, variance_1)
        """
        epsilon = F.expr(
            f"{_VAR_SMOOTHING} * max({overall_variance}) over (partition by fit_id)"
        )
        smoothed_df = feature_stats_df.withColumn("floor", epsilon).withColumns(
            {name: F.expr(f"{name} + floor") for name in ("variance_0", "variance_1")}
        )
        gaussian_struct = "struct(position, mean_0, variance_0, mean_1, variance_1)"
        models_df = smoothed_df.groupBy("fit_id").agg(
            F.expr("zeroifnull(max(n_0)) as n_clean"),
            F.expr("zeroifnull(max(n_1)) as n_defective"),
            F.expr(f"sort_array(collect_list({gaussian_struct})) as gaussians"),
        )
        log_std_ratios = "transform(gaussians, g -> zeroifnull(ln(g.variance_0) - ln(g.variance_1)) / 2)"
        bias = F.expr("ln(n_defective) - ln(n_clean)") + array_sum(
            F.expr(log_std_ratios)
        )
        return cls(models_df.withColumn("bias", bias))

    def score(self, df: DataFrame) -> DataFrame:
        """Score a batch or streaming DataFrame, dropping rows whose model saw only one class."""
        feature_indices = range(self._lookup.facts["width"] or 0)
        exponent_diff = unrolled_sum(
            [
                f"{_gaussian_exponent_sql(i, 0)} - {_gaussian_exponent_sql(i, 1)}"
                for i in feature_indices
            ]
        )
        posterior = sigmoid(F.col("bias") + exponent_diff)
        scored_df = (
            self._lookup.join(df)
            .where("bias is not null")
            .withColumn("score", posterior)
        )
        passthrough_columns = df.drop("features").columns
        return scored_df.select(
            *passthrough_columns, flush_to_zero(F.col("score")).alias("score")
        )

    def parameters(self) -> DataFrame:
        """Return count, prior, mean and variance per dataset, observed class and feature ``slot``."""
        exploded_df = self._lookup.table.select(
            "*", F.posexplode("gaussians").alias("slot", "g")
        )
        unpivot_expr = """
            stack(2, 0, n_clean, g.mean_0, g.variance_0, 1, n_defective, g.mean_1, g.variance_1)
            as (label, n_rows, mean, variance)
        """
        return (
            exploded_df.selectExpr(
                "fit_id", "slot", unpivot_expr, "n_clean + n_defective as n_train"
            )
            .where("n_rows > 0")
            .withColumn("prior", F.expr("n_rows / n_train"))
            .drop("n_train")
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the fitted state as named DataFrames."""
        return {"gaussians": self._lookup.table}


def fit_from_raw_moments(moments: DataFrame) -> tuple[Preparation, NaiveBayesModel]:
    """Fit preprocessing and the model in parallel from the materialized moments of raw examples."""
    preparation, model = in_parallel(
        moments.sparkSession,
        lambda: Preparation.from_moments(moments),
        lambda: NaiveBayesModel.from_moments(standardise_moments(moments)),
    )
    return preparation, model


def _gaussian_exponent_sql(feature_index: int, label: int) -> str:
    mean, variance = (
        f"get(gaussians, {feature_index}).{name}_{label}"
        for name in ("mean", "variance")
    )
    return f"try_divide(pow({clamped_feature_sql(feature_index)} - {mean}, 2), 2 * {variance})"
