"""Per-class summary statistics for each feature, and results derived from them without a rescan.

A *moments* table has one row per ``fit_id``, feature ``position`` and ``label``. It holds the
class's ``n_rows`` and, over its non-missing values, ``n_values``, ``total``, ``mean``, ``squares``
(the sum of squared deviations), ``min`` and ``max``. These are sufficient statistics for
imputation, scaling, naive Bayes and label correlations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.numbers import finite


def class_moments(examples: DataFrame) -> DataFrame:
    """Compute the moments of a batch or streaming DataFrame of examples."""
    exploded_df = examples.select(
        "fit_id", "label", F.posexplode("features").alias("position", "value")
    )
    cleaned_df = exploded_df.withColumn("value", finite(F.col("value")))
    return cleaned_df.groupBy("fit_id", "position", "label").agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_values"),
        F.sum("value").alias("total"),
        F.expr("try_divide(sum(value), count(value)) as mean"),
        F.expr("coalesce(var_pop(value) * count(value), 0) as squares"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def standardise_moments(moments: DataFrame) -> DataFrame:
    """Derive the moments that the examples will have after imputation and scaling.

    Missing values are imputed with the mean over both classes, returned as ``fill``. ``scale`` is
    the population standard deviation after imputation, or 1 for a feature that ``is_constant``.
    Features whose values are all missing are dropped.
    """
    over_feature = "over (partition by fit_id, position)"
    centred_df = (
        moments.repartition("fit_id")
        .selectExpr(
            "*",
            f"min(min) {over_feature} = max(max) {over_feature} as is_constant",
            f"min(min) {over_feature} as least",
            f"try_divide(sum(total) {over_feature}, sum(n_values) {over_feature}) as pooled_mean",
        )
        .where("pooled_mean is not null")
        .selectExpr("*", "if(is_constant, least, pooled_mean) as fill")
        .selectExpr(
            "*",
            "if(is_constant or n_values = 0, 0, mean - fill) as shift",
            "if(is_constant, 0, squares) as within",
        )
    )
    variance = f"sum(within + n_values * shift * shift) {over_feature} / sum(n_rows) {over_feature}"
    scaled_df = centred_df.selectExpr(
        "*",
        f"coalesce(nullif(sqrt({variance}), 0), 1) as scale",
        f"sum(n_rows - n_values) {over_feature} as n_filled",
    )
    return scaled_df.selectExpr(
        "fit_id",
        "position",
        "label",
        "fill",
        "scale",
        "is_constant",
        "n_filled",
        "n_rows",
        "shift / scale * n_values / n_rows as mean",
        "(within + shift * shift * n_values * (1 - n_values / n_rows)) / scale / scale as squares",
    )


def leave_one_out_moments(moments: DataFrame) -> DataFrame:
    """For each ``fit_id``, compute the pooled moments of all other datasets.

    This lets every cross-validation fold be preprocessed and fitted from a single scan. The
    preceding and following datasets are summed separately, because subtracting a dataset from the
    grand total would leak its outliers into its own training statistics as rounding error. The
    window partitions hold one summary row per dataset, never the examples themselves.
    """
    class_window = Window.partitionBy("position", "label")
    windows = [
        class_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("fit_id"), F.desc("fit_id"))
    ]

    def sum_other_datasets(expression: str) -> Column:
        before, after = (
            F.zeroifnull(F.sum(F.expr(expression)).over(window)) for window in windows
        )
        return before + after

    # A dataset with no rows of a class still needs the other datasets' moments for that class.
    feature_keys = moments.select("fit_id", "position").distinct()
    padding_df = feature_keys.selectExpr("*", "explode(array(0, 1)) as label")
    padded_df = (
        moments.unionByName(padding_df, allowMissingColumns=True)
        .groupBy("fit_id", "position", "label")
        .agg(*[F.max(name).alias(name) for name in moments.columns[3:]])
        .withColumn("centre", F.percentile_approx("mean", 0.5).over(class_window))
    )
    pooled_df = padded_df.select(
        "fit_id",
        "position",
        "label",
        sum_other_datasets("n_rows").alias("n_rows"),
        sum_other_datasets("n_values").alias("n_values"),
        sum_other_datasets("total").alias("total"),
        sum_other_datasets("squares").alias("within"),
        sum_other_datasets("n_values * (mean - centre)").alias("shifts"),
        sum_other_datasets("n_values * (mean - centre) * (mean - centre)").alias(
            "between"
        ),
        F.least(*[F.min("min").over(window) for window in windows]).alias("min"),
        F.greatest(*[F.max("max").over(window) for window in windows]).alias("max"),
    )
    return pooled_df.where("n_rows > 0").selectExpr(
        "fit_id",
        "position",
        "label",
        "n_rows",
        "n_values",
        "total",
        "try_divide(total, n_values) as mean",
        "within + greatest(between - try_divide(shifts * shifts, n_values), 0) as squares",
        "min",
        "max",
    )
