"""Profile the labelled table: schema, class balance, distributions, outliers and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultcast.operators.correlation import feature_correlations
from faultcast.operators.distribution import (
    box_statistics,
    describe,
    flag_outliers,
    outlier_ranking,
    sketched_outliers,
)
from faultcast.operators.labelled import unpivot_features
from faultcast.operators.profile import class_balance, column_profile, histograms
from faultcast.plans import codebases
from faultcast.plans.exploration import correlation_ranking, explore
from faultcast.queries.warehouse import read_labelled_modules
from faultcast.schema import METRICS
from faultcast.sources.storage import Folder
from faultcast.sources.tables import read_table


def eda_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all exploratory reports and return each metric's statistics and label correlation."""
    table = read_labelled_modules(spark, data_dir)
    return explore(table, Folder.for_job(spark, output, table.frame))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, role and missing-value count of each column in ``modules``."""
    return column_profile(read_labelled_modules(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of clean and defective modules, and the imbalance ratio."""
    return class_balance(read_labelled_modules(spark, data_dir))


def class_feature_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write labelled modules in long format, partitioned by feature and label to allow pruning."""
    table = read_labelled_modules(spark, data_dir)
    values_df = table.class_values("module_id").select(
        "module_id", "feature", "label", "value"
    )
    output_dir = Folder.for_job(spark, output, table.frame) / "values"
    return output_dir.table(lambda: values_df, partition_by=["feature", "label"])


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of each metric, separately for clean and defective modules."""
    return histograms(read_labelled_modules(spark, data_dir))


def iqr_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank metrics by outlier count across all modules, with exact quartiles and IQR fences."""
    ranking_df = outlier_ranking(
        describe(_read_metric_values(spark, data_dir)), len(METRICS)
    )
    iqr_cols = ["q1", "q3", "fence_lo", "fence_hi"]
    return ranking_df.select("feature", "rank", *iqr_cols, "n_outliers", "outlier_pct")


def iqr_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each module's metrics that fall below or above the IQR fences."""
    return flag_outliers(read_table(spark, data_dir, "modules"), METRICS, "module_id")


def zscore_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics, as z-scores, for the ten metrics with the most outliers."""
    return box_statistics(describe(_read_metric_values(spark, data_dir)))


def approx_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's approximate quartiles, their IQR fences and the exact outlier count."""
    return sketched_outliers(read_table(spark, data_dir, "modules"), METRICS)


def point_biserial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank metrics by their correlation with the label, using a single table scan."""
    return correlation_ranking(read_labelled_modules(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between metrics to help identify redundant features."""
    return feature_correlations(read_table(spark, data_dir, "modules"), METRICS)


def codebase_feature_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and outlier counts per codebase and metric."""
    return codebases.feature_profiles(read_labelled_modules(spark, data_dir))


def codebase_top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 metrics most strongly correlated with the label in each codebase."""
    return codebases.top_correlations(read_labelled_modules(spark, data_dir))


def _read_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_features(read_table(spark, data_dir, "modules"), METRICS)
