"""Transformations for the scan feed. All support both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.dates import utc_day, utc_week
from faultcast.operators.labelled import unpivot_features
from faultcast.schema import METRICS, TARGET


def deduplicate_scans(scans: DataFrame) -> DataFrame:
    """Deduplicate scans by ``scan_id``, assuming rows with the same id are identical.

    No watermark is set on streams, because scans may arrive or be redelivered arbitrarily late.
    """
    return scans.dropDuplicates(["scan_id"])


def get_latest_scans(scans: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each module's latest scan by ``scanned_at``, breaking ties by highest ``scan_id``.

    Uses an aggregation so that modules with many scans are reduced before the shuffle. Additional
    ``aggregates`` are computed per module and appended as columns.
    """
    scan_struct = F.struct(*scans.drop("module_id").columns)
    latest = F.max_by(scan_struct, F.struct("scanned_at", "scan_id")).alias("latest")
    per_module = scans.groupBy("module_id").agg(latest, *aggregates)
    return per_module.select("module_id", "latest.*", *per_module.columns[2:])


def current_measurements(scans: DataFrame) -> DataFrame:
    """Return each module's latest scan, with its distinct scan count as ``n_scans``."""
    columns = ["module_id", "scan_id", "codebase_id", "scanned_at", *METRICS, TARGET]
    return get_latest_scans(
        deduplicate_scans(scans.select(*columns)), F.count("*").alias("n_scans")
    )


def daily_feature_profile(scans: DataFrame) -> DataFrame:
    """Compute non-null counts, null counts and summary statistics per UTC day and feature."""
    feature_values = unpivot_features(
        deduplicate_scans(scans), METRICS, utc_day("scanned_at").alias("scan_day")
    )
    return feature_values.groupBy("scan_day", "feature").agg(
        F.count("value").alias("n_values"),
        F.count_if(F.isnull("value")).alias("n_missing"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def weekly_class_balance(scans: DataFrame) -> DataFrame:
    """Compute class counts, percent defective and imbalance ratio per UTC week and codebase."""
    week_start = utc_week("scanned_at").alias("week_start")
    counts = (
        deduplicate_scans(scans.select("scan_id", week_start, "codebase_id", TARGET))
        .groupBy("week_start", "codebase_id")
        .agg(
            F.count_if(~F.col(TARGET)).alias("n_clean"),
            F.count_if(TARGET).alias("n_defective"),
            F.count_if(F.isnull(TARGET)).alias("n_unlabelled"),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(100 * n_defective, n_clean + n_defective) as pct_defective",
        "try_divide(n_clean, n_defective) as imbalance_ratio",
    )
