"""Readers for the warehouse tables that most jobs use as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultcast.operators.labelled import LabelledTable, to_examples
from faultcast.operators.scans import deduplicate_scans
from faultcast.schema import METRICS
from faultcast.sources.tables import read_table

MODULE_IDS = ("module_id", "codebase_id")


def read_labelled_modules(spark: SparkSession, data_dir: str) -> LabelledTable:
    """Read the ``modules`` table with its metrics as features."""
    return LabelledTable.of(read_table(spark, data_dir, "modules"), ids=MODULE_IDS)


def read_distinct_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read scan IDs and metrics from ``module_scans``, with duplicates removed."""
    return deduplicate_scans(
        read_table(spark, data_dir, "module_scans").select("scan_id", *METRICS)
    )


def read_scan_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated scans as unlabelled examples."""
    return to_examples(read_distinct_scans(spark, data_dir), "scan_id", METRICS)
