"""Validate, convert and load raw files, and upsert scans into the labelled table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.plans.conversion import convert_arff, converted_records
from faultcast.plans.loading import load_labelled, merge_scans
from faultcast.runtime import repartition_if_small
from faultcast.sources.arff import ArffFiles
from faultcast.sources.catalogue import validate_files
from faultcast.sources.csv_files import CsvFiles
from faultcast.sources.csv_table import export_csv
from faultcast.sources.storage import Folder
from faultcast.sources.tables import read_table

INITIAL_LOAD_CUTOFF = datetime(2025, 2, 15, tzinfo=UTC)


def source_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each catalogued file exists, declares its columns or target, and has rows."""
    table_names = ("source_files", "arff_lines", "csv_lines")
    return validate_files(*(read_table(spark, data_dir, name) for name in table_names))


def arff_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared columns of each ARFF file, treating the last one as the target."""
    return _read_arff_files(spark, data_dir).attributes()


def arff_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all ARFF files into one typed table of metrics and labels."""
    return _read_arff_files(spark, data_dir).scan()


def arff_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ARFF lines unusable for training to a quarantine table, with a rejection reason."""
    files = _read_arff_files(spark, data_dir)
    return (Folder.for_job(spark, output, files.lines) / "quarantine").table(
        files.rejected_lines
    )


def arff_dataset_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and statistics for each ARFF file's input columns, without converting it."""
    return _read_arff_files(spark, data_dir).column_profiles()


def arff_to_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert each ARFF file that has no CSV yet, then read back all converted records."""
    output_dir = Folder.for_job(spark, output)
    convert_arff(read_table(spark, data_dir, "arff_lines"), output_dir)
    return converted_records(output_dir)


def arff_incremental_conversion(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Convert ARFF files that landed before ``cutoff``, then run incrementally over all files.

    Return the report of the incremental run.
    """
    output_dir = Folder.for_job(spark, output)
    lines = read_table(spark, data_dir, "arff_lines")
    catalogue = read_table(spark, data_dir, "source_files").where(
        "file_format = 'arff'"
    )
    convert_arff(lines, output_dir, catalogue.where(F.col("landed_at") < cutoff))
    return convert_arff(lines, output_dir, catalogue)


def select_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and role (feature, target or dropped) of each CSV column."""
    return _read_csv_files(spark, data_dir).column_types()


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV files with the metric schema, setting unparseable values to null."""
    return _read_csv_files(spark, data_dir).scan()


def csv_load_labelled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each CSV file with its numeric columns as features, quarantining invalid input."""
    files = _read_csv_files(spark, data_dir)
    return load_labelled(files, Folder.for_job(spark, output, files.lines))


def csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export ``modules`` as CSV unless the export already exists, then read it back."""
    modules = read_table(spark, data_dir, "modules")
    return export_csv(
        repartition_if_small(modules, "module_id"),
        Folder.for_job(spark, output) / "modules",
    )


def merge_scans_into_modules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each module's latest labelled scan into a stored copy of ``modules``."""
    modules, scans = (
        read_table(spark, data_dir, name) for name in ("modules", "module_scans")
    )
    return merge_scans(modules, scans, Folder.for_job(spark, output))


def _read_arff_files(spark: SparkSession, data_dir: str) -> ArffFiles:
    return ArffFiles(read_table(spark, data_dir, "arff_lines"))


def _read_csv_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles(read_table(spark, data_dir, "csv_lines"))
