"""Validate the raw file catalogue against the ingested lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.text import is_blank, trim_whitespace
from faultcast.schema import TARGET
from faultcast.sources.arff import ArffFiles


def validate_files(
    catalogue: DataFrame, arff_lines: DataFrame, csv_lines: DataFrame
) -> DataFrame:
    """Return a validation status for each catalogued file, without parsing its rows.

    ``status`` is the first match among ``missing_file``, ``no_attributes`` (ARFF), ``no_target``
    (CSV), ``no_rows`` and ``ok``. ``n_rows`` counts data lines, including malformed ones.
    """
    file_stats = _summarize_arff_files(arff_lines).unionByName(
        _summarize_csv_files(csv_lines)
    )
    status = F.coalesce(
        F.when(F.col("n_lines") == 0, "missing_file"),
        "header_problem",
        F.when(F.col("n_rows") == 0, "no_rows").otherwise("ok"),
    )
    return (
        catalogue.join(file_stats, ["file_id", "file_format"], "left")
        .fillna(0, ["n_lines", "n_rows"])
        .select("file_id", status.alias("status"), "n_lines", "n_rows")
    )


def _summarize_arff_files(lines: DataFrame) -> DataFrame:
    files = ArffFiles(lines)
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("n_lines"))
    row_counts = files.records().groupBy("file_id").agg(F.count("*").alias("n_rows"))
    joined = line_counts.join(row_counts, "file_id", "left").join(
        files.columns(), "file_id", "left"
    )
    return joined.select(
        "file_id",
        F.lit("arff").alias("file_format"),
        "n_lines",
        "n_rows",
        F.when(F.isnull("names"), "no_attributes").alias("header_problem"),
    )


def _summarize_csv_files(lines: DataFrame) -> DataFrame:
    non_blank_line_no = F.when(~is_blank(F.col("line_text")), F.col("line_no"))
    column_names = F.split(
        F.replace(F.min_by("line_text", non_blank_line_no), F.lit('"')), ","
    )
    has_target = F.exists(column_names, lambda name: trim_whitespace(name) == TARGET)
    return lines.groupBy("file_id").agg(
        F.lit("csv").alias("file_format"),
        F.count("*").alias("n_lines"),
        F.greatest(F.count(non_blank_line_no) - 1, F.lit(0)).alias("n_rows"),
        F.when(has_target, None).otherwise("no_target").alias("header_problem"),
    )
