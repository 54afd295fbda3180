"""Read raw text files into a line table: ``file_id, line_no, line_text``.

The ARFF and CSV readers operate on this table, so one job can process any number of files with
different headers, and a large file is still split across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultcast.functions.text import to_decimal
from faultcast.operators.joins import Lookup
from faultcast.runtime import get_batch_bytes, materialize
from faultcast.sources.storage import Folder
from faultcast.sources.tables import require_input


def list_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Return a catalogue of the file at ``path``, or of the ``*.<file_format>`` files under it."""
    reader = spark.read.format("binaryFile").options(
        **_get_reader_options(spark, path, file_format)
    )
    return with_file_metadata(reader.load(path)).select(
        "file_id",
        F.col("path").alias("file_name"),
        F.lit(file_format).alias("file_format"),
        F.col("modificationTime").alias("landed_at"),
    )


def read_lines(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read the files at ``path`` into a line table, raising an error if there are no lines."""
    text = spark.read.options(**_get_reader_options(spark, path, file_format)).text(
        path
    )
    if text.isEmpty():
        raise FileNotFoundError(
            f"No .{file_format} file with any content found at {path}"
        )
    return to_line_table(with_file_metadata(text))


def stream_text(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Stream text files as they arrive; pass each micro-batch to :func:`to_line_table`."""
    reader = spark.readStream.options(**_get_reader_options(spark, path, file_format))
    return with_file_metadata(
        reader.option("maxBytesPerTrigger", get_batch_bytes(spark)).text(path)
    )


def to_line_table(text: DataFrame) -> DataFrame:
    """Convert a text DataFrame returned by :func:`with_file_metadata` into a line table."""
    return with_line_no(text).select(
        "file_id", "line_no", F.col("value").alias("line_text")
    )


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add ``file_id`` (a hash of the path) and ``split_start`` (the input split's byte offset)."""
    return df.select(
        "*",
        F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 1).alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def with_line_no(df: DataFrame) -> DataFrame:
    """Add 1-based line numbers within each file, shuffling only one count per input split."""
    split_keys = ["file_id", "split_start"]
    rows = materialize(df.withColumn("line_no", F.monotonically_increasing_id()))
    splits = rows.groupBy(*split_keys).agg(
        F.max("line_no").alias("last"), F.count("*").alias("n_rows")
    )
    running_count = F.sum("n_rows").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets = Lookup(
        splits.select(*split_keys, (running_count - F.col("last")).alias("_shift")),
        split_keys,
    )
    numbered = offsets.join(rows).withColumn(
        "line_no", F.col("line_no") + F.col("_shift")
    )
    return numbered.drop("split_start", "_shift")


def get_metric_indices(column_names: Column, metrics: Sequence[str]) -> Column:
    """Return the index of each metric's first occurrence in a file header, or -1 if absent."""
    metric_names = F.lit(list(metrics))
    return F.transform(
        metric_names,
        lambda metric: (F.array_position(column_names, metric) - 1).cast("int"),
    )


def parse_metric_columns(
    records: DataFrame, metrics: Sequence[str], target: Column | str
) -> DataFrame:
    """Parse ``fields`` into one double column per metric, using the indices in ``slots``."""
    # Use a single transform: one expression per metric generates a method too large for the JIT.
    values = F.transform(
        "slots", lambda field_index: to_decimal(F.get("fields", field_index))
    )
    columns = [
        F.col("values")[index].alias(metric) for index, metric in enumerate(metrics)
    ]
    return records.withColumn("values", values).select(
        "file_id", "line_no", *columns, target
    )


def field_count_error() -> Column:
    """Return an error code if ``fields`` and the header ``names`` differ in length, else null."""
    size_diff = F.array_size("fields") - F.array_size("names")
    return F.when(size_diff < 0, "too_few_fields").when(
        size_diff > 0, "too_many_fields"
    )


def _get_reader_options(
    spark: SparkSession, path: str, file_format: str
) -> dict[str, str]:
    is_file = Folder(spark, require_input(spark, path)).is_file()
    glob_pattern = "*" if is_file else f"*.{file_format}{{,.gz,.bz2}}"
    return {
        "pathGlobFilter": glob_pattern,
        "recursiveFileLookup": "true",
        "lineSep": "\n",
    }
