"""Read warehouse tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultcast.runtime import get_batch_bytes
from faultcast.sources.storage import Folder


def require_input(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"Input not found: {path}")
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table."""
    return spark.read.parquet(require_input(spark, f"{data_dir}/{name}.parquet"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, rate_limited: bool = True
) -> DataFrame:
    """Read a warehouse table as a stream of its existing and newly arriving files.

    If ``rate_limited`` is true, a backlog is processed in micro-batches of limited size.
    """
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if rate_limited:
        reader = reader.option("maxBytesPerTrigger", get_batch_bytes(spark))
    # The file source rejects a single-file path, but accepts a glob matching a file or directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
