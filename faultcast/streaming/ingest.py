"""Incrementally ingest CSV files into the labelled table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from faultcast.sources.csv_files import CsvFiles
from faultcast.sources.lines import stream_text, to_line_table
from faultcast.sources.storage import BatchDirectories, Folder
from faultcast.streaming.sinks import for_each_batch


def ingest_csv_folder(
    landing_dir: str, output: Folder, interval: str | None = None
) -> StreamingQuery:
    """Ingest raw ``*.csv`` files from a landing directory; files must be moved in atomically.

    Each micro-batch atomically commits three tables, readable with :func:`read_ingested`:
    ``labelled`` (accepted rows), ``quarantine`` (rejected lines with a reason) and ``files``
    (a per-file load report).
    """
    return _start_ingestion(
        stream_text(output.spark, landing_dir, "csv"), to_line_table, output, interval
    )


def ingest_csv_lines(
    lines: DataFrame, output: Folder, interval: str | None = None
) -> StreamingQuery:
    """Ingest a streaming line table, writing the same tables as :func:`ingest_csv_folder`.

    All lines of a file must arrive in the same micro-batch.
    """
    return _start_ingestion(lines, lambda batch_df: batch_df, output, interval)


def read_ingested(output: Folder, table_name: str) -> DataFrame:
    """Read all committed batches of the ``labelled``, ``quarantine`` or ``files`` table."""
    return BatchDirectories(output).read(table_name)


def _start_ingestion(
    stream: DataFrame,
    to_lines: Callable[[DataFrame], DataFrame],
    output: Folder,
    interval: str | None,
) -> StreamingQuery:
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = BatchDirectories(output)[batch_id]
        if batch_dir.is_finished():
            return
        files = CsvFiles(to_lines(batch_df), parse_once=True)
        with batch_dir.publishing() as staging_dir:
            staging_dir.write_tables(
                labelled=files.accepted(),
                quarantine=files.rejected_lines(),
                files=files.load_report(),
            )

    return for_each_batch(stream, "append", ingest_batch, output, interval)
