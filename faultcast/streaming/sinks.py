"""Streaming sinks with exactly-once writes across restarts.

Each job stores its offsets and state in ``checkpoint`` under its output directory. Without an
``interval``, it processes all available data and stops; with one, such as ``"1 minute"``, it keeps
running on a processing-time trigger.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faultcast.runtime import get_shuffle_partitions
from faultcast.schema import StreamingUnsupportedError
from faultcast.sources.keyed_table import KeyedTable
from faultcast.sources.storage import Folder

# State retains every key seen, so store it on disk. Explicit session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()
_BATCH_ID_COLUMN = "micro_batch"


def append_to(
    stream: DataFrame, output: Folder, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to the Parquet table ``rows``, whose commit log hides uncommitted files."""
    writer = stream.writeStream.format("parquet").option("path", (output / "rows").path)
    return _start_query(writer, output, interval)


def append_transformed(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: Folder,
    interval: str | None = None,
) -> StreamingQuery:
    """Append ``transform(stream)``, falling back to ``foreachBatch`` for batch-only transforms.

    The fallback commits each micro-batch separately under ``batches``. A restarted job uses the
    same sink as its first run.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = output / "batches" / f"{_BATCH_ID_COLUMN}={batch_id}"
        if batch_dir.is_finished():
            drain(batch_df)
        else:
            batch_dir.write(transform(batch_df))

    if not (output / "batches").exists():
        try:
            return append_to(transform(stream), output, interval)
        except StreamingUnsupportedError:
            if (output / "rows").exists():
                raise
    return for_each_batch(stream, "append", write_batch, output, interval)


def read_appended(output: Folder) -> DataFrame:
    """Read all rows written so far by :func:`append_to` or :func:`append_transformed`."""
    if (output / "batches").exists():
        return output.spark.read.parquet((output / "batches").path).drop(
            _BATCH_ID_COLUMN
        )
    return output.spark.read.parquet((output / "rows").path)


def upsert_into(
    stream: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, writing only the changed rows."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version():
            table.upsert(batch_df, batch_id)
        else:
            drain(batch_df)

    return for_each_batch(stream, "update", upsert_batch, table.folder, interval)


def for_each_batch(
    stream: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    output: Folder,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its batch ID to ``write_batch``, which must be idempotent."""
    return _start_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(write_batch),
        output,
        interval,
    )


def drain(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink, since state is only committed on evaluation."""
    batch_df.write.format("noop").mode("append").save()


def _start_query(
    writer: DataStreamWriter, output: Folder, interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = writer.option("checkpointLocation", (output / "checkpoint").path)
    with _use_state_store_defaults(output.spark):
        return writer.trigger(**trigger).start()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs; a query copies the session config on start."""
    defaults = _STATE_STORE_DEFAULTS | {
        "spark.sql.shuffle.partitions": get_shuffle_partitions(spark)
    }
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
