"""Spark session setup, size limits, and reliable checkpoints that survive executor loss."""

from __future__ import annotations

import atexit
import gc
import json
import shutil
import tempfile
import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

BROADCAST_BYTES = "spark.faultcast.broadcastBytes"
TASK_ROWS = "spark.faultcast.taskRows"
BATCH_BYTES = "spark.faultcast.batchBytes"

_CLEAN_CHECKPOINTS_KEY = "spark.cleaner.referenceTracking.cleanCheckpoints"
_CONCURRENT_JOBS = 8
_UNKNOWN_SIZE = 2**63 - 1
_ROW_GROUP_BYTES = 32 * 2**20
_CHECKPOINT_SETUP_LOCK = threading.Lock()

# Throttle forced garbage collection with a minimum interval and a maximum fraction of wall time.
_GC_INTERVAL_SECONDS = 5
_GC_TIME_FRACTION = 0.04
_next_collection = time.monotonic() + _GC_INTERVAL_SECONDS


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``spark-submit`` sets the master, memory and checkpoint path."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("faultcast")
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table to broadcast instead of shuffle."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that a task holds in memory; larger groups are split."""
    return int(spark.conf.get(TASK_ROWS, str(2**17)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for an uncoalesced shuffle: as configured, at least 1 per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(configured, spark.sparkContext.defaultParallelism)


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the input bytes to process between commits, defaulting to 1 GiB per task."""
    return int(spark.conf.get(BATCH_BYTES, str(2**30 * get_shuffle_partitions(spark))))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder that
    is removed when Python exits.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None:
                if not sc.master.startswith("local"):
                    raise RuntimeError(
                        "Set spark.checkpoint.dir to a folder all executors share"
                    )
                checkpoint_dir = tempfile.mkdtemp(prefix="faultcast-")
                atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory and truncate its lineage.

    Spark removes the files once no plan references them, unless checkpoint cleanup is disabled.
    """
    spark = frame.sparkSession
    get_checkpoint_dir(spark)
    _release_unused_files(spark)
    checkpointed_df = frame.checkpoint()
    plan = checkpointed_df._jdf.queryExecution().analyzed()
    if spark.conf.get(_CLEAN_CHECKPOINTS_KEY, None) is None:
        # The setting cannot change after startup, so register this checkpoint for cleanup directly.
        cleaner = spark._jsc.sc().cleaner()
        if cleaner.isDefined():
            cleaner.get().registerRDDCheckpointDataForCleanup(
                plan.rdd(), plan.rdd().id()
            )
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop their
    # digit count would grow exponentially and stall the planner, so reset huge ones to "unknown".
    if plan.stats().sizeInBytes() > _UNKNOWN_SIZE:
        jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
            plan.rdd(), plan.schema(), False
        )
        return DataFrame(jdf_without_stats, spark)
    return checkpointed_df


def _release_unused_files(spark: SparkSession) -> None:
    """Force garbage collection so Spark cleans up unreferenced shuffle and checkpoint files.

    The ContextCleaner only finds them after a GC, which may otherwise not run for 30 minutes. A
    batched job would accumulate the files of every batch in the meantime.
    """
    global _next_collection
    if (start := time.monotonic()) < _next_collection:
        return
    _next_collection = start + _GC_INTERVAL_SECONDS
    gc.collect()
    spark._jvm.System.gc()
    backoff_seconds = (time.monotonic() - start) / _GC_TIME_FRACTION
    _next_collection = start + max(backoff_seconds, _GC_INTERVAL_SECONDS)


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute global aggregates in the same pass.

    The metrics are read from the executed plan. An ``Observation`` would wait for them on the
    listener bus, which may drop events, and would break serialization of some MLlib models in
    the session.
    """
    observed_df = frame.observe(
        "facts", *[column.alias(name) for name, column in aggregates.items()]
    )
    checkpointed_df = materialize(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("facts")
    return checkpointed_df, json.loads(metrics.json())


def repartition_if_small(frame: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a small input across all cores by ``key_cols``, before expensive per-row work.

    Its few row groups would otherwise leave most cores idle. Large inputs are returned unchanged.
    """
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    n_bytes = int(
        str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        frame.repartition(n_cores, *key_cols)
        if n_bytes < n_cores * _ROW_GROUP_BYTES
        else frame
    )


def in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def memoize(func: Callable[[], Any]) -> Callable[[], Any]:
    """Return a thread-safe wrapper that calls ``func`` on first use and caches the result."""
    lock, cached_func = threading.Lock(), cache(func)

    def wrapper() -> Any:
        with lock:
            return cached_func()

    return wrapper
