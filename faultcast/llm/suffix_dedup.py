"""Exact substring deduplication by suffix bucket refinement.

A full suffix array would be eight times the size of the corpus. It is enough to know which suffixes
share a bucket at the target depth, so only buckets with multiple entries are refined:

1. Bucket suffixes by a q-gram, about a hundred adjacent suffixes per row (see ``suffix_buckets``).
2. Drop singleton buckets and fetch the bytes of the remaining segments.
3. In buckets too large for a task, deduplicate identical rows and split the rest by longer q-grams.
4. Run bucket-pointer refinement on each bucket inside a task.

Hashes are only used to group candidate suffixes. Equality is decided by comparing bytes.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.columns import unnest_row
from faultcast.llm.groups import hash_partition_id, with_group_facts
from faultcast.llm.spans import find_spans, with_span_content, remove_spans
from faultcast.llm.suffix_buckets import SEGMENT_SCHEMA, ByteWindows
from faultcast.operators.blocks import map_groups
from faultcast.operators.joins import Lookup
from faultcast.runtime import materialize, materialize_with_metrics

_FAN_OUT = 8
_BYTES_PER_CALL = 2**19
_SEGMENT_COLUMNS = ["bucket", "doc", "start", "end", "lead", "content", "times"]


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 400, max_bucket: int = 1024
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``length``-byte substring that occurs repeatedly.

    All occurrences are removed, including the first, even if they overlap or are in the same
    document. Substrings never cross document boundaries and are matched against the original input.
    ``max_bucket`` limits the rows per bucket in a task and does not affect the result.

    Every row is returned, with ``removed_spans`` (merged, as byte offsets into the original text),
    ``n_removed`` and ``kept_bytes``. The new ``text`` has U+FFFD where a character was split; null
    text stays null. Rows with the same id and text count as duplicates like any others.
    """
    if length < 2 or max_bucket < 1:
        raise ValueError("length must be at least 2, and max_bucket at least 1")
    deduplicated = remove_spans(
        docs, _find_duplicate_spans(docs, ByteWindows(length), max_bucket)
    )
    return unnest_row(
        deduplicated,
        text=F.when(
            F.isnotnull("row.text"), F.make_valid_utf8(F.col("kept").cast("string"))
        ),
        removed_spans=F.col("removed"),
        n_removed=F.col("n_removed"),
        kept_bytes=F.col("kept"),
    )


def _find_duplicate_spans(
    docs: DataFrame, windows: ByteWindows, max_bucket: int
) -> DataFrame:
    segments = materialize(find_spans(docs, windows.segments, SEGMENT_SCHEMA))
    candidates = with_group_facts(
        segments, ["bucket"], "doc", "n > 1", n=F.sum("times")
    )
    # Rows with the same id and text produce identical segments, so fetch their content only once.
    grouped = candidates.repartition("doc").groupBy(*segments.drop("times").columns)
    fetched = with_span_content(grouped.agg(F.sum("times").alias("times")), docs)
    pending, metrics = materialize_with_metrics(
        fetched.select(*_SEGMENT_COLUMNS), n_bytes=F.sum(F.length("content"))
    )

    span_dfs, small_bucket_dfs = [], []
    for stride in (None, *_strides(windows.n_leads)):
        bucket_sizes = pending.groupBy("bucket").count()
        skewed_buckets = Lookup(
            bucket_sizes.where(F.col("count") > max_bucket).drop("count"), ["bucket"]
        )
        if skewed_buckets.is_empty:
            break
        small_bucket_dfs.append(skewed_buckets.join(pending, "left_anti"))
        skewed_segments = skewed_buckets.join(pending, "left_semi")
        if stride:
            skewed_segments = materialize(_split(skewed_segments, windows, stride))
        duplicate_spans, pending = _deduplicate_segments(skewed_segments)
        span_dfs.append(duplicate_spans)

    n_calls = 1 + (metrics["n_bytes"] or 0) // _BYTES_PER_CALL
    partitioned = reduce(DataFrame.unionByName, small_bucket_dfs, pending).withColumn(
        "call", hash_partition_id(n_calls, "bucket")
    )
    span_schema = pending.select("doc", "start", "end").schema.toNullable().toDDL()
    refined = map_groups(partitioned, ["call"], windows.repeated_spans, span_schema)
    return reduce(DataFrame.unionByName, span_dfs, refined.drop("call"))


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicated segments and the first occurrence of each distinct segment."""
    position = F.struct("doc", "start")
    aggregates = {"copies": F.sum("times"), "first": F.min(position)}
    counted = with_group_facts(
        segments, ["bucket", "lead", "content"], "doc", **aggregates
    )
    content_if_first = F.when(F.col("first") == position, F.col("content"))
    materialized = materialize(
        counted.withColumn("content", content_if_first).drop("first")
    )
    distinct_segments = materialized.where("content is not null").select(
        *_SEGMENT_COLUMNS
    )
    return (
        materialized.where("copies > 1").select("doc", "start", "end"),
        distinct_segments,
    )


def _split(segments: DataFrame, windows: ByteWindows, stride: int) -> DataFrame:
    """Split segments where their windows' anchor offsets cross a multiple of ``stride``.

    Windows in the same band of offsets overlap by far more than the anchor, and are rebucketed by
    a hash of that whole overlap. With a stride of 1, the overlap is the window itself.
    """
    last_lead = f"lead - (length(content) - {windows.length})"
    lowest_band = f"int(({last_lead}) div {stride} * {stride})"
    bands = segments.withColumn(
        "low", F.expr(f"explode(sequence({lowest_band}, lead, {stride}))")
    )
    high = F.least(F.col("low") + stride - 1, F.lit(windows.n_leads - 1))
    lead = F.col("lead")
    low = F.col("low")
    content = F.col("content")
    band_lead = F.least(lead, high)
    length = band_lead - F.greatest(F.expr(last_lead), low) + windows.length
    overlap = content.substr(lead - low + 1, windows.length - (high - low))
    start = F.col("start") + lead - band_lead
    return bands.select(
        F.xxhash64("bucket", "low", overlap).alias("bucket"),
        "doc",
        start.alias("start"),
        (start + length).alias("end"),
        band_lead.alias("lead"),
        content.substr(lead - band_lead + 1, length).alias("content"),
        F.lit(1).alias("times"),
    )


def _strides(n_leads: int) -> list[int]:
    return [
        _FAN_OUT**power
        for power in reversed(range(math.ceil(math.log(n_leads, _FAN_OUT))))
    ]
