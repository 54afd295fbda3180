"""Exact deduplication by most-significant-digit (MSD) radix partitioning of the text bytes.

A *bucket* holds the texts that share their first ``offset`` bytes. It is split recursively on the
next bytes, the *digit*, until it holds a single text or its texts are exhausted, which proves them
equal without relying on a hash. Each digit is seven times as long as the prefix before it, so a
1 MB common prefix takes seven levels.

Skewed buckets, which are too large for one task, are split in Spark by shuffling only their digits
and counts. Every other bucket is shuffled once, to a task that continues the same partitioning
locally. Duplicates of a very frequent text are therefore counted map-side and never collected in
a single task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.llm.columns import nest_row, unnest_row
from faultcast.llm.groups import with_group_facts
from faultcast.operators.blocks import extend_schema
from faultcast.operators.joins import Lookup
from faultcast.runtime import materialize

_INITIAL_DIGIT_WIDTH = 16
_WIDTH_GROWTH_FACTOR = 7
_ROW_OVERHEAD_BYTES = 128
_BUCKET_KEY = ["digit", "parent", "offset"]
_RESULT_FIELDS = {"keep_id": pa.int64(), "group_size": pa.int64(), "kept": pa.bool_()}


def with_duplicate_groups(docs: DataFrame, bucket_bytes: int = 2**22) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` columns describing each row's duplicate group.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per group is
    ``kept``: the one with the largest ``doc_id``, with nulls ordered first. Rows tied on ``doc_id``
    all count toward the group size, and a hash of their other columns breaks the tie.
    ``bucket_bytes`` limits the size of a bucket processed by one task and does not affect the result.
    """
    non_text_json = F.to_json(F.col("row").withField("text", F.lit("")))
    rows = nest_row(docs, id=F.col("doc_id").cast("long"), parent=F.lit(0).cast("long"))
    rows = rows.withColumn("variant", F.xxhash64(non_text_json))
    unskewed_dfs, resolved_dfs, offset = [], [], 0
    while True:
        rows = rows.withColumn("offset", F.lit(offset)).withColumn(
            "digit", _radix_digit()
        )
        skewed = _find_skewed_buckets(rows, bucket_bytes)
        unskewed_dfs.append(rows if skewed.is_empty else skewed.join(rows, "left_anti"))
        if skewed.facts["n_ended"]:
            resolved_dfs.append(_mark_one_kept(skewed.join(rows).where("has_ended")))
        if not skewed.facts["n_open"]:
            break
        rows = skewed.join(rows).where("not has_ended")
        rows = rows.selectExpr("row", "id", "bucket as parent", "variant")
        # Later levels read only these rows. Broadcast joins are cheap to recompute; shuffles are not.
        rows = rows if offset and skewed.is_small else materialize(rows)
        offset += _digit_width(offset)
    unskewed_results = _dedup_within_partitions(
        reduce(DataFrame.unionByName, unskewed_dfs).drop("digit")
    )
    results = reduce(DataFrame.unionByName, resolved_dfs, unskewed_results)
    return unnest_row(results, **{name: F.col(name) for name in _RESULT_FIELDS})


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`with_duplicate_groups` keeps, with only the input columns."""
    rows = nest_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    rows = rows.withColumn("row", F.col("row").withField("text", F.lit("")))
    return unnest_row(with_duplicate_groups(rows).where("kept"), text=F.col("text"))


def group_equal_texts(
    texts: Sequence[bytes], indices: list[int], offset: int
) -> Iterator[list[int]]:
    """Group ``indices`` by identical text, given that their texts share the first ``offset`` bytes."""
    buckets = defaultdict(list)
    width = _digit_width(offset)
    for idx in indices:
        buckets[texts[idx][offset : offset + width]].append(idx)
    for digit, bucket in buckets.items():
        if len(bucket) == 1 or len(digit) < width:
            yield bucket
        else:
            yield from group_equal_texts(texts, bucket, offset + width)


def _digit_width(offset: int) -> int:
    return max(_INITIAL_DIGIT_WIDTH, _WIDTH_GROWTH_FACTOR * offset)


def _digit_width_column() -> Column:
    return F.expr(
        f"int(least(greatest({_INITIAL_DIGIT_WIDTH}, {_WIDTH_GROWTH_FACTOR}L * offset), {2**31 - 1}))"
    )


def _radix_digit() -> Column:
    text_bytes = F.coalesce("row.text", F.lit("")).cast("binary")
    return text_bytes.substr(F.col("offset") + 1, _digit_width_column())


def _find_skewed_buckets(rows: DataFrame, bucket_bytes: int) -> Lookup:
    """Return the buckets too large for one task, each with a unique id and an end-of-text flag."""
    bucket_stats = rows.groupBy(*_BUCKET_KEY).agg(
        F.count("*").alias("group_size"),
        F.max("id").alias("keep_id"),
        F.sum(F.zeroifnull(F.octet_length("row.text")) + _ROW_OVERHEAD_BYTES).alias(
            "n_bytes"
        ),
    )
    skewed = bucket_stats.where(
        f"group_size > 1 and n_bytes > {bucket_bytes}"
    ).withColumns(
        {
            "bucket": F.monotonically_increasing_id(),
            "has_ended": F.length("digit") < _digit_width_column(),
        }
    )
    has_ended = F.col("has_ended")
    return Lookup(
        skewed,
        _BUCKET_KEY,
        n_ended=F.count_if(has_ended),
        n_open=F.count_if(~has_ended),
    )


def _mark_one_kept(duplicates: DataFrame) -> DataFrame:
    """Mark one row per skewed group as kept, even if very many rows share its ``keep_id``."""
    has_keep_id = F.col("id").eqNullSafe(F.col("keep_id"))
    row_id = F.monotonically_increasing_id()
    candidates = materialize(
        duplicates.where(has_keep_id).drop("digit").withColumn("place", row_id)
    )
    tiebreaker = F.struct("variant", "place")
    with_best = with_group_facts(
        candidates, ["bucket"], "place", best=F.max(tiebreaker)
    )
    output_cols = ["row", "keep_id", "group_size"]
    dropped = duplicates.where(~has_keep_id).select(
        *output_cols, F.lit(False).alias("kept")
    )
    return dropped.union(with_best.select(*output_cols, tiebreaker == F.col("best")))


def _dedup_within_partitions(rows: DataFrame) -> DataFrame:
    partitioned = rows.repartition(_radix_digit(), "parent").withColumn(
        "digit", _radix_digit()
    )
    schema = extend_schema(
        rows.select("row"), "keep_id long, group_size long, kept boolean"
    )
    return partitioned.sortWithinPartitions(*_BUCKET_KEY).mapInArrow(
        _dedup_sorted_batches, schema
    )


def _dedup_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flag duplicates in sorted batches, buffering the last bucket as it may span the next batch."""
    buffered = []
    for batch in batches:
        rows = (
            pa.Table.from_batches([*buffered, batch]).combine_chunks().to_batches()[0]
        )
        *complete_buckets, last_bucket = _group_by_bucket(rows)
        buffered = [rows.slice(last_bucket[0])]
        yield _dedup_buckets(rows.slice(0, last_bucket[0]), complete_buckets)
    for rows in buffered:
        yield _dedup_buckets(rows, _group_by_bucket(rows))


def _group_by_bucket(rows: pa.RecordBatch) -> list[list[int]]:
    keys = list(zip(*(rows[name].to_pylist() for name in _BUCKET_KEY)))
    return [list(indices) for _, indices in groupby(range(len(keys)), keys.__getitem__)]


def _dedup_buckets(rows: pa.RecordBatch, buckets: list[list[int]]) -> pa.RecordBatch:
    field_names = [field.name.lower() for field in rows["row"].type]
    texts = (
        rows["row"]
        .field(field_names.index("text"))
        .cast(pa.binary())
        .fill_null(b"")
        .to_pylist()
    )
    ids, tiebreakers, offsets = (
        rows[name].to_pylist() for name in ("id", "variant", "offset")
    )
    results = [None] * rows.num_rows
    for indices in buckets:
        for group in group_equal_texts(texts, indices, offsets[indices[0]]):
            keep_idx = max(
                group,
                key=lambda idx: (ids[idx] is not None, ids[idx], tiebreakers[idx]),
            )
            for idx in group:
                results[idx] = (ids[keep_idx], len(group), idx == keep_idx)
    columns = pa.array(results, pa.struct(_RESULT_FIELDS)).flatten()
    return pa.record_batch([rows["row"], *columns], ["row", *_RESULT_FIELDS])
