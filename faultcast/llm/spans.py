"""Fetch and remove byte spans of texts, for operators that match on fingerprints first.

Spans reference their document by the join key ``doc``, a struct of its id and a hash of its text.
Rows with the same id and text are treated as duplicates of one document and get the same result,
while rows with a shared or null id are distinguished by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultcast.llm.arrays import lengths_to_run_ids
from faultcast.llm.columns import nest_row, let, text_bytes
from faultcast.operators.blocks import map_batches
from faultcast.operators.ordered import top_n_per_group

_MAX_BATCH_ROWS = 256


def document_key() -> Column:
    """Return the ``doc`` join key: a struct of the document id and text hash."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.hash("text").alias("variant")
    )


def find_spans(
    docs: DataFrame, find_fn: Callable[[bytes], Iterable[tuple[int, ...]]], schema: str
) -> DataFrame:
    """Apply ``find_fn`` to each text and return one row per result, keyed by ``doc``.

    Each result is a tuple of integers matching the DDL ``schema``.
    """
    texts = docs.select(document_key().alias("doc"), text_bytes().alias("data"))
    names = StructType.fromDDL(schema).names

    def find_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            doc_spans = [list(find_fn(data)) for data in batch["data"].to_pylist()]
            values = np.fromiter(
                chain.from_iterable(chain.from_iterable(doc_spans)), np.int64
            )
            doc_keys = batch["doc"].take(
                lengths_to_run_ids(np.array(list(map(len, doc_spans))))
            )
            yield pa.record_batch(
                [doc_keys, *values.reshape(-1, len(names)).T], ["doc", *names]
            )

    return map_batches(
        texts, find_in_batches, f"doc struct<id: long, variant: int>, {schema}"
    )


def packed(data: Column) -> Column:
    """Compress bytes with zstd before a shuffle; the shuffle codec leaves prose 50% larger."""

    @F.arrow_udf("binary")
    def compress_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for values in _split_batches(batches):
            yield pa.array(map(compress, values.to_pylist()), pa.binary())

    return compress_batches(data)


def unpack(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Decompress the output of :func:`packed` inside a task."""
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, values.to_pylist()), pa.binary()
    )


def with_span_content(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``content`` to each distinct span: ``length`` bytes of ``doc`` from offset ``start``."""

    def add_content(data: Column) -> Column:
        return F.transform(
            "spans",
            lambda s: s.withField("content", data.substr(s.start + 1, s.length)),
        )

    span = F.struct(*spans.drop("doc").columns)
    doc_spans = spans.groupBy("doc").agg(F.collect_set(span).alias("spans"))
    texts = docs.select(
        document_key().alias("doc"), packed(text_bytes()).alias("packed")
    )
    matched = top_n_per_group(
        texts.join(doc_spans.hint("merge"), "doc"), ["doc"], [F.size("spans")], 1
    )
    decompressed = matched.select(
        "doc", "spans", _unpack_column("packed").alias("data")
    )
    return decompressed.select("doc", F.inline(let(F.col("data"), add_content)))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the possibly overlapping byte spans ``[start, end)`` from their ``doc``.

    Returns each input row nested in a ``row`` struct, with non-null text set to the empty string,
    along with the merged ``removed`` spans, ``n_removed`` and the remaining bytes (``kept``).
    """
    # Pairing the sorted starts with the sorted ends covers the same bytes, without nested spans.
    bounds = [
        F.sort_array(F.col("spans")[name]).alias(name) for name in ("start", "end")
    ]
    doc_spans = spans.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    merged = let(F.arrays_zip("start", "end"), _merge_overlapping_spans)
    merged_spans = doc_spans.select("doc", *bounds).select(
        "doc", merged.alias("removed")
    )

    df = nest_row(docs, doc=document_key(), packed=packed(text_bytes()))
    df = df.withColumn(
        "row", F.col("row").withField("text", F.left("row.text", F.lit(0)))
    )
    df = df.join(merged_spans.hint("merge"), "doc", "left").withColumn(
        "data", _unpack_column("packed")
    )
    clipped_spans = let(
        F.length("data"),
        lambda end: F.transform(
            "removed", lambda s: s.withField("end", F.least(s.end, end))
        ),
    )
    df = df.withColumn("removed", F.coalesce(clipped_spans, F.array()))
    removed = F.col("removed")

    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(removed["end"], 0)
        ends = F.array_append(removed["start"], F.length(data))
        gaps = F.zip_with(
            starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
        )
        return F.array_join(gaps, "").cast("binary")

    kept_bytes = let(F.col("data"), concat_gaps)
    n_removed = F.aggregate(
        removed, F.lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
    )
    return df.select(
        "row", "removed", n_removed.alias("n_removed"), kept_bytes.alias("kept")
    )


def _unpack_column(column: str) -> Column:
    @F.arrow_udf("binary")
    def decompress_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(unpack, _split_batches(batches))

    # Block filter pushdown, which would duplicate this UDF and start a second Python worker.
    return decompress_batches.asNondeterministic()(column)


def _merge_overlapping_spans(spans: Column) -> Column:
    def is_group_start(span: Column, i: Column) -> Column:
        return (i == 0) | (span.start > F.get(spans, i - 1).end)

    def is_group_end(span: Column, i: Column) -> Column:
        return (i == F.size(spans) - 1) | (span.end < F.get(spans, i + 1).start)

    return F.zip_with(
        F.filter(spans, is_group_start),
        F.filter(spans, is_group_end),
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )


def _split_batches(batches: Iterator[pa.Array | pa.RecordBatch]) -> Iterator:
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            yield batch.slice(start, _MAX_BATCH_ROWS)
