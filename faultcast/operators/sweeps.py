"""Iterative fitting of any number of models at once over materialized blocks of rows.

Each model has a small *state* and reads the blocks of one *source*. In each iteration (*sweep*),
tasks compute block summaries for every unfinished state, the summaries are merged by tree
reduction, and each state is updated. States and summaries are plain data with NumPy arrays, pickled
into a binary column.

Their measured sizes determine the execution plan but never affect the result:

- If the top of the reduction tree is small, it is collected and an iteration is a single Spark job.
- Otherwise the states are updated on the executors and kept in a DataFrame.
- States are broadcast when small enough, which avoids shuffling the blocks. Otherwise states and
  blocks are co-partitioned by source.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any, Protocol

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultcast.operators.blocks import map_batches
from faultcast.operators.joins import Lookup
from faultcast.runtime import (
    get_broadcast_threshold,
    materialize_with_metrics,
    get_shuffle_partitions,
)

Record = dict[str, Any]
BlockKernel = Callable[[list[Any], list[Any]], Iterable[Record]]

# A block's `row_id` is a stable random number used to partition and order its summaries.
BLOCK_SCHEMA = "source string, row_id long, block binary"

_VALUE_SCHEMA = (
    "source string, member string, row_id long, value binary, summary_bytes long"
)
_MEMBER_KEYS = ("source", "member")
_STATE_ROW_ID = -1
_FAN_IN = 32
_BLOCKS_PER_BATCH = 4
_BLOCKS_PER_CHUNK = 16
_BATCH_BYTES = 2**23


class FitMethod(Protocol):
    """Interface for fitting one type of model.

    Implementations with high per-block overhead may also define ``combine``, which merges several
    blocks into one.
    """

    def summary_bytes(self, state: Any) -> int:
        """Return the maximum size in bytes of the state's next summary, or 0 if it is finished."""

    def summarise(self, block: Any, states: list[Any]) -> Iterable[Any]:
        """Compute one summary of the block for each state."""

    def merge(self, summaries: list[Any]) -> Any:
        """Merge the summaries of several blocks into one."""

    def advance(self, state: Any, summary: Any) -> None:
        """Update the state in place from the merged summary of all its blocks."""


@dataclass(frozen=True)
class BlockTable:
    """A materialized table with schema ``BLOCK_SCHEMA`` and up to ``most`` blocks per source."""

    table: DataFrame
    most: int


class ModelStates:
    """Model training states, held as a materialized DataFrame or as records on the driver."""

    def __init__(self, spark: SparkSession, data: DataFrame | list[Record]):
        self._spark = spark
        if isinstance(data, list):
            self._records = data
            self._n_bytes = sum(len(record["value"]) for record in data)
            self._summary_bytes = sum(record["summary_bytes"] for record in data)
        else:
            size_aggs = {
                "own": F.sum(F.length("value")),
                "summaries": F.sum("summary_bytes"),
            }
            self._table, metrics = materialize_with_metrics(data, **size_aggs)
            self._n_bytes, self._summary_bytes = (
                metrics[name] or 0 for name in size_aggs
            )

    @classmethod
    def fitted(
        cls,
        init_rows: DataFrame,
        init_states: Callable[[Record], Iterable],
        method: FitMethod,
        blocks: BlockTable,
    ) -> ModelStates:
        """Apply ``init_states`` to each row of ``init_rows`` and iterate until all states finish.

        Rows must be unique by ``(source, fit_id)``, and each source must have at least one block.
        """

        def build_initial_states(records: Iterator[Record]) -> Iterator[Record]:
            for record in records:
                for index, state in enumerate(init_states(record)):
                    yield _stored(
                        record["source"], f"{record['fit_id']}/{index}", state, method
                    )

        states = cls(
            init_rows.sparkSession,
            map_records(init_rows, build_initial_states, _VALUE_SCHEMA),
        )
        while states._summary_bytes:
            states = states._swept(blocks, method)
        return states

    def flat_map(
        self, func: Callable[[Any], Iterable[Record]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each state and return the resulting records as a DataFrame."""

        def kernel(records: Iterator[Record]) -> Iterator[Record]:
            return chain.from_iterable(
                func(pickle.loads(record["value"])) for record in records
            )

        return map_records(self._table, kernel, schema)

    def map_blocks(
        self, blocks: BlockTable, kernel: BlockKernel, schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each batch of a source's blocks, along with all that source's states.

        The output ``source`` and ``row_id`` default to those of the first block in the batch.
        """

        def process_batch(
            block_batch: list[Any], records: list[Record]
        ) -> Iterable[Record]:
            return kernel(
                block_batch, [pickle.loads(record["value"]) for record in records]
            )

        return self._with_blocks(blocks, process_batch, schema, only_open=False)

    def _swept(self, blocks: BlockTable, method: FitMethod) -> ModelStates:
        summaries = self._with_blocks(
            blocks, partial(_summarise_blocks, method), _VALUE_SCHEMA, only_open=True
        )
        n_parts = blocks.most
        while n_parts > _FAN_IN:
            n_parts = math.ceil(n_parts / _FAN_IN)
            salted = summaries.withColumn(
                "part", F.pmod(F.xxhash64("row_id"), F.lit(n_parts))
            )
            summaries = _reduce_by_key(
                salted, [*_MEMBER_KEYS, "part"], partial(_merge_summaries, method)
            )

        update_state = partial(_advance_state, method)
        if self._n_bytes + n_parts * self._summary_bytes <= get_broadcast_threshold(
            self._spark
        ):
            records = [*self._records, *summaries.toArrow().to_pylist()]
            records.sort(key=itemgetter(*_MEMBER_KEYS, "row_id"))
            updated = [
                update_state(list(group))
                for _, group in groupby(records, itemgetter(*_MEMBER_KEYS))
            ]
        else:
            updated = _reduce_by_key(
                summaries.union(self._table), _MEMBER_KEYS, update_state
            )
        next_states = ModelStates(self._spark, updated)
        if broadcast_states := vars(self).pop("_shipped", None):
            broadcast_states.destroy()
        return next_states

    def _with_blocks(
        self, blocks: BlockTable, kernel: BlockKernel, schema: str, only_open: bool
    ) -> DataFrame:
        def apply_kernel(
            block_records: Iterator[Record], records: Iterable[Record]
        ) -> Iterator[Record]:
            selected_states = [
                record for record in records if record["summary_bytes"] or not only_open
            ]
            selected_states.sort(key=itemgetter("member"))
            while selected_states and (
                block_batch := list(islice(block_records, _BLOCKS_PER_BATCH))
            ):
                deserialized = [
                    pickle.loads(block.pop("block")) for block in block_batch
                ]
                yield from (
                    block_batch[0] | record
                    for record in kernel(deserialized, selected_states)
                )

        blocks_df = blocks.table.select("source", "row_id", "block")
        if self._n_bytes <= get_broadcast_threshold(self._spark):
            broadcast_states = self._shipped

            def process_with_broadcast(
                block_records: Iterator[Record],
            ) -> Iterator[Record]:
                for source, group in groupby(block_records, itemgetter("source")):
                    yield from apply_kernel(
                        group, broadcast_states.value.get(source, [])
                    )

            return map_records(blocks_df, process_with_broadcast, schema)

        def process_colocated(records: Iterator[Record]) -> Iterator[Record]:
            for _, chunk in groupby(records, itemgetter("source", "piece")):
                by_record_type = groupby(
                    chunk, lambda record: record["row_id"] == _STATE_ROW_ID
                )
                states = list(next(by_record_type)[1])
                for _, block_records in by_record_type:
                    yield from apply_kernel(block_records, states)

        states = self._table.where("summary_bytes > 0") if only_open else self._table
        return map_records(
            _colocate_with_states(blocks_df, states), process_colocated, schema
        )

    @cached_property
    def _records(self) -> list[Record]:
        return self._table.toArrow().to_pylist()

    @cached_property
    def _table(self) -> DataFrame:
        return records_to_dataframe(self._spark, self._records, _VALUE_SCHEMA)

    @cached_property
    def _shipped(self) -> Broadcast:
        by_source = {}
        for record in self._records:
            by_source.setdefault(record["source"], []).append(record)
        return self._spark.sparkContext.broadcast(by_source)


def map_records(
    df: DataFrame, kernel: Callable[[Iterator[Record]], Iterable[Record]], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each partition's records. Intended for tables with few, large rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(map(_iter_records, batches))
        return _to_record_batches(kernel(records), arrow_schema)

    return map_batches(df, process_partition, schema)


def records_to_dataframe(
    spark: SparkSession, records: list[Record], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of records."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def _iter_records(batch: pa.RecordBatch) -> Iterator[Record]:
    """Yield the batch's rows, converting one slice at a time to limit memory use."""
    slice_size = max(
        batch.num_rows * _BATCH_BYTES // max(batch.nbytes, _BATCH_BYTES), 1
    )
    for start in range(0, batch.num_rows, slice_size):
        yield from batch.slice(start, slice_size).to_pylist()


def _to_record_batches(
    records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pending, n_bytes = [], 0
    for record in records:
        pending.append(record)
        n_bytes += sum(
            len(value) if isinstance(value, bytes) else 256 for value in record.values()
        )
        if n_bytes > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, n_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)


def _colocate_with_states(blocks: DataFrame, states: DataFrame) -> DataFrame:
    """Salt each source's blocks into chunks and co-partition each chunk with a copy of its states.

    States sort before blocks within a chunk. Sources without states are dropped.
    """
    chunk_counts = blocks.groupBy("source").agg(
        F.ceil(F.count("*") / _BLOCKS_PER_CHUNK).alias("n_pieces")
    )
    chunk_lookup = Lookup(
        chunk_counts.join(states.select("source").distinct(), "source"), ["source"]
    )
    salted_blocks = chunk_lookup.join(blocks).selectExpr(
        "*", "pmod(xxhash64(row_id), n_pieces) as piece"
    )
    replicated_states = chunk_lookup.join(states).selectExpr(
        "*", "explode(sequence(0, n_pieces - 1)) as piece"
    )
    combined = salted_blocks.unionByName(replicated_states, allowMissingColumns=True)
    colocated = combined.repartition(
        get_shuffle_partitions(blocks.sparkSession), "source", "piece"
    )
    return colocated.sortWithinPartitions("source", "piece", "row_id")


def _reduce_by_key(
    df: DataFrame, keys: Iterable[str], combine: Callable[[list[Record]], Record]
) -> DataFrame:
    def kernel(records: Iterator[Record]) -> Iterator[Record]:
        return (
            combine(list(group)) for _, group in groupby(records, itemgetter(*keys))
        )

    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return map_records(
        repartitioned.sortWithinPartitions(*keys, "row_id"), kernel, _VALUE_SCHEMA
    )


def _summarise_blocks(
    method: FitMethod, blocks: list[Any], records: list[Record]
) -> Iterator[Record]:
    states = [pickle.loads(record["value"]) for record in records]
    if hasattr(method, "combine"):
        blocks = [method.combine(blocks)]
    block_summaries = [method.summarise(block, states) for block in blocks]
    for record, *summaries in zip(records, *block_summaries, strict=True):
        yield {
            "member": record["member"],
            "value": pickle.dumps(method.merge(summaries)),
        }


def _merge_summaries(method: FitMethod, records: list[Record]) -> Record:
    summaries = [pickle.loads(record["value"]) for record in records]
    return records[0] | {"value": pickle.dumps(method.merge(summaries))}


def _advance_state(method: FitMethod, records: list[Record]) -> Record:
    if not records[0]["summary_bytes"]:
        return records[0]
    state, *summaries = (pickle.loads(record["value"]) for record in records)
    method.advance(state, method.merge(summaries))
    return _stored(records[0]["source"], records[0]["member"], state, method)


def _stored(source: str, member: str, state: Any, method: FitMethod) -> Record:
    return {
        "source": source,
        "member": member,
        "row_id": _STATE_ROW_ID,
        "value": pickle.dumps(state),
        "summary_bytes": method.summary_bytes(state),
    }
