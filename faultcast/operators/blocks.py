"""Run NumPy kernels on bounded blocks of rows, for dense arithmetic that is inefficient in SQL.

A kernel takes Arrow tables whose rows share a key, and returns an Arrow table. Key columns omitted
from the result are filled in automatically.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

import faultcast
from faultcast.operators.joins import Lookup
from faultcast.runtime import (
    materialize_with_metrics,
    get_shuffle_partitions,
    task_rows,
)

# Pickle kernels by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(faultcast)

Kernel = Callable[[pa.Table], pa.Table | None]
PairKernel = Callable[[pa.Table, pa.Table], pa.Table | None]
PiecewiseKernel = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]

_MAX_WAVES = 16
_ROUND_ROBIN_FACTOR = 8

# Matches Spark's Arrow batch size, leaving headroom for kernels that emit many rows per input row.
_BATCH_ROWS = 10_000


def column_to_matrix(block: pa.Table, column: str = "features") -> np.ndarray:
    """Convert a column of equal-length arrays to a 2D array with one row per table row."""
    return flatten_column(block, column).reshape(block.num_rows, -1)


def flatten_column(block: pa.Table, column: str) -> np.ndarray:
    """Concatenate the elements of an array column into a 1D array."""
    return block[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def array_column(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an array column from flat values and lengths; the inverse of :func:`flatten_column`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def with_arrays(block: pa.Table, **arrays: np.ndarray | pa.Array) -> pa.Table:
    """Return the block with the given columns added or replaced."""
    return pa.table({name: block[name] for name in block.column_names} | arrays)


def group_indices_by_key(
    table: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Array]]:
    """Iterate over the distinct keys of a table, each paired with its row indices."""
    if all(len(table[key].unique()) == 1 for key in keys):
        only_key = tuple(table[key][0].as_py() for key in keys)
        return iter([(only_key, pa.array(np.arange(table.num_rows)))])
    indexed = with_arrays(table.select(keys), position=np.arange(table.num_rows))
    groups = indexed.group_by(keys, use_threads=False).aggregate([("position", "list")])
    key_values = zip(*(groups[key].to_pylist() for key in keys), strict=True)
    return zip(
        key_values, (indices.values for indices in groups["position_list"]), strict=True
    )


def extend_schema(df: DataFrame, added: str = "") -> StructType:
    """Build a kernel's output schema: the columns of ``df``, then the ``added`` ones (as DDL)."""
    fields = [*df.schema, *(StructType.fromDDL(added) if added else [])]
    return StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).toNullable()


def map_batches(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``kernel`` on each partition's batches, matching its output to ``schema_ddl`` by name."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches):
        for batch in kernel(batches):
            yield batch.select(arrow_schema.names).cast(arrow_schema)

    return rows.mapInArrow(apply_kernel, schema)


def map_groups(
    rows: DataFrame, keys: Sequence[str], kernel: Kernel, added: str, n_rows: int = 0
) -> DataFrame:
    """Run ``kernel`` on each group, returning the key columns and the ``added`` columns.

    The caller must ensure that group sizes are bounded. Pass the total ``n_rows``, if known, to
    help keep tasks short.
    """
    schema = extend_schema(rows.select(*keys), added)
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(block):
        return _conform_to_schema(kernel(block), block, arrow_schema)

    return _distribute_groups(rows, keys, n_rows).applyInArrow(apply_kernel, schema)


def map_with_partner(
    rows: DataFrame,
    partner: DataFrame,
    keys: Sequence[str],
    kernel: PairKernel,
    schema: StructType,
    max_rows: float = math.inf,
) -> DataFrame:
    """Cogroup ``rows`` with ``partner`` on ``keys`` and run ``kernel`` on each pair of groups.

    Groups of ``partner`` must be bounded, and may be empty. Groups of ``rows`` may have any size:
    large ones are salted by ``row_id``, and the matching partner rows are replicated for each salt.
    ``rows`` is evaluated twice, first only to count the rows per key, and is never persisted.
    """
    row_limit = min(task_rows(rows.sparkSession), max_rows)
    key_counts, metrics = materialize_with_metrics(
        rows.groupBy(*keys).count(), total=F.sum("count"), most=F.max("count")
    )
    n_rows = metrics["total"] or 0
    rows_per_salt = min(
        row_limit,
        max(2 * n_rows / get_shuffle_partitions(rows.sparkSession), row_limit / 8),
    )
    if (metrics["most"] or 0) > rows_per_salt:
        salt_counts = key_counts.select(
            *keys, F.ceil(F.col("count") / rows_per_salt).alias("_piece")
        )
        skewed_keys = Lookup(salt_counts.where("_piece > 1"), keys)
        n_salts = F.coalesce("_piece", F.lit(1))
        row_salt = F.pmod(F.xxhash64("row_id"), n_salts)
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        rows = skewed_keys.join(rows, "left").withColumn("_piece", row_salt)
        partner = skewed_keys.join(partner, "left").withColumn("_piece", all_salts)
        keys = [*keys, "_piece"]
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(block, partner_block):
        result = kernel(block, partner_block) if block.num_rows else None
        return _conform_to_schema(result, block, arrow_schema)

    # If both sides shared attribute ids, Spark would prune the partner's columns as unused.
    partner = partner.toDF(*partner.columns)
    cogrouped = _distribute_groups(rows, keys, n_rows).cogroup(
        _distribute_groups(partner, keys, n_rows)
    )
    return cogrouped.applyInArrow(apply_kernel, schema)


def map_with_lookup(
    rows: DataFrame,
    lookup: Lookup,
    kernel: PairKernel | PiecewiseKernel,
    schema: StructType,
) -> DataFrame:
    """Like :func:`map_with_partner`, but broadcast a small lookup to avoid shuffling ``rows``.

    A kernel that emits many rows per input row may yield its result in chunks.
    """
    keys = lookup.keys
    arrow_schema = to_arrow_schema(schema)

    def iter_results(block: pa.Table, lookup_rows: pa.Table) -> Iterator[pa.Table]:
        result = kernel(block, lookup_rows)
        for chunk in result if isinstance(result, Iterator) else [result]:
            yield _conform_to_schema(chunk, block, arrow_schema)

    def concat_results(block: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [*iter_results(block, lookup_rows)] or [arrow_schema.empty_table()]
        )

    if not lookup.is_small:
        return map_with_partner(
            rows, lookup.table, keys, concat_results, schema, _BATCH_ROWS
        )
    broadcast_lookup = lookup.for_kernels

    def apply_kernel(batches):
        lookup_table = broadcast_lookup.value
        lookup_index = dict(group_indices_by_key(lookup_table, keys))
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for key, indices in group_indices_by_key(table, keys):
                block = table.take(indices)
                lookup_rows = (
                    lookup_table.take(lookup_index[key])
                    if key in lookup_index
                    else lookup_table.slice(0, 0)
                )
                for chunk in iter_results(block, lookup_rows):
                    yield from chunk.to_batches()

    return rows.mapInArrow(apply_kernel, schema)


def _distribute_groups(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> GroupedData:
    """Hash-partition groups, assigning consecutive integers in the last key round-robin.

    Kernels are compute-heavy relative to their input size. With only a few groups, plain hashing
    would put several in one partition, and adaptive execution would coalesce those further.
    """
    shuffle_partitions = get_shuffle_partitions(rows.sparkSession)
    n_partitions = shuffle_partitions * min(
        1 + n_rows // (shuffle_partitions * task_rows(rows.sparkSession)), _MAX_WAVES
    )
    is_string_key = isinstance(rows.schema[keys[-1]].dataType, StringType)
    last_key = (F.hash(keys[-1]) if is_string_key else F.zeroifnull(keys[-1])).cast(
        "long"
    )
    offset = F.pmod(last_key, F.lit(_ROUND_ROBIN_FACTOR))
    base_partition = F.pmod(
        F.xxhash64(*keys[:-1], last_key - offset), F.lit(n_partitions)
    )
    assigned_df = rows.withColumn(
        "_task", ((base_partition + offset) % n_partitions).cast("int")
    )
    return assigned_df.repartitionById(n_partitions, "_task").groupBy("_task", *keys)


def _conform_to_schema(
    result: pa.Table | None, block: pa.Table, schema: pa.Schema
) -> pa.Table:
    if result is None:
        return schema.empty_table()
    columns = [
        (
            result[name]
            if name in result.column_names
            else pa.repeat(block[name][0], result.num_rows)
        )
        for name in schema.names
    ]
    return pa.Table.from_arrays(columns, schema=schema)
