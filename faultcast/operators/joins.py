"""Null-safe joins and lookup joins for large tables whose join keys may be heavily skewed."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from faultcast.functions.numbers import quoted
from faultcast.runtime import (
    get_broadcast_threshold,
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
    task_rows,
)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal and keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


class Lookup:
    """A materialized lookup table with one row per key, whose size determines the join strategy.

    File headers, fitted parameters and tree splits are usually tiny, but they grow with the number
    of files or models. A table within the broadcast threshold is broadcast to avoid a shuffle.
    Above the threshold both sides are shuffled, and the hot keys are salted.

    Additional table-level aggregates can be computed in the same pass and are stored in ``facts``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **metrics: Column):
        self.keys = list(keys)
        row_bytes = " + ".join(
            _size_in_bytes_sql(quoted(field.name), field.dataType)
            for field in table.schema
        )
        self.table, self.facts = materialize_with_metrics(
            table, n_bytes=F.expr(f"sum({row_bytes})"), **metrics
        )
        n_bytes = self.facts["n_bytes"] or 0
        self.is_empty = n_bytes == 0
        self.is_small = n_bytes <= get_broadcast_threshold(table.sparkSession)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df``, as the left side, with this table."""
        if self.is_small:
            return null_safe_join(df, F.broadcast(self.table), self.keys, how)
        if df.isStreaming:
            return null_safe_join(df, self.table, self.keys, how)
        return self._salted_join(df, how)

    @cached_property
    def for_kernels(self) -> Broadcast:
        """The table in Arrow format, broadcast once to the Python workers. For small tables only."""
        return self.table.sparkSession.sparkContext.broadcast(self.table.toArrow())

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        spark = df.sparkSession
        n_partitions = get_shuffle_partitions(spark)
        # Keys outside the top `n_partitions` are smaller than an average partition and need no salt.
        hot_keys = (
            df.groupBy(*self.keys).count().orderBy(F.desc("count")).limit(n_partitions)
        )
        salts_needed = F.least(
            F.ceil(F.col("count") / task_rows(spark)), F.lit(n_partitions)
        )
        salt_counts = F.broadcast(
            materialize(hot_keys.select(*self.keys, salts_needed.alias("_n_salts")))
        )
        n_salts = F.coalesce("_n_salts", F.lit(1))

        def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            joined = null_safe_join(input_df, salt_counts, self.keys, "left")
            return joined.withColumn("_salt", salt).drop("_n_salts")

        left = add_salt(df, F.pmod(F.xxhash64(F.struct(*df.columns)), n_salts))
        right = add_salt(self.table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
        return null_safe_join(
            left, right.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")


def _size_in_bytes_sql(value: str, data_type: DataType) -> str:
    """Return SQL that estimates a value's size: 8 bytes per field, plus string and binary lengths."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + zeroifnull(octet_length({value}))"
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_in_bytes_sql(f"{value}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        item_size = _size_in_bytes_sql("item", data_type.elementType)
        if "item" not in item_size:
            return f"8L + zeroifnull(array_size({value})) * ({item_size})"
        return f"8L + zeroifnull(aggregate({value}, 0L, (total, item) -> total + {item_size}))"
    return "8L"
