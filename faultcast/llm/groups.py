"""Skew-safe joins of group aggregates onto rows, for data where one group may hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.llm.columns import alias_columns
from faultcast.operators.joins import null_safe_join
from faultcast.runtime import get_shuffle_partitions

_SALT_COLUMN = "_salt"


def with_group_facts(
    rows: DataFrame,
    keys: Sequence[str],
    member: str,
    having: str = "true",
    **facts: Column,
) -> DataFrame:
    """Add the ``facts`` aggregates to each row, keeping only the groups that satisfy ``having``.

    A window function would send each group to a single task. Instead, the aggregates are combined
    map-side and joined back onto rows salted by their ``member`` column. A group's aggregates are
    replicated only to the salts it uses, so small groups add no overhead. ``rows`` is read twice.
    """
    n_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn(_SALT_COLUMN, F.pmod(F.hash(member), F.lit(n_salts)))
    aggregates = salted.groupBy(*keys).agg(
        F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN), *alias_columns(facts)
    )
    per_salt = aggregates.where(having).withColumn(
        _SALT_COLUMN, F.explode(_SALT_COLUMN)
    )
    return null_safe_join(salted, per_salt.hint("merge"), [*keys, _SALT_COLUMN]).drop(
        _SALT_COLUMN
    )


def hash_partition_id(n_partitions: Column | int, *cols: Column | str) -> Column:
    """Return a partition id from 0 to ``n_partitions - 1`` by hashing ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(n_partitions))
