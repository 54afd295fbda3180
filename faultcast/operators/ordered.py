"""Order-dependent operations that stay parallel when group sizes are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultcast.operators.joins import null_safe_join
from faultcast.runtime import materialize_with_metrics, get_shuffle_partitions

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SortedGroups:
    """Groups of rows, sorted and range-partitioned into evenly sized slices.

    A window partitioned by group sends a whole group to one task. Here windows run within a slice,
    and carry-over values from the group's other slices are broadcast. Only the first and last group
    of a slice can span other slices, so the broadcast has at most two rows per slice regardless of
    the number of groups.

    ``order`` must be unique within a group. Operations read their input from the columns of
    ``source`` and add their results to ``rows``.
    """

    source: DataFrame
    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    n_slices: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], *order: Column | str
    ) -> SortedGroups:
        """Range-partition ``df``. Range bounds are sampled, so the result is materialized."""
        partitioned_df = df.repartitionByRange(*keys, *order)
        return cls._stored(
            partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id()),
            keys,
            order,
        )

    @classmethod
    def _stored(
        cls, sliced_df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> SortedGroups:
        source, metrics = materialize_with_metrics(
            sliced_df, n_slices=F.zeroifnull(F.max(_SLICE_COLUMN)) + 1
        )
        partitioned_df = source.repartitionById(
            get_shuffle_partitions(source.sparkSession), _SLICE_COLUMN
        )
        return cls(source, partitioned_df, keys, order, metrics["n_slices"])

    def where(self, condition: Column | str) -> SortedGroups:
        """Filter the rows, preserving their slices, and materialize them as the new ``source``."""
        return self._stored(self.rows.where(condition), self.keys, self.order)

    def with_running_sums(self, **values: Column) -> SortedGroups:
        """Add each value's running sum as ``name`` and its group total as ``name_total``."""
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        carry_cols, local_cols, combined_cols = {}, {}, {}
        for name, value in values.items():
            total_name = f"{name}_total"
            carry_cols[f"_{name}"] = F.sum(name).over(preceding_slices)
            carry_cols[f"_{total_name}"] = F.sum(name).over(
                _unbounded_frame(preceding_slices)
            )
            local_cols[name] = F.sum(value).over(running_window)
            local_cols[total_name] = F.sum(value).over(_unbounded_frame(running_window))
            combined_cols[name] = F.col(name) + F.zeroifnull(f"_{name}")
            combined_cols[total_name] = F.coalesce(f"_{total_name}", total_name)
        sums = [F.sum(value).alias(name) for name, value in values.items()]
        per_slice_df = self.source.groupBy(*self.keys, _SLICE_COLUMN).agg(*sums)
        df = self._with_carried(
            self.rows.withColumns(local_cols), per_slice_df, carry_cols
        )
        return replace(self, rows=df.withColumns(combined_cols).drop(*carry_cols))

    def numbered(self, name: str) -> SortedGroups:
        """Add the 1-based row number per group as ``name`` and the group size as ``name_total``."""
        return self.with_running_sums(**{name: F.lit(1)})

    def with_next(self, name: str, value: Column) -> SortedGroups:
        """Add the next row's non-null ``value`` as ``name``; null on a group's last row."""
        df = self._with_carried(
            self.rows.withColumn(name, F.lead(value).over(self._within_slice())),
            top_n_per_group(self.source, [*self.keys, _SLICE_COLUMN], self.order, 1),
            {"_next": F.lead(value).over(self._across_slices())},
        )
        return replace(
            self, rows=df.withColumn(name, F.coalesce(name, "_next")).drop("_next")
        )

    def _with_carried(
        self, df: DataFrame, per_slice_df: DataFrame, carry_cols: dict[str, Column]
    ) -> DataFrame:
        n_slices = F.count("*").over(_unbounded_frame(self._across_slices()))
        multi_slice_df = per_slice_df.withColumns(
            {**carry_cols, "_n_slices": n_slices}
        ).where("_n_slices > 1")
        carry_df = multi_slice_df.select(*self.keys, _SLICE_COLUMN, *carry_cols)
        carry_df = F.broadcast(carry_df if self.n_slices > 1 else carry_df.limit(0))
        return null_safe_join(df, carry_df, [*self.keys, _SLICE_COLUMN], "left")

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based row number within small groups, such as a run's models or a table's features."""
    return df.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``rank``.

    Groups may be of any size: Spark applies the limit in every task before the shuffle.
    """
    return with_row_number(df, keys, order).where(F.col("rank") <= n)


def with_bin(df: DataFrame, value: str, edges: str, max_edges: int) -> DataFrame:
    """Add ``bin``, the number of entries in the sorted array ``edges`` that are below ``value``.

    The binary search is unrolled into projections so that it stays within whole-stage codegen.
    """
    df = df.withColumn("bin", F.lit(0))
    for bit in reversed(range(max_edges.bit_length())):
        step = 2**bit
        next_bin_sql = (
            f"if(get({edges}, bin + {step - 1}) < {value}, bin + {step}, bin)"
        )
        df = df.withColumn("bin", F.expr(next_bin_sql))
    return df
