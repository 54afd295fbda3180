"""Resampling of sources to target weights using pivotal dependent rounding.

A source's target gives all its documents the same fractional number of copies. Rounding each one
independently would give an error on the order of the square root of the document count. Instead,
pairs of documents randomly exchange fractional mass until one has an integer count, which preserves
both their expected copies and their total word count. See Deville and Tille, "Unequal probability
sampling without replacement through a splitting method" (1998).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.draws import random_int64
from faultcast.llm.columns import alias_columns, nest_row, unnest_row, word_count
from faultcast.operators.blocks import extend_schema, with_arrays
from faultcast.operators.joins import Lookup, null_safe_join
from faultcast.operators.ordered import SortedGroups, top_n_per_group
from faultcast.runtime import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a training mix of documents with a ``source`` column. Sizes are in words.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a
    sequence assigned round-robin to the sources in code point order. Null counts as a source and
    sorts last. The mix contains ``total_share`` times the corpus word count, with each source capped
    at ``max_copies`` times its own size; any shortfall is redistributed to the other sources by
    weight. A task rounds about ``fan_in`` documents at a time.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_copies: int = 2
    seed: int = 42
    fan_in: int = 1024

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_copies) < 0:
            raise ValueError(
                "A mix needs weights, and no weight, share or limit may be negative"
            )
        if self.fan_in < 2:
            raise ValueError("fan_in must be at least 2")

    def plan(self, docs: DataFrame) -> DataFrame:
        """Compute the number of copies of each row to include in the mix.

        Returns ``doc_id``, ``source``, ``text_hash``, ``size``, ``source_size``, the source's
        ``target`` and ``copies`` for every row. Each source is within half a document of its target.
        Rows without words get zero copies; duplicate rows and null ids get no special treatment.
        """
        doc_sizes = materialize(
            docs.select(*alias_columns(_identity_columns()), word_count().alias("size"))
        )
        sources = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / self.fan_in).alias("n_leaves"),
        )
        targets = Lookup(self._targets(sources), ["source"], n_leaves=F.max("n_leaves"))
        random_key = random_int64(self.seed, "mix", *_identity_columns())
        fractional = targets.join(doc_sizes).select(
            *doc_sizes.columns,
            "source_size",
            "target",
            F.expr("if(size > 0, target / source_size, 0d)").alias("copies"),
            random_key.alias("lot"),
            F.pmod(random_key, F.col("n_leaves")).alias("node"),
        )
        return self._rounded(fractional, targets.facts["n_leaves"] or 1).drop(
            "lot", "node"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mix, with each document's row repeated unchanged the planned number of times.

        Rows with the same id, source and text are represented by one row with their combined copies.
        """
        keys = list(_identity_columns())
        plan = self.plan(docs).where("copies > 0")
        copy_counts = plan.groupBy(*keys).agg(F.sum("copies").alias("copies"))
        distinct_docs = top_n_per_group(
            nest_row(docs, **_identity_columns()), keys, [F.hash(F.to_json("row"))], 1
        )
        sampled = null_safe_join(distinct_docs, copy_counts.hint("merge"), keys)
        return unnest_row(
            sampled.select("row", F.explode(F.sequence(F.lit(1), "copies")))
        )

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            source = F.col("source")
            weight_cases = [
                F.when(source.eqNullSafe(name), float(w))
                for name, w in self.weights.items()
            ]
            return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
        numbered = (
            SortedGroups.of(sources, [], F.asc_nulls_last("source"))
            .numbered("place")
            .rows
        )
        weight_idx = ((F.col("place") - 1) % len(self.weights)).cast("int")
        weight = F.lit([float(weight) for weight in self.weights])[weight_idx]
        return materialize(numbered.select(*sources.columns, weight.alias("weight")))

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Add each source's ``target``: its weight times a common scale factor, capped at its limit.

        This is water-filling: sources saturate in order of limit divided by weight. Assuming that
        exactly the sources before a given one are saturated yields a lower bound on the scale
        factor. The bound is tight for one source, so the maximum is the exact value.
        """
        limit = (F.col("source_size") * self.max_copies).cast("double")
        weight = F.col("weight")
        sorted_sources = SortedGroups.of(
            self._weighted(sources),
            [],
            F.try_divide(limit, weight).asc_nulls_last(),
            "source",
        )
        running_sums = sorted_sources.with_running_sums(
            limits=limit, weights=weight, sizes=F.col("source_size")
        )
        remaining_words = F.col("sizes_total") * self.total_share - (
            F.col("limits") - limit
        )
        remaining_weight = F.col("weights_total") - F.col("weights") + weight
        scale = running_sums.rows.agg(
            F.max(F.when(weight > 0, remaining_words / remaining_weight))
        ).first()[0]
        target = F.least(limit, weight * (scale or 0.0))
        return sorted_sources.source.select(*sources.columns, target.alias("target"))

    def _rounded(self, rows: DataFrame, n_nodes: int) -> DataFrame:
        """Round ``copies`` by per-source tree reduction; a node passes up at most one fractional row."""
        schema = extend_schema(rows)
        is_integer = F.col("copies") == F.floor("copies")
        rounded_dfs = []
        while True:
            rows = rows.groupBy("source", "node").applyInArrow(
                _round_node_copies, schema
            )
            if n_nodes == 1:
                break
            rows = materialize(rows)
            rounded_dfs.append(rows.where(is_integer))
            parent_cols = {
                "node": F.floor(F.col("node") / self.fan_in),
                "lot": F.xxhash64("lot"),
            }
            rows = rows.where(~is_integer).withColumns(parent_cols)
            n_nodes = math.ceil(n_nodes / self.fan_in)
        all_rows = reduce(DataFrame.unionByName, rounded_dfs, rows)
        return all_rows.withColumn("copies", F.round("copies").cast("long"))


def pivotal_rounding(
    copies: np.ndarray, size: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most one of ``copies``, preserving each expected value and ``copies @ size``."""
    integer_part = np.floor(copies)
    mass = (copies - integer_part) * size
    pending = np.flatnonzero(mass > 0)
    while len(pending) > 1:
        left, right = pending[:-1:2], pending[1::2]
        pair_mass = mass[left] + mass[right]
        left_max = np.minimum(size[left], pair_mass)
        left_min = np.maximum(0, pair_mass - size[right])
        left_gains = (
            rng.random(len(left)) * (left_max - left_min) < mass[left] - left_min
        )
        mass[left] = np.where(left_gains, left_max, left_min)
        mass[right] = np.where(
            left_gains, pair_mass - left_max, np.minimum(size[right], pair_mass)
        )
        pending = pending[(mass[pending] > 0) & (mass[pending] < size[pending])]
    return integer_part + mass / np.maximum(size, 1)


def _round_node_copies(node: pa.Table) -> pa.Table:
    node = node.sort_by([("size", "descending"), ("lot", "ascending")])
    rng = np.random.default_rng(node["lot"][0].as_py() % 2**64)
    copies = pivotal_rounding(node["copies"].to_numpy(), node["size"].to_numpy(), rng)
    return with_arrays(node, copies=copies)


def _identity_columns() -> dict[str, Column]:
    return {
        "doc_id": F.col("doc_id"),
        "source": F.col("source"),
        "text_hash": F.xxhash64("text"),
    }
