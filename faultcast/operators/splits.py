"""Stratified train/test splits and cross-validation folds with exact sizes.

``randomSplit`` and ``sampleBy`` give approximate sizes that depend on the partitioning. Here each
row gets a pseudo-random sort key derived from its id, and each class is split at exact ranks in
that order. Only the keys are sorted; examples are assigned by comparing their key with the
boundaries, which avoids shuffling the full rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.draws import random_int64
from faultcast.operators.joins import Lookup
from faultcast.operators.labelled import class_counts
from faultcast.operators.ordered import SortedGroups
from faultcast.schema import SEED, DataError

_CLASS_KEYS = ["fit_id", "label"]


def with_split(
    examples: DataFrame, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: ``test`` for ``ceil(test_share * n)`` rows, ``train`` for the rest.

    The defective class gets its proportional share of the test rows, rounded half up.
    """
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1")
    keyed_examples = examples.withColumn(
        "draw", random_int64(seed, "holdout", "row_id")
    )
    sorted_keys = _shuffle_within_classes(keyed_examples)

    # Use exact integer arithmetic, cast to decimal as n_test * n_defective can overflow a bigint.
    numerator, denominator = Fraction(test_share).limit_denominator().as_integer_ratio()
    split_sizes = class_counts(sorted_keys.source).selectExpr(
        "*",
        "n_clean + n_defective as n",
        f"(n * {numerator} + {denominator - 1}) div {denominator} as n_test",
        "(2 * cast(n_test as decimal(18)) * n_defective + n) div (2 * n) as test_defective",
    )
    size_lookup = Lookup(
        split_sizes, ["fit_id"], lone=F.expr("any(n_clean = 1 or n_defective = 1)")
    )
    if size_lookup.facts["lone"]:
        raise DataError(
            "A class with a single row cannot be split into training and test rows"
        )

    is_last_test_row = "place = if(label = 1, test_defective, n_test - test_defective)"
    boundaries = size_lookup.join(sorted_keys.numbered("place").rows).where(
        is_last_test_row
    )
    boundary_lookup = Lookup(
        boundaries.selectExpr(*_CLASS_KEYS, "draw as last_draw"), _CLASS_KEYS
    )
    split = F.expr("if(draw <= last_draw, 'test', 'train')")
    return boundary_lookup.join(keyed_examples, "left").select(
        *examples.columns, split.alias("split")
    )


def with_folds(examples: DataFrame, n_folds: int = 10, seed: int = SEED) -> DataFrame:
    """Add a zero-based ``fold`` column. Fold sizes differ by at most 1, per class and overall."""
    if n_folds < 2:
        raise ValueError("n_folds must be at least 2")
    keyed_examples = examples.withColumn("draw", random_int64(seed, "folds", "row_id"))
    ranked_keys = _shuffle_within_classes(keyed_examples).numbered("place").rows

    # Split each class into contiguous chunks; the first `n % n_folds` get one extra row.
    with_chunk_sizes = ranked_keys.selectExpr(
        "*",
        f"place_total div {n_folds} as short_run",
        f"place_total % {n_folds} * (short_run + 1) as in_long_runs",
    )
    is_chunk_end = """
        if(place <= in_long_runs, place % (short_run + 1), (place - in_long_runs) % short_run) = 0
    """
    boundaries = (
        with_chunk_sizes.where(is_chunk_end)
        .groupBy(*_CLASS_KEYS)
        .agg(F.collect_list("draw").alias("last_draws"))
    )

    # Assign the two classes to folds in opposite order so that their extra rows balance out.
    chunk_index = F.expr("size(filter(last_draws, last_draw -> last_draw < draw))")
    fold = F.when(F.col("label") == 0, chunk_index).otherwise(n_folds - 1 - chunk_index)
    return (
        Lookup(boundaries, _CLASS_KEYS)
        .join(keyed_examples)
        .select(*examples.columns, fold.alias("fold"))
    )


def with_group_folds(examples: DataFrame, n_folds: int = 5) -> DataFrame:
    """Add a zero-based ``fold`` column that keeps each ``fit_id``, including null, in one fold.

    Groups are sorted by descending size, then by id, and assigned in snake order to balance the
    fold sizes. If there are fewer groups than folds, the last folds are empty.
    """
    if n_folds < 2:
        raise ValueError("n_folds must be at least 2")
    group_sizes = examples.groupBy("fit_id").count()
    ranked_groups = (
        SortedGroups.of(group_sizes, [], F.desc("count"), "fit_id")
        .numbered("place")
        .rows
    )
    cycle_index = f"(place - 1) % {2 * n_folds}"
    group_folds = ranked_groups.selectExpr(
        "fit_id",
        f"int(least({cycle_index}, {2 * n_folds - 1} - {cycle_index})) as fold",
    )
    return Lookup(group_folds, ["fit_id"]).join(examples)


def _shuffle_within_classes(keyed_examples: DataFrame) -> SortedGroups:
    return SortedGroups.of(
        keyed_examples.select(*_CLASS_KEYS, "draw"), _CLASS_KEYS, "draw"
    )
