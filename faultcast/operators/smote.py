"""SMOTE: balance the classes by interpolating between minority-class nearest neighbours.

See Chawla et al., "SMOTE: Synthetic Minority Over-sampling Technique", JAIR 16, 2002.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.draws import random_int64, uniform
from faultcast.operators.joins import Lookup, null_safe_join
from faultcast.operators.labelled import class_counts
from faultcast.operators.neighbours import EXACT, NeighbourSearch
from faultcast.operators.ordered import SortedGroups
from faultcast.runtime import materialize, get_shuffle_partitions
from faultcast.schema import SEED, DataError

_EXAMPLE_COLUMNS = ["fit_id", "row_id", "label", "features"]
_SAMPLES_PER_CHUNK = 4096


def build_minority_graph(examples: DataFrame, k: int = 5) -> DataFrame:
    """Build the k-NN graph of the minority class, which is defective if the class counts tie."""
    minority = materialize(_filter_minority(examples, _class_deficits(examples)))
    return NeighbourSearch(k, exclude_self=True).join(minority, minority)


def generate_synthetic_rows(
    examples: DataFrame, k: int = 5, seed: int = SEED, reach: float = EXACT
) -> DataFrame:
    """Generate the minority rows needed to balance each dataset, with ``row_id`` starting at 1.

    Each row interpolates between a sampled minority example ``base_id`` and one of its ``k``
    nearest neighbours ``neighbour_id``, using a random weight ``u``. Sampling is with replacement
    and depends only on the seed and ids. A ``reach`` below ``EXACT`` uses approximate neighbours.
    """
    deficits = _class_deficits(examples)
    min_minority_count = deficits.facts["fewest"]
    if min_minority_count is not None and min_minority_count <= k:
        raise DataError(
            f"Rebalancing needs more than {k} minority rows, but there are {min_minority_count}"
        )

    minority = SortedGroups.of(
        _filter_minority(examples, deficits), ["fit_id"], "row_id"
    )
    base_rows = minority.numbered("place").rows.select(*_EXAMPLE_COLUMNS, "place")
    graph = NeighbourSearch(k, reach, exclude_self=True).join(
        base_rows, minority.source
    )
    neighbour_pairs = graph.drop("distance", "neighbour_label").withColumnRenamed(
        "row_id", "base_id"
    )

    samples = _replicate_rows(deficits.table, "n_missing").select(
        "fit_id",
        "row_id",
        (F.pmod(random_int64(seed, "base", "row_id"), "n_minority") + 1).alias("place"),
        (F.pmod(random_int64(seed, "neighbour", "row_id"), F.lit(k)) + 1)
        .cast("int")
        .alias("rank"),
        uniform(seed, "share", "row_id").alias("u"),
    )
    sampled_pairs = null_safe_join(
        samples, neighbour_pairs, ["fit_id", "place", "rank"]
    )
    for endpoint in ("neighbour", "base"):
        vectors = minority.source.selectExpr(
            "fit_id", f"row_id as {endpoint}_id", f"features as {endpoint}"
        )
        sampled_pairs = null_safe_join(
            sampled_pairs, vectors, ["fit_id", f"{endpoint}_id"]
        )
    interpolation_expr = (
        "zip_with(base, neighbour, (a, b) -> a + u * (b - a)) as features"
    )
    return sampled_pairs.selectExpr(
        "fit_id", "row_id", "label", "base_id", "neighbour_id", "u", interpolation_expr
    )


def append_synthetic_rows(examples: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Union the original and synthetic rows, adding an ``is_synthetic`` flag."""
    synthetic_rows = synthetic.select(F.lit(True).alias("is_synthetic"), "*")
    original_rows = examples.select(
        F.lit(False).alias("is_synthetic"), *_EXAMPLE_COLUMNS
    )
    return synthetic_rows.unionByName(original_rows, allowMissingColumns=True)


def to_training_examples(balanced: DataFrame) -> DataFrame:
    """Convert a balanced table to the example schema, hashing synthetic ids to keep ids unique."""
    hashed_id = F.shiftrightunsigned(F.xxhash64("is_synthetic", "row_id"), 1)
    row_id = F.when(F.col("is_synthetic"), hashed_id).otherwise(F.col("row_id"))
    return balanced.withColumn("row_id", row_id).select(*_EXAMPLE_COLUMNS)


def rebalancing_summary(balanced: DataFrame) -> DataFrame:
    """Count the original, synthetic and total rows per dataset and class."""
    return balanced.groupBy("fit_id", "label").agg(
        F.count_if(~F.col("is_synthetic")).alias("n_before"),
        F.count_if("is_synthetic").alias("n_synthetic"),
        F.count("*").alias("n_after"),
    )


def _class_deficits(examples: DataFrame) -> Lookup:
    deficits = class_counts(examples).selectExpr(
        "fit_id",
        "int(n_defective <= n_clean) as minority_label",
        "least(n_clean, n_defective) as n_minority",
        "abs(n_clean - n_defective) as n_missing",
    )
    return Lookup(
        deficits, ["fit_id"], fewest=F.expr("min(if(n_missing > 0, n_minority, null))")
    )


def _filter_minority(examples: DataFrame, deficits: Lookup) -> DataFrame:
    return (
        deficits.join(examples)
        .where("label = minority_label")
        .select(*_EXAMPLE_COLUMNS)
    )


def _replicate_rows(counts: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies with ``row_id`` from 1.

    The copies are generated in chunks, which are repartitioned to spread the work over the cluster.
    """
    with_chunk_size = counts.where(f"{count_col} > 0").selectExpr(
        "*",
        f"greatest({_SAMPLES_PER_CHUNK}, ceil(sqrt({count_col}))) as run_length",
    )
    chunks = with_chunk_size.selectExpr(
        "*", f"explode(sequence(1L, {count_col}, run_length)) as start"
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(counts.sparkSession), "fit_id", "start"
    )
    row_ids_expr = f"sequence(start, least(start + run_length - 1, {count_col}))"
    return repartitioned.selectExpr(
        *counts.columns, f"explode({row_ids_expr}) as row_id"
    )
