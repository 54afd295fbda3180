"""Unrolled per-feature arithmetic that runs as compiled code.

Spark interprets higher-order functions such as ``transform``, which is slow on large tables.
Unrolling alone is not enough: under whole-stage codegen, twenty features produce a method too large
for the JVM to JIT-compile. These helpers exclude the projection from whole-stage codegen, so that
Spark splits the generated code into small methods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Always true, but a higher-order function excludes its projection from whole-stage codegen.
_CODEGEN_BARRIER = "forall(array(0), zero -> true)"


def unrolled_array(elements: Sequence[str]) -> Column:
    """Build an array of doubles from the given SQL expressions."""
    array_sql = f"cast(array({', '.join(elements)}) as array<double>)"
    return F.expr(f"if({_CODEGEN_BARRIER}, {array_sql}, null)")


def unrolled_sum(terms: Sequence[str]) -> Column:
    """Sum the given SQL expressions in a fixed order, treating nulls as 0."""
    return F.expr(f"if({_CODEGEN_BARRIER}, {_pairwise_sum_sql(terms)}, null)")


def clamped_feature_sql(index: int) -> str:
    """Return SQL for an element of ``features``, clamped so that its square cannot overflow."""
    return f"least(greatest(get(features, {index}), -1e100), 1e100)"


def _pairwise_sum_sql(terms: Sequence[str]) -> str:
    if len(terms) <= 1:
        return f"coalesce({', '.join([*terms, '0D'])})"
    mid = len(terms) // 2
    return f"({_pairwise_sum_sql(terms[:mid])} + {_pairwise_sum_sql(terms[mid:])})"
