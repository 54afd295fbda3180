"""Numeric helpers for consistent handling of nulls, division by zero and extreme values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PROBABILITY = 1e-300


def quoted(name: str) -> str:
    """Backtick-quote a column name so that headers such as ``v(g)`` or ``a.b`` resolve."""
    return "`" + name.replace("`", "``") + "`"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return F.when(F.abs(value) < math.inf, value)


def double_array(columns: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return F.expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"
    )


def clamp(value: Column, limit: float) -> Column:
    """Clamp the value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right, so that equal arrays give equal sums."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def flush_to_zero(probability: Column) -> Column:
    """Round probabilities too small to have meaningful precision to exactly 0."""
    return F.when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
