"""Calendar periods in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp_col: str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp column."""
    return F.trunc(utc_day(timestamp_col), "week")
