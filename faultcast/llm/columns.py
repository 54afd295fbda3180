"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.numbers import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_bytes() -> Column:
    """Cast ``text`` to binary, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def word_count() -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(valid_text(), F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column to its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def nest_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return rows.select(
        F.struct(*map(quoted, rows.columns)).alias("row"), *alias_columns(columns)
    )


def unnest_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct; ``results`` replace same-named columns or are appended."""
    fields = {name: F.col("row")[name] for name in rows.schema["row"].dataType.names}
    columns = {
        name.lower() if name.lower() in results else name: fields[name]
        for name in fields
    }
    return rows.select(*alias_columns(columns | results))
