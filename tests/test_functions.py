"""Test column expressions against the standard library and closed-form results."""

import csv
import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql import functions as F

from faultcast.functions.dates import utc_day, utc_week
from faultcast.functions.draws import random_int64, uniform
from faultcast.functions.numbers import finite, sigmoid
from faultcast.functions.text import (
    arff_fields,
    csv_fields,
    csv_line,
    to_decimal,
    to_flag,
)
from tests.support import frame, settings


def apply_column_function(spark, function, values, data_type="string"):
    df = frame(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


def test_to_decimal_parses_only_decimal_literals(spark):
    valid = {"1": 1.0, "-2.": -2.0, "+.5": 0.5, "1E-2": 0.01}
    invalid = [
        "",
        "?",
        "NaN",
        "Infinity",
        "12d",
        "0x1F",
        "1e",
        ".",
        "1\n",
        "\N{FULLWIDTH DIGIT ONE}",
    ]
    invalid += ["1,5", "1 000", "--1"]
    assert apply_column_function(spark, to_decimal, [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_to_flag_parses_boolean_strings(spark):
    inputs = ["TRUE", "1", "fAlse", "0", "yes", "1.0", None]
    assert apply_column_function(spark, to_flag, inputs) == [
        True,
        True,
        False,
        False,
        None,
        None,
        None,
    ]


def test_arff_fields_are_trimmed_before_quotes_are_stripped(spark):
    assert apply_column_function(
        spark, arff_fields, ["1,,2", " ' a' ,\"'b\",'c,d'\r"]
    ) == [
        ["1", "", "2"],
        [" a", "b", "c", "d"],
    ]


def test_csv_fields_parses_quotes_and_returns_null_when_malformed(spark):
    lines = ["a,,", ' a b , " c,""d"" " ,""', '"open,a', 'a"b', '"a"b']
    assert apply_column_function(spark, csv_fields, lines) == [
        ["a", "", ""],
        ["a b", 'c,"d"', ""],
        *[None] * 3,
    ]


def test_long_csv_fields_are_not_truncated(spark):
    text = 'word, "quoted" ' * 20_000
    line = '"' + text.replace('"', '""') + '",' + "x y " * 50_000
    assert apply_column_function(spark, csv_fields, [line]) == [
        [text.strip(), ("x y " * 50_000).strip()]
    ]


FIELDS_STRATEGY = strategies.lists(
    strategies.text('a,"\\ #\r\t\N{SNOWMAN}', max_size=5), min_size=1
)


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(strategies.lists(FIELDS_STRATEGY, min_size=20))
def test_csv_lines_round_trip(spark, records):
    lines = apply_column_function(spark, csv_line, records, "array<string>")
    assert list(csv.reader(lines)) == records
    assert (
        apply_column_function(spark, lambda line: csv_fields(line, trim=False), lines)
        == records
    )


def test_non_finite_values_become_null_and_sigmoid_saturates(spark):
    assert apply_column_function(
        spark, finite, [1.5, math.nan, -math.inf], "double"
    ) == [1.5, None, None]
    assert apply_column_function(spark, sigmoid, [-1e9, 0.0, 1e9], "double") == [
        0.0,
        0.5,
        1.0,
    ]


def test_random_values_are_uniform_independent_and_unique(spark):
    random_df = spark.range(20_000).select(
        random_int64(1, "a", "id"),
        uniform(1, "a", "id"),
        uniform(1, "b", "id"),
        uniform(2, "a", "id"),
    )
    integers, *uniforms = (column.to_numpy() for column in random_df.toArrow().columns)
    assert len(set(integers)) == 20_000
    assert np.abs(np.sort(uniforms[0]) - np.linspace(0, 1, 20_000)).max() < 0.015
    assert np.abs(np.corrcoef(uniforms) - np.eye(3)).max() < 0.03


def test_utc_day_and_week_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2025, 1, 5, 23, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    df = frame(spark, [(timestamp,) for timestamp in timestamps], "at timestamp")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        periods = df.select(utc_day("at"), utc_week("at")).collect()
    assert list(map(tuple, periods)) == [
        (date(2025, 1, 5), date(2024, 12, 30)),
        (date(1969, 12, 31), date(1969, 12, 29)),
    ]
