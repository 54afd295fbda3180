"""Helpers for building small inputs and for comparing tables."""

import math
import tracemalloc
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultcast.runtime import BROADCAST_BYTES, TASK_ROWS

# Thresholds low enough that small inputs exercise the code paths for large tables.
LOW_LIMITS_CONF = {
    BROADCAST_BYTES: 0,
    TASK_ROWS: 100,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_peak_memory(func):
    """Return the result of ``func()`` and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def frame(spark, rows, ddl_schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(ddl_schema))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def examples(spark, values, labels, fit_id=0, row_ids=None):
    """Create one dataset of labelled examples from a feature matrix, converting NaN to null."""
    row_ids = range(len(values)) if row_ids is None else row_ids
    rows = [
        (
            fit_id,
            int(row_id),
            int(label),
            [None if math.isnan(x) else float(x) for x in vector],
        )
        for row_id, label, vector in zip(row_ids, labels, values, strict=True)
    ]
    return frame(
        spark, rows, "fit_id long, row_id long, label int, features array<double>"
    )


def make_line_table(spark, files):
    """Create a line table from ``{file_id: text}``, reversed and with gaps in the line numbers."""
    rows = [
        (file_id, 3 * index + 1, line)
        for file_id, text in files.items()
        for index, line in enumerate(text.split("\n"))
    ]
    return frame(spark, rows[::-1], "file_id long, line_no long, line_text string")


def collect_sorted_tuples(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def collect_column(df, column, order_by="row_id"):
    """Collect one DataFrame column as a NumPy array, sorted by ``order_by``."""
    return np.array(
        df.select(order_by, column).toArrow().sort_by(order_by)[column].to_pylist()
    )


def pairwise_auc(labels, scores):
    """Compute AUC as the fraction of correctly ranked defective-clean pairs; ties count half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def compute_f1(labels, scores):
    """Compute the F1 score of the defective class at a threshold of 0.5."""
    labels = np.asarray(labels) == 1
    predictions = np.asarray(scores) > 0.5
    return 2 * (labels & predictions).sum() / max(labels.sum() + predictions.sum(), 1)


def impute_and_scale(train, rows=None):
    """Mean-impute and standardise rows using the statistics of a training matrix."""
    rows = train if rows is None else rows
    has_values = ~np.isnan(train).all(axis=0)
    train = train[:, has_values]
    rows = rows[:, has_values]
    mean = np.nanmean(train, axis=0)
    is_constant = np.nanmin(train, axis=0) == np.nanmax(train, axis=0)
    scale = np.where(is_constant, 1, np.where(np.isnan(train), mean, train).std(axis=0))
    return np.nan_to_num((rows - mean) / scale)


def run_duckdb_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in a warehouse directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _sorted_rows(table):
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _sort_key(row):
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | list)
    ]
    return [(is_null, type(value).__name__, value) for is_null, value in exact_values]


def _is_close(found, wanted):
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-11)
    return found == wanted
