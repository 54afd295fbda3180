"""Test reading, converting and exporting files on disk. All file contents are synthetic."""

import csv
import gzip
import math
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from faultcast.operators.labelled import LabelledTable
from faultcast.schema import DataError
from faultcast.sources.lines import list_files, read_lines
from tests.support import frame, settings, collect_sorted_tuples

ARFF_HEADER = (
    "@relation r\n@attribute loc numeric\n@attribute class {false,true}\n@data\n"
)


def get_file_mtimes(directory):
    files = filter(Path.is_file, Path(directory.path).rglob("*"))
    return {path: path.stat().st_mtime_ns for path in files}


def test_read_lines_preserves_order_across_input_splits(spark, tmp_path):
    file_lines = {
        "long file.csv": [f"row {n}\r" if n % 9 else "" for n in range(900)],
        "b.csv": ["x"],
    }
    for name, lines in file_lines.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    (tmp_path / "other.txt").write_text("ignored")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        lines = read_lines(spark, str(tmp_path), "csv")
    joined_df = lines.join(list_files(spark, str(tmp_path), "csv"), "file_id")
    rows = collect_sorted_tuples(joined_df, "file_name", "line_no", "line_text")
    actual = [(Path(path).name, line_no, text) for path, line_no, text in rows]
    assert actual == [
        (name, *line)
        for name in sorted(file_lines)
        for line in enumerate(file_lines[name], 1)
    ]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("string", [" True", "0", None]),
        ("int", [1, 0, None]),
        ("double", [1, 0, float("nan")]),
    ],
)
def test_non_boolean_targets_are_encoded_as_labels(spark, kind, values):
    rows = [(n, 1, value) for n, value in enumerate(values)]
    table = LabelledTable.of(
        frame(spark, rows, f"id int, x int, y {kind}"), "y", ["id"]
    )
    assert collect_sorted_tuples(table.examples(), "row_id", "label") == [
        (0, 1),
        (1, 0),
    ]


def test_missing_or_unparseable_target_raises(spark):
    df = frame(spark, [(1, 1, "maybe")], "id int, x int, y string")
    with pytest.raises(DataError, match="Target column 'defects' not found"):
        LabelledTable.of(df)
    with pytest.raises(PySparkException, match="neither true nor false: maybe"):
        LabelledTable.of(df, "y", ["id"]).examples().collect()
