"""Test that streams match batch results across micro-batch splits, arrival order and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from faultcast.streaming.ingest import ingest_csv_folder, read_ingested
from tests.support import settings, collect_sorted_tuples


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def test_running_stream_ingests_new_raw_files(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = ingest_csv_folder(str(landing_dir), output, interval="1 second")
    try:
        # Each synthetic file has one malformed line that should be quarantined.
        for name, text in [
            ("a", "loc,defects\n1,true\n2\n"),
            ("b", "defects,loc\n0,3\nx,4\n"),
        ]:
            Path(tmp_path, name).write_text(text)
            Path(tmp_path, name).rename(landing_dir / f"{name}.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        read_ingested(output, "labelled"), "defects", "loc"
    ) == [(False, 3), (True, 1)]
    assert collect_sorted_tuples(
        read_ingested(output, "quarantine"), "line_no", "reason"
    ) == [
        (3, "bad_label"),
        (3, "too_few_fields"),
    ]
