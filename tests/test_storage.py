"""Test that outputs are written atomically, are reused on rerun and never overwrite data."""

import gc
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from faultcast.runtime import materialize, get_checkpoint_dir
from faultcast.sources.keyed_table import KeyedTable
from faultcast.sources.storage import Folder
from tests.support import frame, collect_sorted_tuples


def make_failing_df(spark):
    return spark.range(10).selectExpr(
        "id as key", "if(id < 9, 'x', raise_error('stop')) as value"
    )


def test_failed_write_leaves_no_partial_output(spark, output):
    with pytest.raises(PySparkException):
        (output / "table").write(make_failing_df(spark))
    assert output.names() == []


def test_checkpoint_is_retained_until_no_plan_references_it(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    derived_df = materialize(spark.range(5)).where("id > 0")
    (checkpoint_path,) = set(checkpoint_dir.iterdir()) - existing_paths

    def is_deleted_after_gc():
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.5)
        return not checkpoint_path.exists()

    assert not is_deleted_after_gc() and derived_df.count() == 4
    del derived_df
    assert any(is_deleted_after_gc() for _ in range(30))


def test_materialize_keeps_iterative_joins_cheap_to_plan(spark):
    df = spark.range(3, numPartitions=1)
    for _ in range(16):
        df = materialize(df.join(df, "id").join(df, "id").join(df, "id"))
    assert collect_sorted_tuples(df) == [(0,), (1,), (2,)]


def test_completed_table_is_not_rebuilt(spark, output):
    output.table(lambda: spark.range(3))
    assert output.table(lambda: pytest.fail("built twice")).count() == 3


def test_empty_partitioned_table_preserves_schema(spark, output):
    written_df = output.write(spark.range(0).selectExpr("'1' as part", "id"), ["part"])
    assert written_df.dtypes == [("part", "string"), ("id", "bigint")]
    assert written_df.count() == 0


def test_write_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).write(spark.range(3))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_job_directory_rejects_different_input_or_settings(spark, output):
    Folder.for_job(spark, output.path, spark.range(9), settings=1)
    Folder.for_job(spark, output.path, spark.range(9).repartition(3), settings=1)
    for df, settings in [(spark.range(1, 10), 1), (spark.range(9), 2)]:
        with pytest.raises(FileExistsError, match="other input or settings"):
            Folder.for_job(spark, output.path, df, settings=settings)


def test_scratch_space_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Folder.for_job(spark, None).path


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_upserts_match_dict_updates_across_snapshots(spark, output):
    table = KeyedTable(output, ["key"], max_changes=2)
    expected = {}
    for version in range(5):
        rows = [(key, f"v{version}") for key in (None, version, version + 1)]
        table.upsert(frame(spark, rows, "key long, value string"), version)
        table.upsert(frame(spark, [(0, "replayed")], "key long, value string"), version)
        expected.update(rows)
        assert sorted(collect_sorted_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(list(Path(output.path, "snapshots").iterdir())) == 2


def test_failed_upsert_leaves_table_unchanged(spark, output):
    table = KeyedTable(output, ["key"])
    table.upsert(frame(spark, [(1, "old")], "key long, value string"))
    with pytest.raises(PySparkException):
        table.upsert(make_failing_df(spark))
    assert collect_sorted_tuples(table.read()) == [(1, "old")]
