"""Compare radix-partitioned deduplication with grouping by full text, for small and oversized buckets."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultcast.llm import queries, queries_sql
from faultcast.llm.exact_dedup import (
    group_equal_texts,
    with_duplicate_groups,
    drop_exact_duplicates,
)
from faultcast.runtime import BROADCAST_BYTES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collected,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_tables_equal,
    run_duckdb_sql,
    settings,
    collect_sorted_tuples,
)

# Texts that end or differ just before, at and just after a radix digit boundary.
LENGTH_BOUNDARY_TEXTS = [
    "x" * n + suffix
    for n in (15, 16, 17, 127, 128)
    for suffix in ("", "\x00", "é", "è")
]


def assert_grouped_by_full_text(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.text or ""].append(row)
    for group in groups.values():
        keep_id = max(
            (row.doc_id for row in group if row.doc_id is not None), default=None
        )
        assert {(row.keep_id, row.group_size) for row in group} == {
            (keep_id, len(group))
        }
        assert [row.doc_id for row in group if row.kept] == [keep_id]


@given(
    st.lists(
        st.tuples(st.sampled_from([0, 15, 16, 127, 128, 1024]), st.binary(max_size=2))
    )
)
def test_radix_partitioning_groups_equal_texts(text_specs):
    texts = [b"\x00" * n + suffix for n, suffix in text_specs]
    expected = {
        tuple(i for i, text in enumerate(texts) if text == target) for target in texts
    }
    assert sorted(
        map(tuple, group_equal_texts(texts, list(range(len(texts))), 0))
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("bucket_bytes", "changed"),
    [
        (2**30, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}),
        (1000, {}),
        (30_000, {BROADCAST_BYTES: 0}),
    ],
    ids=["in tasks", "by Spark", "without broadcasts"],
)
def test_duplicate_groups_match_grouping_by_full_text(spark, bucket_bytes, changed):
    long_text = generate_text(1, 100_000 if bucket_bytes == 2**30 else 1000)
    texts = [
        *EDGE_CASE_TEXTS,
        *LENGTH_BOUNDARY_TEXTS,
        long_text,
        long_text + ".",
        long_text[:-1] + "?",
    ] * 3 + [None] * 9
    ids = [None if i % 5 == 0 else i % 64 - 30 for i in range(len(texts))]
    docs = with_conflicting_columns(documents(spark, texts, ids)).withColumn(
        "kept", F.lit("replaced")
    )
    with settings(spark, changed):
        rows = collected(with_duplicate_groups(docs, bucket_bytes))
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(zip(ids, texts))
    assert_grouped_by_full_text(rows)


def test_frequent_text_does_not_skew_partitions(spark):
    text_expr = "repeat('same start ', 5) || if(id % 3 = 0, string(id), '') as text"
    docs = spark.range(0, 6000, 1, 4).selectExpr("id as doc_id", text_expr)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = (
            with_duplicate_groups(docs, 20_000)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_grouped_by_full_text(rows)
    assert len(rows) == 6000 and max(Counter(row.task for row in rows).values()) <= 1000


def test_tie_breaking_is_independent_of_bucket_size(spark):
    docs = documents(spark, ["tie"] * 6, [7] * 6, list("abcdea"))
    in_task_df, distributed_df = (
        with_duplicate_groups(docs, limit).where("kept") for limit in (2**20, 1)
    )
    assert in_task_df.count() == 1 and collect_sorted_tuples(
        in_task_df
    ) == collect_sorted_tuples(distributed_df)


def test_drop_exact_duplicates_preserves_schema(spark):
    docs = with_conflicting_columns(documents(spark, ["a", "a", None, ""])).withColumn(
        "kept", F.lit("mine")
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "kept") == [
        (1, "a", "mine"),
        (3, "", "mine"),
    ]


def test_empty_input(spark):
    assert (
        with_duplicate_groups(documents(spark, [])).select("keep_id", "kept").collect()
        == []
    )


def test_job_matches_reference_sql(spark, warehouse):
    actual = queries.exact_copies(spark, warehouse).toArrow()
    assert_tables_equal(actual, run_duckdb_sql(queries_sql.EXACT_DUPLICATES, warehouse))
    assert not all(actual["kept"].to_pylist())
