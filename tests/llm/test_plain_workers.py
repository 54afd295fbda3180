"""Test that jobs run on executors that have the third-party dependencies but not this package."""

from tests.plain_workers import run_with_plain_workers

ALL_JOBS_SCRIPT = """
from functools import partial
from faultcast.llm import queries
from faultcast.llm.prefix_trie import Trie
from faultcast.runtime import in_parallel
from faultcast.sources.tables import read_table

jobs = [
    queries.near_duplicate_groups, queries.bpe_round_trip, queries.deduplicated_lines,
    queries.source_mix, queries.quality_scores, queries.repeated_strings, queries.quality_verdicts,
    queries.token_records, queries.exact_copies,
    lambda *place: queries.loop_report(read_table(*place, "documents")),
    lambda *place: Trie.of(read_table(*place, "conversations")).with_end_digests(),
]
steps = [partial(lambda job: job(spark, data_dir).collect(), job) for job in jobs]
assert all(in_parallel(spark, *steps))
"""


def test_corpus_jobs_run_without_package_on_executors(data_root, tmp_path):
    run_with_plain_workers(ALL_JOBS_SCRIPT, data_root / "sf0.001", tmp_path)
