"""Test that multi-hop routing delivers all messages with a bounded number of bundle rows per group."""

from collections import Counter
from unittest import mock

import pyarrow as pa
import pytest

from faultcast.llm import relay
from faultcast.llm.relay import BUNDLE_SCHEMA, MessageRouter, opened
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(("n_groups", "n_hops"), [(4, 1), (13, 2), (64, 3)])
def test_bundles_per_group_do_not_exceed_fan_out(spark, monkeypatch, n_groups, n_hops):
    router = MessageRouter(n_groups, fan_out=4)

    def send_to_all_groups(group):
        sender_id = group["id"][0].as_py()
        return router.posted(
            pa.table({"from": [sender_id] * n_groups, "to": range(n_groups)}),
            sender_id,
            "to",
        )

    def read_messages(bundles):
        messages = opened(bundles)
        metadata = {
            "receiver": bundles["receiver"][0].as_py(),
            "n_parcels": bundles.num_rows,
        }
        return pa.Table.from_pylist(
            [message | metadata for message in messages.to_pylist()]
        )

    bundles_df = (
        spark.range(n_groups)
        .groupBy("id")
        .applyInArrow(send_to_all_groups, BUNDLE_SCHEMA)
    )
    assert max(Counter(collect_sorted_tuples(bundles_df, "sender")).values()) <= 4
    monkeypatch.setattr(
        relay, "_forwarded", forward_spy := mock.Mock(wraps=relay._forwarded)
    )
    schema = "`from` long, to long, receiver long, n_parcels long"
    actual = collect_sorted_tuples(
        router.delivered(bundles_df, "to").applyInArrow(read_messages, schema)
    )
    group_ids = range(n_groups)
    assert [row[:3] for row in actual] == [
        (src, dst, dst) for src in group_ids for dst in group_ids
    ]
    assert max(row[3] for row in actual) <= 4 and forward_spy.call_count == n_hops - 1
    assert all(
        call.args[0].count() <= 4 * n_groups for call in forward_spy.call_args_list
    )
