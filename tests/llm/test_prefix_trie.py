"""Compare the block-hashed trie with a reference built from full prefixes. All turns are synthetic."""

import random
from unittest import mock

import pytest

from faultcast.llm import prefix_trie
from faultcast.llm.prefix_trie import Trie
from faultcast.runtime import TASK_ROWS
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.llm.plain import reference_trie_nodes
from tests.support import frame, settings, collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

# The last two turns differ only in the boundary between role and text.
TURNS = [
    ("user", "a b c"),
    ("bot", "a b c"),
    (None, ""),
    ("", None),
    ("a", ":é"),
    ("a:", "é"),
]


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 5 * position - 7 if position else None, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    return frame(spark, random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA)


def generate_branching_conversations(n_conversations):
    """Generate conversations that branch from, duplicate or truncate an earlier conversation."""
    rng = random.Random(1)
    paths = [[], [("user", generate_text(1, 50_000))] * 2, TURNS * 25]
    while len(paths) < n_conversations:
        base_path = rng.choice(paths[2:])
        suffix = rng.choices(TURNS, k=rng.choice([0, 0, 1, 2, 9]))
        paths.append(
            base_path[: rng.choice([len(base_path), rng.randint(0, 12)])] + suffix
        )
    return dict(zip(rng.sample(range(-300_000, 300_000), n_conversations), paths))


@pytest.mark.parametrize(("block_turns", "task_rows"), [(4, 1000), (1, 1000), (7, 20)])
def test_nodes_match_reference_trie(spark, block_turns, task_rows):
    conversations = generate_branching_conversations(120)
    ids_df = frame(
        spark, [(conv_id,) for conv_id in [*conversations, None] * 2], "conv_id long"
    )
    turns_df = with_conflicting_columns(make_turns_df(spark, conversations)).selectExpr(
        "*", "'mine' as depth"
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {TASK_ROWS: task_rows} | no_coalesce_conf):
        trie = Trie.of(turns_df, ids_df, block_turns)
        assert collect_sorted_tuples(trie.with_end_digests()) == reference_trie_nodes(
            conversations
        )
    lengths = sorted((conv_id, len(turns)) for conv_id, turns in conversations.items())
    assert collect_sorted_tuples(trie.ends, "member_id", "depth") == lengths


def test_conversations_can_be_reconstructed_from_nodes(any_scale):
    conversations = {
        conv_id: turns
        for conv_id, turns in generate_branching_conversations(60).items()
        if turns
    }
    duplicates_df = frame(any_scale, [(10**6, 3, "user", "again")] * 3, TURNS_SCHEMA)
    turns_df = with_conflicting_columns(
        make_turns_df(any_scale, conversations).union(duplicates_df)
    )
    conversations[10**6] = [("user", "again")] * 3
    trie = Trie.of(turns_df)
    node_rows = trie.with_turns(turns_df).collect()
    nodes = {(node.conv_id, node.depth): node for node in node_rows}
    assert len(node_rows) == len(nodes) == len(reference_trie_nodes(conversations))

    reconstructed = {}
    for member_id, conv_id, n_turns in trie.ends.collect():
        for depth in range(n_turns, 0, -1):
            node = nodes[conv_id, depth]
            reconstructed.setdefault(member_id, []).insert(0, (node.role, node.text))
            conv_id = node.parent_conv_id
        assert nodes[conv_id, 0].text is None
    assert reconstructed == {
        conv_id: [(role or "", text or "") for role, text in turns]
        for conv_id, turns in conversations.items()
    }


def test_expands_only_blocks_with_diverging_siblings(spark, monkeypatch):
    grouping_spy = mock.Mock(wraps=prefix_trie.with_group_facts)
    monkeypatch.setattr(prefix_trie, "with_group_facts", grouping_spy)
    common_prefix = [("user", str(position)) for position in range(21)]
    conversations = {
        1: common_prefix + TURNS * 2,
        2: common_prefix + TURNS * 2,
        3: common_prefix + TURNS[::-1] * 2,
    }
    trie = Trie.of(make_turns_df(spark, conversations))
    assert collect_sorted_tuples(trie.with_end_digests()) == reference_trie_nodes(
        conversations
    )
    (expanded_df,) = (
        call.args[0]
        for call in grouping_spy.call_args_list
        if call.args[1] == ["prefix"]
    )
    assert set(collect_sorted_tuples(expanded_df, "step.depth")) == {
        (20,),
        (21,),
        (22,),
        (23,),
    }


def test_tied_and_duplicate_turns_are_ordered_deterministically(spark):
    tied_turns = [(0, "user", "x"), (0, "user", "y z"), (0, "user", "x")]
    rows = [(1, *turn) for turn in tied_turns] + [
        (2, *turn) for turn in tied_turns[1:] + tied_turns[:1]
    ]
    nodes = Trie.of(
        frame(spark, [*rows, (None, 0, "user", "ignored")], TURNS_SCHEMA)
    ).nodes
    assert collect_sorted_tuples(nodes, "conv_id", "depth", "n_convs") == [
        (1, depth, 2) for depth in range(4)
    ]
    assert nodes.where("depth = 0").first().saved_tokens == 4


def test_empty_input(spark):
    empty_df = frame(spark, [], TURNS_SCHEMA)
    trie = Trie.of(empty_df)
    assert (
        trie.with_end_digests().collect() == trie.with_turns(empty_df).collect() == []
    )
