"""Build a prefix trie of conversations to find shared leading turns and the savings from sharing.

Conversations are split into *blocks* with a fixed number of turns. A block's digest covers its own
turns and all earlier ones, so blocks at every level are grouped in a single shuffle. Blocks with
the same parent digest are *siblings*. Identical siblings form one chain of nodes with the same
members. Only siblings that diverge are exploded and grouped turn by turn.

A node's *owner* is its member conversation with the smallest id. A conversation's path consists of
nodes owned by others up to its *fork*, and only its own nodes after that. Subtree aggregates can
therefore be computed over the members of the subtree's root, without propagating values up the trie
level by level. Texts are hashed before any shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultcast.llm.columns import alias_columns, word_count
from faultcast.llm.groups import with_group_facts
from faultcast.operators.blocks import map_batches
from faultcast.operators.joins import Lookup
from faultcast.operators.ordered import SortedGroups
from faultcast.runtime import materialize, materialize_with_metrics, task_rows

NODE_KEY = ["conv_id", "depth"]

# A prefix is identified by four running sums of 32-bit hashes, each over a turn and its depth.
_HASH_LANE_COLUMNS = [f"lane_{lane}" for lane in range(4)]
_TURN_COLUMNS = ["conv_id", "turn", "digest"]
_SORT_COLUMNS = ("is_turn", "turn", "digest")
_TURNS_PER_SALT = 2**12
_IDS_PER_CHUNK_BITS = 16
_DIGEST_BATCH_SIZE = 10_000


class Trie(NamedTuple):
    """A conversation prefix trie, stored as three DataFrames.

    ``nodes`` is keyed by ``conv_id`` (the node's smallest member id) and ``depth`` (in turns). Each
    node has a ``parent_conv_id``, a member count ``n_convs`` and ``n_children``. For the subtree
    rooted at the node, ``n_leaves`` counts the leaves and ``saved_tokens`` counts the words saved
    by storing each turn once instead of once per member.

    ``ends`` maps each conversation (``member_id``) to its terminal node, and ``places`` maps each
    input turn to its ``depth``.
    """

    nodes: DataFrame
    ends: DataFrame
    places: DataFrame

    @classmethod
    def of(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        block_turns: int = 4,
    ) -> Trie:
        """Build the trie from a DataFrame with ``conv_id``, ``turn``, ``role`` and ``text``.

        A null role or text is treated as empty. Turns are ordered by ``turn``, nulls first, with
        ties broken by digest; tied and duplicate rows all count as separate turns. Rows with a null
        ``conv_id`` and any extra columns are ignored. ``conversations`` can supply additional ids,
        which end at the root if they have no turns. With no conversations, the trie has no nodes.
        Prefixes are compared by 128-bit hash, and ``block_turns`` does not affect the result.
        """
        if block_turns < 1:
            raise ValueError("block_turns must be positive")
        prefixes = _compute_prefix_sums(turns, conversations)
        segments = _split_into_segments(_build_blocks(prefixes, block_turns))
        last_segments = segments.where("element_at(steps, -1).depth = n_turns")
        ends = last_segments.selectExpr(
            "conv_id as member_id", "owner as conv_id", "n_turns as depth"
        )
        return cls(
            _segments_to_nodes(segments), ends, prefixes.select(*_TURN_COLUMNS, "depth")
        )

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn.

        ``turns`` must be the DataFrame the trie was built from. Each shared turn appears once.
        Following parent links from a conversation's terminal node reconstructs it in reverse. A
        null role or text becomes an empty string, so only the root has nulls in these columns.
        """
        contents = turns.select(
            F.col("conv_id").cast("long"), "turn", _digest(), *_content_columns()
        )
        content_lookup = Lookup(contents.dropDuplicates(_TURN_COLUMNS), _TURN_COLUMNS)
        node_turns = self.nodes.join(self.places.hint("merge"), NODE_KEY)
        return content_lookup.join(materialize(node_turns), "left").drop(
            "turn", "digest"
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the conversation ids that end at each.

        The ids are sorted in ascending order and comma-joined. Id ranges are serialised in parallel
        and then streamed into each node's hash.
        """
        ids_expr = "array_join(cast(sort_array(collect_list(member_id)) as array<string>), ',') as ids"
        chunk = F.shiftright("member_id", _IDS_PER_CHUNK_BITS).alias("chunk")
        chunks = self.ends.groupBy(*NODE_KEY, chunk).agg(F.expr(ids_expr))
        sorted_df = (
            chunks.repartition(*NODE_KEY)
            .sortWithinPartitions(*NODE_KEY, "chunk")
            .drop("chunk")
        )
        digests = map_batches(
            sorted_df, _compute_digests, "conv_id long, depth long, ends_sha256 string"
        )
        nodes = self.nodes.join(digests.hint("merge"), NODE_KEY, "left")
        return nodes.fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def _content_columns() -> list[Column]:
    return [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]


def _digest() -> Column:
    role, text = _content_columns()
    content = F.concat_ws(":", F.octet_length(role), role, text)
    return F.unhex(F.sha2(content, 256)).substr(1, 16).alias("digest")


def _compute_prefix_sums(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Compute running sums of the hash lanes and ``words`` per conversation, from ``depth`` 0."""
    conv_id = F.col("conv_id").cast("long")
    turn_columns = {"digest": _digest(), "words": word_count()}
    hashed = turns.select(
        conv_id, F.lit(True).alias("is_turn"), "turn", *alias_columns(turn_columns)
    )
    all_rows = hashed = materialize(hashed.dropna(subset="conv_id"))
    if conversations is not None:
        all_rows = all_rows.unionByName(conversations.select(conv_id).dropna(), True)
    sizes = all_rows.groupBy("conv_id").count()
    sizes, metrics = materialize_with_metrics(sizes, count=F.zeroifnull(F.max("count")))
    roots = sizes.selectExpr("conv_id", "false as is_turn", "0L as words")

    is_skewed = metrics["count"] > task_rows(turns.sparkSession)
    numbered = _with_running_sums(
        hashed.unionByName(roots, True), is_skewed, place=F.lit(1)
    )
    steps = numbered.selectExpr("*", "place - 1 as depth", "place_total - 1 as n_turns")
    lanes = {name: _lane_hash(name) for name in _HASH_LANE_COLUMNS}
    return _with_running_sums(steps, is_skewed, words_so_far=F.col("words"), **lanes)


def _lane_hash(name: str) -> Column:
    return F.shiftright(F.xxhash64(F.lit(name), "depth", "digest"), 32)


def _with_running_sums(rows: DataFrame, is_skewed: bool, **values: Column) -> DataFrame:
    """Add running sums and totals per conversation.

    Set ``is_skewed`` if a conversation is too long for one task, to split the work across tasks.
    """
    if is_skewed:
        sorted_groups = SortedGroups.of(rows, ["conv_id"], *_SORT_COLUMNS)
        return sorted_groups.with_running_sums(**values).rows
    window = Window.partitionBy("conv_id").orderBy(*_SORT_COLUMNS)
    frame_ends = {"": Window.currentRow, "_total": Window.unboundedFollowing}
    sums = {
        name
        + suffix: F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, end))
        for name, value in values.items()
        for suffix, end in frame_ends.items()
    }
    return rows.withColumns(sums)


def _build_blocks(prefixes: DataFrame, block_turns: int) -> DataFrame:
    """Group turns into blocks with a ``parent`` digest, ``steps`` and per-step ``digests``."""

    def hash_lanes(lanes: list[Column]) -> Column:
        return F.unhex(F.md5(F.concat_ws(",", *lanes)))

    parent_digest = hash_lanes(
        [F.col(name) - _lane_hash(name) for name in _HASH_LANE_COLUMNS]
    )
    step = F.struct("depth", "words", "words_so_far").alias("step")
    entry = F.struct(
        step,
        hash_lanes(list(map(F.col, _HASH_LANE_COLUMNS))).alias("after"),
        F.when(F.col("depth") % block_turns == 0, parent_digest).alias("before"),
    )
    grouped = prefixes.groupBy("conv_id", "n_turns", F.expr(f"depth div {block_turns}"))
    blocks = grouped.agg(F.sort_array(F.collect_list(entry)).alias("turns"))
    block_exprs = (
        "turns[0].before as parent",
        "turns.step as steps",
        "turns.after as digests",
    )
    return materialize(blocks.selectExpr("conv_id", "n_turns", *block_exprs))


def _split_into_segments(blocks: DataFrame) -> DataFrame:
    """Split conversations into segments of consecutive ``steps`` whose nodes have the same members.

    ``owner`` is the smallest member id, and ``longest`` is the maximum turn count of any member.
    """
    member_aggs = {"owner": F.min("conv_id"), "longest": F.max("n_turns")}
    last_digest = F.element_at("digests", -1)
    diverges = F.min(last_digest) != F.max(last_digest)
    grouped = with_group_facts(
        blocks, ["parent"], "conv_id", diverge=diverges, **member_aggs
    )
    siblings = materialize(grouped)
    explode_expr = "inline(arrays_zip(steps, digests)) as (step, prefix)"
    exploded = siblings.where("diverge").selectExpr("conv_id", "n_turns", explode_expr)
    turn_segments = with_group_facts(exploded, ["prefix"], "conv_id", **member_aggs)
    columns = ["conv_id", "n_turns", *member_aggs]
    block_segments = siblings.where("not diverge").select(*columns, "steps")
    return materialize(
        block_segments.union(turn_segments.select(*columns, F.array("step")))
    )


def _segments_to_nodes(segments: DataFrame) -> DataFrame:
    last_step = "element_at(steps, -1)"
    paths = with_group_facts(
        segments.selectExpr("*", f"{last_step}.depth div {_TURNS_PER_SALT} as part"),
        ["conv_id"],
        "part",
        fork_depth=F.expr(f"max(if(owner < conv_id, {last_step}.depth, -1))"),
        fork_words=F.expr(f"max(if(owner < conv_id, {last_step}.words_so_far, 0))"),
        fork_owner=F.expr("max(if(owner < conv_id, owner, null))"),
        has_leaf=F.expr(f"any(owner = conv_id and {last_step}.depth = longest)"),
    )
    parent_expr = "if(fork_depth = depth - 1, fork_owner, conv_id)"
    aggs = (
        f"max(if(owner = conv_id, {parent_expr}, null)) as parent_conv_id",
        "count(*) as n_convs",
        "count_if(fork_depth <= depth and depth < n_turns) as n_children",
        "count_if(has_leaf) as n_leaves",
        "sum(if(depth <= fork_depth, fork_words - words_so_far + words, 0)) as saved_tokens",
    )
    nodes = (
        paths.select("*", F.inline("steps"))
        .groupBy("owner", "depth")
        .agg(*map(F.expr, aggs))
    )
    return nodes.withColumnRenamed("owner", "conv_id")


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict[str, int | str]]:
        chunks = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (conv_id, depth), group in groupby(
            chunks, lambda row: (row["conv_id"], row["depth"])
        ):
            digest = hashlib.sha256(next(group)["ids"].encode())
            for chunk in group:
                digest.update(b"," + chunk["ids"].encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    digests = iter_digests()
    while records := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(records)
