"""An exact, size-aware Jaccard self-join on word shingles.

Similar sets share at least two prefix shingles (see ``shingle_sets``). This overlap join is split
as in Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018): light
(short) prefixes enumerate their two-element subsets and use them as join keys, while heavy (long)
prefixes scan the posting lists of their shingles. The boundary between the two is chosen to
minimize the estimated cost.

Candidate pairs are never materialized as rows. Each set is assigned to a bounded-size tile based on
the hub (most central set) of its longest posting list, and each tile is joined within one task. A
second pass completes the result: only sets outside the group of a posting list's hub probe the
other tiles on that list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.llm.columns import nest_row, unnest_row
from faultcast.llm.components import connected_components
from faultcast.llm.groups import hash_partition_id, with_group_facts
from faultcast.llm.shingle_sets import compute_set_profiles
from faultcast.llm.tiles import LINK_SCHEMA, PREFIX_OVERLAP, tile_links
from faultcast.operators.blocks import map_groups
from faultcast.operators.ordered import with_row_number
from faultcast.runtime import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Cost model: prefix lengths to try as the boundary, and posting reads that cost as much as one row.
_CANDIDATE_BOUNDARIES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128)
_READS_PER_ROW = 200
# Fixed per-set overhead, in shingles, used when sizing tiles.
_SET_OVERHEAD = 64


class JaccardJoinResult(NamedTuple):
    """The result of a Jaccard self-join.

    ``documents`` has ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in the
    connected component), plus ``n_links`` if ``every_link`` is set. ``links`` has ``doc_id``,
    ``other_id`` and ``similarity``. It links each document to its representative (the smallest id
    with an identical set), and similar representatives to each other. ``boundary`` is the maximum
    prefix length treated as light.
    """

    documents: DataFrame
    links: DataFrame
    boundary: int


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``n_words``-word shingle sets are at least ``percent`` percent similar.

    ASCII letters are lowercased, and shingles are compared by 64-bit hash. A text shorter than
    ``n_words`` words forms a single shingle. A null text or one without words has an empty set and
    no links. A row with a null id has no links and no component; rows sharing an id are one vertex.

    The number of links can be quadratic, so unless ``every_link`` is set, only enough links to
    connect each component are returned. ``boundary`` overrides the cost model. ``block_bytes``,
    ``fan_out`` and ``tile_shingles`` control task size. None of these affects the components.
    """

    n_words: int = 5
    percent: int = 80
    every_link: bool = False
    boundary: int | None = None
    block_bytes: int = 2**22
    tile_shingles: int = 2**17
    fan_out: int = 512

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "n_words must be positive, and percent above 50 and at most 100"
            )

    def run(self, docs: DataFrame) -> JaccardJoinResult:
        """Run the similarity self-join on ``docs``."""
        task_limits = (self.block_bytes, self.fan_out)
        sets = materialize(
            compute_set_profiles(docs, self.n_words, self.percent, *task_limits)
        )
        valid_sets = sets.where("digest is not null and doc_id is not null")
        by_digest = valid_sets.where(F.size("prefix") >= PREFIX_OVERLAP).groupBy(
            "digest"
        )
        distinct_sets, metrics = materialize_with_metrics(
            by_digest.agg(
                F.min_by(F.struct(*sets.columns), "doc_id").alias("set")
            ).select("set.*"),
            load=F.sum(F.col("size") + _SET_OVERHEAD),
            **{
                f"cost_{boundary}": F.sum(_estimate_cost(boundary))
                for boundary in _CANDIDATE_BOUNDARIES
            },
        )
        best_boundary = min(
            _CANDIDATE_BOUNDARIES, key=lambda boundary: metrics[f"cost_{boundary}"] or 0
        )
        boundary = best_boundary if self.boundary is None else self.boundary
        indexed_sets = distinct_sets.select(
            "doc_id",
            "size",
            "centrality",
            "packed",
            self._entries(boundary).alias("entries"),
        )
        similar_pairs = self._links(
            indexed_sets, n_tiles=math.ceil((metrics["load"] or 1) / self.tile_shingles)
        )

        aggregates = {"other_id": F.min("doc_id"), "n_equal": F.count("*")}
        members = with_group_facts(
            valid_sets["doc_id", "digest"], ["digest"], "doc_id", **aggregates
        )
        duplicate_pairs = members.where("doc_id != other_id").select(
            "doc_id", "other_id"
        )
        components = connected_components(
            _link_to_roots(similar_pairs).union(duplicate_pairs)
        )
        documents = sets.join(components.hint("merge"), "doc_id", "left").selectExpr(
            "doc_id",
            "size as n_shingles",
            "coalesce(component_id, doc_id) as component_id",
        )
        if self.every_link:
            link_counts = _count_links(
                members, similar_pairs.select("doc_id", "other_id").distinct()
            )
            documents = documents.join(link_counts, "doc_id", "left").fillna(
                0, "n_links"
            )
        links = similar_pairs.drop("root").union(
            duplicate_pairs.withColumn("similarity", F.lit(1.0))
        )
        return JaccardJoinResult(documents, links.distinct(), boundary)

    def one_per_group(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component, and all rows with a null id.

        If several rows share that id, the one whose text sorts first is kept.
        """
        duplicate_ids = (
            self.run(docs).documents.where("doc_id != component_id").select("doc_id")
        )
        docs_with_id = nest_row(
            docs.where("doc_id is not null"), doc_id=F.col("doc_id").cast("long")
        )
        representatives = docs_with_id.join(
            duplicate_ids.hint("merge"), "doc_id", "left_anti"
        )
        order = [F.asc_nulls_last("row.text"), F.hash(F.to_json("row"))]
        deduplicated = with_row_number(representatives, ["doc_id"], order).where(
            "rank = 1"
        )
        return unnest_row(deduplicated).union(docs.where("doc_id is null"))

    def _entries(self, boundary: int) -> Column:
        """Build the inverted index entries for a set.

        Every set is indexed by its prefix shingles, but only heavy sets are active on those posting
        lists. Light sets are active on the lists of their subsets, where a single match satisfies
        the required overlap. ``room`` is the maximum size of a partner that can still meet the
        threshold if its second match occurs at that position.
        """

        def build_entry_sql(
            key: str, position: str, weight: int, is_active: str
        ) -> str:
            max_overlap = f"size - n_own - greatest({position} - 1, 0)"
            max_partner_size = (
                f"({max_overlap}) * {100 + self.percent} div {self.percent} - size"
            )
            return f"struct({key} key, {max_partner_size} room, {weight} weight, {is_active} is_active)"

        is_heavy = f"size(prefix) > {boundary}"
        subset_entry = build_entry_sql(
            "xxhash64(earlier, shingle)", "at", PREFIX_OVERLAP, "true"
        )
        subset_lambda = f"(shingle, at) -> transform(slice(prefix, 1, at), earlier -> {subset_entry})"
        return F.expr(
            f"transform(prefix, (shingle, at) -> {build_entry_sql('shingle', 'at', 1, is_heavy)})"
            f" || if({is_heavy}, array(), flatten(transform(prefix, {subset_lambda})))"
        )

    def _links(self, sets: DataFrame, n_tiles: int) -> DataFrame:
        home_tiles = materialize(self._homes(sets, n_tiles))
        tile_members = home_tiles.selectExpr("doc_id", "tile", "true as listed")
        hubs = home_tiles.selectExpr("hub as doc_id", "tile", "false as listed")
        assignments = (
            tile_members.union(hubs)
            .groupBy("doc_id", "tile")
            .agg(F.max("listed").alias("listed"))
        )
        local_links = self._verified(
            assignments.selectExpr(
                "*", "doc_id as group", "true as scans", "0L as part"
            ),
            sets,
        )

        tile_members = home_tiles.selectExpr(
            "doc_id", "size", "tile", "doc_id as group"
        )
        if not self.every_link:
            labeled = tile_members.join(
                connected_components(_link_to_roots(local_links)), "doc_id", "left"
            )
            tile_members = labeled.selectExpr(
                "doc_id", "size", "tile", "nvl(component_id, doc_id) as group"
            )
        probes = materialize(
            self._visits(sets.drop("size", "packed").join(tile_members, "doc_id"))
        )
        probed_members = tile_members.drop("size").join(
            probes.select("tile", "part").distinct(), "tile"
        )
        assignments = probed_members.withColumn("listed", F.lit(True)).unionByName(
            probes.withColumn("listed", F.lit(False))
        )
        return local_links.union(
            self._verified(assignments.withColumn("scans", ~F.col("listed")), sets)
        )

    def _homes(self, sets: DataFrame, n_tiles: int) -> DataFrame:
        """Assign each set with a candidate match a ``tile`` and its longest posting list's ``hub``."""
        postings = _filter_candidate_postings(
            sets.select("doc_id", "size", "centrality", F.inline("entries")),
            "n > 1",
            n=F.count("*"),
            hub=F.max_by("doc_id", F.struct("centrality", "doc_id")),
        )
        longest_list_hub = F.max_by("hub", F.struct("n", "hub")).alias("hub")
        doc_hubs = materialize(
            postings.groupBy("doc_id").agg(
                longest_list_hub, F.max("size").alias("size")
            )
        )
        with_n_parts = with_group_facts(
            doc_hubs, ["hub"], "doc_id", n_parts=self._n_parts()
        )
        tile = (
            hash_partition_id(n_tiles, "hub")
            + hash_partition_id(F.col("n_parts"), "doc_id")
        ) % n_tiles
        return with_n_parts.select("doc_id", "size", "hub", tile.alias("tile"))

    def _visits(self, tile_members: DataFrame) -> DataFrame:
        """Find the other tiles each set must probe, splitting a hot tile's probes into partitions.

        If two sets share a posting list but are in different groups, at least one is outside the
        group of that list's hub, so only sets outside that group need to probe.
        """
        postings = materialize(tile_members).select(
            "doc_id", "size", "centrality", "tile", "group", F.inline("entries")
        )
        unresolved = _filter_candidate_postings(
            postings,
            "is_open",
            is_open=(F.min("tile") != F.max("tile"))
            & (F.min("group") != F.max("group")),
            main=F.max_by("group", F.struct("centrality", "doc_id")),
            n_salts=F.least(
                self._n_parts(),
                F.lit(get_shuffle_partitions(tile_members.sparkSession)),
            ),
        )
        unresolved = materialize(unresolved)
        targets = unresolved.groupBy(
            "key", "n_salts", F.col("tile").alias("target")
        ).agg(
            F.min("size").alias("target_size"),
            F.max("room").alias("target_room"),
            F.when(F.min("group") == F.max("group"), F.min("group")).alias(
                "only_group"
            ),
        )
        targets = targets.selectExpr("*", "explode(sequence(0, n_salts - 1)) as salt")
        salted_postings = unresolved.withColumn(
            "salt", hash_partition_id(F.col("n_salts"), "doc_id")
        )
        candidates = (
            salted_postings.where("group != main")
            .join(targets, ["key", "salt"])
            .where(
                "target != tile and room >= target_size and size <= target_room"
                " and not group <=> only_group"
            )
        )
        probes = materialize(
            candidates.selectExpr(
                "doc_id", "size", "group", "target as tile"
            ).distinct()
        )
        with_n_parts = with_group_facts(
            probes, ["tile"], "doc_id", n_parts=self._n_parts()
        )
        partition_id = hash_partition_id(F.col("n_parts"), "doc_id", "tile")
        return with_n_parts.select(
            "doc_id", "group", "tile", partition_id.alias("part")
        )

    def _verified(self, assignments: DataFrame, sets: DataFrame) -> DataFrame:
        kernel = partial(
            tile_links,
            n_words=self.n_words,
            percent=self.percent,
            every_link=self.every_link,
        )
        tiled_sets = sets.join(assignments.hint("merge"), "doc_id")
        return materialize(
            map_groups(tiled_sets, ["part", "tile"], kernel, LINK_SCHEMA).drop(
                "part", "tile"
            )
        )

    def _n_parts(self) -> Column:
        return F.ceil(F.sum(F.col("size") + _SET_OVERHEAD) / self.tile_shingles)


def _estimate_cost(boundary: int) -> Column:
    """Estimate the cost, in rows, of processing a set with the given boundary."""
    n = F.size("prefix").cast("double")
    light_cost = n * (n - 1) / 2 + F.col("subset_reads") / _READS_PER_ROW
    return F.when(n <= boundary, light_cost).otherwise(
        n + F.col("list_reads") / _READS_PER_ROW
    )


def _filter_candidate_postings(
    postings: DataFrame, having: str, **aggregates: Column
) -> DataFrame:
    """Keep postings on active lists that pass the size filter, adding per-list ``aggregates``."""
    filter_stats = {
        "smallest": F.min("size"),
        "roomiest": F.max("room"),
        "is_read": F.max("is_active"),
    }
    having = f"is_read and {having}"
    with_stats = with_group_facts(
        postings, ["key"], "doc_id", having, **aggregates, **filter_stats
    )
    return with_stats.where("room >= smallest and size <= roomiest").drop(*filter_stats)


def _count_links(members: DataFrame, links: DataFrame) -> DataFrame:
    """Count each document's links, given the links between representatives of identical sets."""
    group_sizes = (
        members.where("doc_id = other_id")
        .selectExpr("doc_id as partner", "n_equal")
        .distinct()
    )
    neighbors = links.selectExpr(
        "stack(2, doc_id, other_id, other_id, doc_id) as (other_id, partner)"
    )
    neighbor_counts = (
        neighbors.join(group_sizes, "partner")
        .groupBy("other_id")
        .agg(F.sum("n_equal").alias("n_other"))
    )
    n_links = F.expr("max(n_equal - 1 + zeroifnull(n_other)) as n_links")
    return (
        members.join(neighbor_counts, "other_id", "left").groupBy("doc_id").agg(n_links)
    )


def _link_to_roots(links: DataFrame) -> DataFrame:
    """Connect both endpoints of each link to their root within the tile, to keep paths short."""
    return links.select(F.explode(F.array("doc_id", "other_id")), "root")
