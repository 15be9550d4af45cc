"""Compute exact link counts and clusters from LSH buckets without materializing all pairs.

1. Exact duplicates are collapsed into one *original*.
2. Originals that share buckets, directly or transitively, form a candidate *group*. Every link the
   index can find lies within a group, and most groups have two members.
3. In a multi-block group, a shingle unique to one member cannot match anything. Members with too
   many unique shingles cannot be linked and are pruned. Members that differ only in those shingles
   are interchangeable and are represented by one *leader*. This keeps the cost linear for pages
   that share boilerplate or are generated from the same template.
4. Groups that are still large are split by prefix filtering on rare shingles. In a large subgroup,
   the members guaranteed to be pairwise similar form its *core* (see `crowds`). If links are not
   counted, the core is the largest cluster found by an initial linear pass.
5. Groups are partitioned into blocks of bounded size. Each task takes two blocks, at most one from
   the core, verifies the index's candidate pairs, and returns one row per linked member.

Shingles are compared by their 64-bit hashes. A very large group of texts with similarities near the
threshold can still require many block pairs, which are distributed across all executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradehall.llm.corpus import prepare_texts, map_column
from tradehall.llm.crowds import find_core_members, prefix_filter_buckets
from tradehall.llm.ragged import Ragged, matrix_to_ragged
from tradehall.llm.words import distinct, mix64, shingles, word_hashes
from tradehall.operators.components import connected_components
from tradehall.operators.joins import (
    aggregate,
    with_columns,
    lookup,
    repartition_for_fanout,
    union,
)
from tradehall.sources.scratch import scratch_table

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

BLOCK_SHINGLES = 1 << 19
# Added to each member's shingle count when sizing blocks, which also bounds the members per block.
_MEMBER_OVERHEAD = 1024
# Up to this many blocks, an all-pairs comparison is cheaper than trying to prune candidates.
_MAX_SMALL_GROUP_BLOCKS = 3


class LSHIndex(Protocol):
    """Multi-table locality-sensitive hashing index. Results have one row per set and one column per table."""

    def buckets(self, sets: Ragged) -> np.ndarray:
        """Return 64-bit bucket keys. Every possible candidate pair shares at least one key."""

    def probes(self, sets: Ragged) -> Iterator[np.ndarray]:
        """Yield progressively wider probes. Two sets are a candidate pair if they match in any column."""


def cluster_similar_documents(
    docs: DataFrame,
    index: LSHIndex,
    threshold: float,
    words: int,
    count_links: bool = True,
) -> DataFrame:
    """Return `class_id`, the smallest ID in the cluster, for each `doc_id`, plus `n_links` if `count_links` is set.

    Two documents are linked if their sets of `words`-grams have a Jaccard similarity of at least
    `threshold`. Null and empty texts link only to each other, and long texts are not truncated.
    Duplicate rows are counted once, rows with a null `doc_id` are dropped, and extra columns are
    ignored. Empty input returns an empty result.
    """

    def compute_sketches(texts: pa.Array) -> list[pa.Array]:
        ngrams = shingles(word_hashes(texts), words)
        hash_sums = [
            np.add.reduceat(hashes, ngrams.offsets[:-1])
            for hashes in (ngrams.values, mix64(ngrams.values))
        ]
        return [
            matrix_to_ragged(np.column_stack(hash_sums)).to_binary(),
            matrix_to_ragged(index.buckets(ngrams)).to_lists(),
        ]

    def compute_shingle_sets(texts: pa.Array) -> list:
        sets = distinct(shingles(word_hashes(texts), words))
        return [
            sets.to_lists(),
            sets.lengths,
            np.bitwise_xor.reduceat(sets.values, sets.offsets[:-1]).view(np.int64),
        ]

    def find_core(large_group_members: DataFrame) -> DataFrame:
        if count_links:
            return find_core_members(
                _with_shingles(large_group_members, sets), threshold
            )
        return _find_largest_clusters(large_group_members, sets, index, threshold)

    texts = prepare_texts(docs)
    sketches = scratch_table(
        map_column(texts, compute_sketches, "content binary, buckets array<bigint>")
    )
    content_groups = aggregate(
        sketches, "content", original="min(doc_id)", copies="count(*)"
    )
    members = lookup(
        sketches, content_groups, "content", original="original", copies="copies"
    )
    members = scratch_table(members.select("doc_id", "original", "copies"))

    originals = members.where("doc_id = original").select("doc_id", "copies")
    candidates = _find_candidate_groups(
        sketches.join(originals, "doc_id", "left_semi")
    ).join(originals, "doc_id")
    sets = scratch_table(
        map_column(
            texts.join(candidates, "doc_id"),
            compute_shingle_sets,
            "shingles array<bigint>, size bigint, digest bigint",
        )
    )
    leader_assignments = scratch_table(_assign_leaders(sets, threshold))
    leaders = _split_large_groups(
        leader_assignments.where("doc_id = leader"), sets, threshold, find_core
    )
    verified = scratch_table(
        union(
            [
                _verify_candidates(leaders, sets, index, threshold),
                _links_within_cores(leaders),
            ]
        )
    )

    clustered_originals = lookup(
        leader_assignments,
        _assign_clusters(verified),
        {"leader": "doc_id"},
        class_id="class_id",
        links="links",
    )
    clustered_docs = lookup(
        members,
        clustered_originals,
        {"original": "doc_id"},
        class_id="coalesce(class_id, if(alike, leader, null))",
        links="coalesce(links, 0) + if(alike, weight - copies, 0)",
    )
    count_exprs = ["copies - 1 + coalesce(links, 0) as n_links"] if count_links else []
    return clustered_docs.selectExpr(
        "doc_id", "coalesce(class_id, original) as class_id", *count_exprs
    )


def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Assign a `group_id` to each `doc_id` that shares a bucket.

    Each bucket is modeled as a star graph centered on its smallest `doc_id`.
    """
    bucket_members = sketches.selectExpr("doc_id as a", "explode(buckets) as bucket")
    shared_buckets = aggregate(
        bucket_members, "bucket", first="min(a)", size="count(*)"
    ).where("size > 1")
    edges = (
        lookup(bucket_members, shared_buckets, "bucket", "inner", b="first")
        .where("a != b")
        .select("a", "b")
        .distinct()
    )
    return connected_components(edges).selectExpr(
        "node as doc_id", "component as group_id"
    )


def _block_count_expr() -> str:
    return f"least(ceil(sum(size + {_MEMBER_OVERHEAD}) / {BLOCK_SHINGLES}), count(*))"


def _assign_leaders(sets: DataFrame, threshold: float) -> DataFrame:
    """Prune originals that cannot be linked and assign a representative `leader` to the rest.

    `weight` is the number of documents the leader represents, and `alike` indicates whether they
    are linked to each other.
    """
    multi_block_groups = scratch_table(
        aggregate(sets, "group_id", blocks=_block_count_expr()).where("blocks > 1")
    )
    postings = sets.join(multi_block_groups, "group_id", "left_semi").selectExpr(
        "group_id", "doc_id", "explode(shingles) as shingle"
    )
    doc_freqs = aggregate(
        postings, ["group_id", "shingle"], holders="count(*)", doc_id="min(doc_id)"
    )
    unique_shingle_stats = aggregate(
        doc_freqs.where("holders = 1"),
        "doc_id",
        private="count(*)",
        hidden="bit_xor(shingle)",
    )

    candidates = with_columns(
        sets.drop("shingles").join(unique_shingle_stats, "doc_id", "left"),
        shared="size - coalesce(private, 0)",
        digest="digest ^ coalesce(hidden, 0)",
    ).where(f"shared / size >= {threshold}D")
    leader_keys = ["group_id", "size", "shared", "digest"]
    leaders = aggregate(
        candidates, leader_keys, leader="min(doc_id)", weight="sum(copies)"
    )
    is_similar_expr = f"shared / (2 * size - shared) >= {threshold}D"
    return lookup(
        candidates,
        leaders,
        leader_keys,
        leader="leader",
        weight="weight",
        alike=is_similar_expr,
    ).drop("shared", "digest")


def _with_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    return members.join(sets.select("doc_id", "shingles"), "doc_id")


def _find_large_groups(leaders: DataFrame) -> DataFrame:
    return aggregate(leaders, "group_id", blocks=_block_count_expr()).where(
        f"blocks > {_MAX_SMALL_GROUP_BLOCKS}"
    )


def _split_large_groups(
    leaders: DataFrame,
    sets: DataFrame,
    threshold: float,
    find_core: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split large groups without separating linked leaders, and add an `in_core` flag."""
    large_groups = scratch_table(_find_large_groups(leaders))
    if large_groups.isEmpty():
        return with_columns(leaders, in_core="false")
    large_group_members = lookup(leaders, large_groups, "group_id", "inner")
    subgroups = _find_candidate_groups(
        prefix_filter_buckets(_with_shingles(large_group_members, sets), threshold)
    )
    small_group_members = leaders.join(large_groups, "group_id", "left_anti")
    leaders = scratch_table(
        union(
            [
                small_group_members,
                large_group_members.drop("group_id").join(subgroups, "doc_id"),
            ]
        )
    )

    large_group_members = scratch_table(
        lookup(leaders, _find_large_groups(leaders), "group_id", "inner")
    )
    if large_group_members.isEmpty():
        return with_columns(leaders, in_core="false")
    return scratch_table(
        lookup(
            leaders, find_core(large_group_members), "doc_id", in_core="true"
        ).fillna(False, "in_core")
    )


def _find_largest_clusters(
    members: DataFrame, sets: DataFrame, index: LSHIndex, threshold: float
) -> DataFrame:
    """Return the `doc_id`s in each group's largest cluster, estimated by comparing all members with one block."""
    with_block_counts = lookup(
        members, _find_large_groups(members), "group_id", blocks="blocks"
    )
    with_provisional_core = with_columns(
        with_block_counts, in_core="pmod(xxhash64(group_id, doc_id), blocks) > 0"
    ).drop("blocks")
    clusters = _assign_clusters(
        scratch_table(_verify_candidates(with_provisional_core, sets, index, threshold))
    )
    clustered = scratch_table(
        members.join(clusters, "doc_id").select("group_id", "class_id", "doc_id")
    )
    cluster_sizes = aggregate(clustered, ["group_id", "class_id"], members="count(*)")
    largest_clusters = aggregate(
        cluster_sizes,
        "group_id",
        class_id="max_by(class_id, struct(members, class_id))",
    )
    return lookup(clustered, largest_clusters, "class_id", "inner").select("doc_id")


def _links_within_cores(leaders: DataFrame) -> DataFrame:
    """Treat each core as a clique and return its links in the output schema of `_verify_candidates`."""
    members = leaders.where("in_core")
    cores = aggregate(members, "group_id", root="min(doc_id)", total="sum(weight)")
    linked = lookup(members, cores, "group_id", root="root", total="total").where(
        "total > weight"
    )
    return linked.selectExpr("doc_id", "root", "total - weight as links")


def _in_block_pairs(leaders: DataFrame, sets: DataFrame) -> DataFrame:
    """Replicate each member to every (`low`, `high`) block pair it belongs to. Core blocks are numbered last."""
    block_counts = aggregate(
        leaders, ["group_id", "in_core"], blocks=_block_count_expr(), members="count(*)"
    )
    group_sizes = aggregate(
        block_counts,
        "group_id",
        blocks="sum(blocks)",
        fringe="sum(if(in_core, 0, blocks))",
        members="sum(members)",
    ).where("members > 1 and fringe > 0")
    block_assignments = with_columns(
        lookup(
            leaders, group_sizes, "group_id", "inner", blocks="blocks", fringe="fringe"
        ),
        block="if(in_core, fringe, 0) + pmod(xxhash64(doc_id), if(in_core, blocks - fringe, fringe))",
    )
    other_blocks_expr = "explode(sequence(0, if(in_core, fringe, blocks) - 1)) as other"
    replicated = _with_shingles(block_assignments, sets).selectExpr(
        "group_id", "block", "doc_id", "weight", "shingles", other_blocks_expr
    )
    return with_columns(
        replicated, low="least(block, other)", high="greatest(block, other)"
    )


def _verify_candidates(
    leaders: DataFrame, sets: DataFrame, index: LSHIndex, threshold: float
) -> DataFrame:
    """Return the weighted `links` count and component `root` for each linked `doc_id` in each block pair."""
    replicated = _in_block_pairs(leaders, sets)

    def verify_block_pair(members: pa.Table) -> pa.Table:
        return _verify_blocks(members.sort_by("block"), index, threshold)

    keys = ("group_id", "low", "high")
    return (
        repartition_for_fanout(replicated, *keys)
        .groupBy(*keys)
        .applyInArrow(verify_block_pair, "doc_id bigint, root bigint, links bigint")
    )


def _assign_clusters(verified: DataFrame) -> DataFrame:
    """Return the `class_id` and total `links` for each linked leader, keyed by `doc_id`."""
    components = connected_components(
        verified.where("doc_id != root").selectExpr("doc_id as a", "root as b")
    )
    cluster_ids = lookup(
        components,
        aggregate(components, "component", first="min(node)"),
        "component",
        class_id="first",
    )
    return lookup(
        aggregate(verified, "doc_id", links="sum(links)"),
        cluster_ids,
        {"doc_id": "node"},
        class_id="class_id",
    )


def _verify_blocks(members: pa.Table, index: LSHIndex, threshold: float) -> pa.Table:
    """Find the links within one block or between two blocks."""
    doc_ids, weights, blocks = (
        members[name].to_numpy() for name in ("doc_id", "weight", "block")
    )
    sets = Ragged.of_lists(members["shingles"].combine_chunks())
    low_indices, high_indices = (
        np.flatnonzero(blocks == members[side][0].as_py()) for side in ("low", "high")
    )

    pair_mask = low_indices[:, None] < high_indices
    no_collision = pair_mask.copy()
    for probe_keys in index.probes(sets):
        no_collision &= (probe_keys[low_indices, None] != probe_keys[high_indices]).all(
            axis=2
        )
        if not no_collision.any():
            break
    rows, columns = np.nonzero(pair_mask & ~no_collision)
    left = low_indices[rows]
    right = high_indices[columns]

    overlap = intersection_sizes(sets, left, right)
    is_similar = (
        overlap / (sets.lengths[left] + sets.lengths[right] - overlap) >= threshold
    )
    left, right = left[is_similar], right[is_similar]
    link_counts = np.zeros(len(sets), np.int64)
    np.add.at(link_counts, left, weights[right])
    np.add.at(link_counts, right, weights[left])
    linked_indices = np.flatnonzero(link_counts)
    roots = _find_component_roots(len(sets), left, right)[linked_indices]
    return pa.table(
        {
            "doc_id": doc_ids[linked_indices],
            "root": doc_ids[roots],
            "links": link_counts[linked_indices],
        }
    )


def intersection_sizes(sets: Ragged, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of rows, using bitmaps of values that occur more than once."""
    _, value_ids, value_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = value_counts[value_ids] > 1
    bit_pos = (np.cumsum(value_counts > 1) - 1)[value_ids[is_shared]]
    bitmaps = np.zeros((bit_pos.max(initial=0) // 64 + 1, len(sets)), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        bit_pos // 64 * len(sets) + sets.rows[is_shared],
        np.uint64(1) << (bit_pos % 64).view(np.uint64),
    )

    overlap = np.zeros(len(left), np.int64)
    for words in bitmaps:
        overlap += np.bitwise_count(words[left] & words[right])
    return overlap


def _find_component_roots(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of the `count` nodes with the smallest node in its connected component."""
    roots = np.arange(count)
    while (roots[left] != roots[right]).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
