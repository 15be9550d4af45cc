"""Two exact optimizations for groups of texts that are too large for blockwise comparison.

Such groups arise in two ways. When a common passage links unrelated clusters of near-duplicates,
`prefix_filter_buckets` separates them. When one text has many slightly modified copies,
`find_core_members` proves most of them similar without any pairwise comparison.

`members` has the columns `group_id`, `doc_id`, `shingles` (distinct) and `size` (shingle count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradehall.operators.joins import aggregate, with_columns, lookup
from tradehall.sources.scratch import scratch_table

_SHINGLE_KEYS = ["group_id", "shingle"]


def prefix_filter_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign `buckets` to each `doc_id` so that any two similar members of a group share a bucket.

    Implements the prefix filter (Chaudhuri, Ganti and Kaushik, 2006). Similar members share at least
    a `threshold` fraction of their shingles. With shingles ranked by descending frequency, the
    rarest shared one therefore has a relative rank of at least `threshold` in both members.
    """
    doc_shingles = _explode_shingles(members)
    shared_shingles = scratch_table(
        aggregate(doc_shingles, _SHINGLE_KEYS, holders="count(*)").where("holders > 1")
    )
    ranked = with_columns(
        lookup(
            doc_shingles, shared_shingles, _SHINGLE_KEYS, "inner", holders="holders"
        ),
        rank="row_number() over (partition by doc_id order by holders desc, shingle)",
    )
    rare_shingles = ranked.where(f"rank / size >= {threshold}D")
    return scratch_table(
        aggregate(
            rare_shingles, "doc_id", buckets="collect_list(xxhash64(group_id, shingle))"
        )
    )


def find_core_members(members: DataFrame, threshold: float) -> DataFrame:
    """Return the `doc_id` of members close enough to their group's consensus to be pairwise similar.

    The consensus is the set of shingles found in a majority of members. Two members with `a` and `b`
    of its `c` shingles share at least `a + b - c`. If each meets the threshold under this bound
    against a member with identical counts, the two also meet it against each other.
    """
    doc_shingles = _explode_shingles(members)
    group_sizes = aggregate(members, "group_id", members="count(*)")
    shingle_counts = lookup(
        aggregate(doc_shingles, _SHINGLE_KEYS, holders="count(*)"),
        group_sizes,
        "group_id",
        members="members",
    )
    consensus = scratch_table(
        shingle_counts.where("2 * holders > members").select(_SHINGLE_KEYS)
    )

    overlaps = aggregate(
        lookup(doc_shingles, consensus, _SHINGLE_KEYS, "inner"),
        ["group_id", "doc_id", "size"],
        agreed="count(*)",
    )
    overlaps = lookup(
        overlaps,
        aggregate(consensus, "group_id", size="count(*)"),
        "group_id",
        consensus="size",
    )
    lower_bounds = with_columns(overlaps, common="2 * agreed - consensus")
    return lower_bounds.where(f"common / (2 * size - common) >= {threshold}D").select(
        "doc_id"
    )


def _explode_shingles(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "group_id", "doc_id", "size", "explode(shingles) as shingle"
    )
