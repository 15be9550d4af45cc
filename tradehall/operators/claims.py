"""Resolve uniqueness conflicts between requests. Only accepted requests claim a unique value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradehall.operators.blocks import MIN_BIGINT, decide_in_order, walk
from tradehall.operators.joins import aggregate, with_columns, lookup, union
from tradehall.sources.scratch import checkpoint, scratch_table


def flag_duplicate_keys(
    requests: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a `taken` flag, set if an existing row or an earlier `eligible` request has the same key.

    With a single unique key the first eligible request is accepted, so one aggregation is enough.
    """
    claims = requests.selectExpr(
        *keys, "if(eligible, seq, null) as claim", "seq"
    ).unionByName(
        existing.selectExpr(*keys, f"{MIN_BIGINT} as claim", "bigint(null) as seq")
    )
    conflicts = aggregate(
        claims, keys, holder="min(claim)", last_asked="max(seq)"
    ).where("holder < last_asked")
    return lookup(requests, conflicts, keys, holder="holder").selectExpr(
        *requests.columns, "holder < seq as taken"
    )


def grant_claims(requests: DataFrame) -> DataFrame:
    """Return the requests that succeed when evaluated in `seq` order.

    A request acquires every key in its `claims` array, or none if any is already claimed. If
    `needs` is not null, the request also fails unless an earlier one has acquired that key.
    Outcomes can form dependency chains of any length.

    As a fast path, a request is granted if it has no dependency and is the first to claim each of
    its keys, and all competing requests are rejected. Only the rest are evaluated sequentially.
    """
    first_claims = aggregate(
        requests.selectExpr("seq", "explode(claims) as name"), "name", seq="min(seq)"
    )
    with_counts = requests.join(
        aggregate(first_claims, "seq", firsts="count(*)"), "seq"
    )
    pre_granted = with_counts.where("needs is null and firsts = size(claims)")
    pre_granted = checkpoint(
        pre_granted.selectExpr(*requests.columns, "true as granted")
    )
    decided = decide_in_order(
        scratch_table(_remaining_requests(requests, pre_granted)),
        ["seq"],
        _evaluate_claims,
        _remaining_requests,
    )
    return union([pre_granted, *decided]).where("granted").select(requests.columns)


def _with_potential_conflicts(requests: DataFrame) -> DataFrame:
    """Add `doubts`, the keys a request claims or depends on that an earlier block may acquire."""
    first_blocks = aggregate(
        requests.selectExpr("block", "explode(claims) as name"),
        "name",
        first_block="min(block)",
    )
    request_keys = requests.selectExpr(
        "seq", "block", "explode(array_append(claims, needs)) as name"
    )
    conflicts = lookup(
        request_keys, first_blocks, "name", "inner", first_block="first_block"
    ).where("first_block < block")
    conflicts_by_seq = aggregate(conflicts, "seq", doubts="collect_list(name)")
    return with_columns(
        requests.join(conflicts_by_seq, "seq", "left"),
        doubts="coalesce(doubts, array())",
    )


def _evaluate_claims(requests: DataFrame, alone: bool) -> DataFrame:
    requests = (
        with_columns(requests, doubts="cast(array() as array<string>)")
        if alone
        else _with_potential_conflicts(requests)
    )
    return walk(
        requests, ["block"], ["seq"], _make_claim_step, "granted boolean"
    ).where("granted is not null")


def _make_claim_step():
    claimed_keys, unresolved_keys = set(), set()

    def step(claims, needs, doubts):
        unresolved_keys.update(doubts)
        dependency_missing = needs is not None and needs not in claimed_keys
        if not claimed_keys.isdisjoint(claims) or (
            dependency_missing and needs not in unresolved_keys
        ):
            return (False,)
        if dependency_missing or not unresolved_keys.isdisjoint(claims):
            unresolved_keys.update(claims)
            return (None,)
        claimed_keys.update(claims)
        return (True,)

    return step


def _remaining_requests(requests: DataFrame, decided: DataFrame) -> DataFrame:
    """Return undecided requests that conflict with no granted claim, clearing `needs` where satisfied."""
    granted_claims = decided.where("granted").selectExpr(
        "seq as holder", "explode(claims) as name"
    )
    undecided = requests.join(decided, "seq", "left_anti")
    rejected = undecided.selectExpr("seq", "explode(claims) as name").join(
        granted_claims, "name", "left_semi"
    )
    remaining = lookup(
        undecided.join(rejected, "seq", "left_anti"),
        granted_claims,
        {"needs": "name"},
        holder="holder",
    )
    return with_columns(remaining, needs="if(holder < seq, null, needs)").select(
        requests.columns
    )
