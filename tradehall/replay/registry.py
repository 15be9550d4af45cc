"""Track key ownership over time as inserts claim keys, deletes release them and renames move them.

A request that shares no key with another is evaluated with a plain SQL expression.
The rest are split into consecutive blocks that run in parallel. A request is deferred to the next pass
only if it shares a key whose holder may change with an earlier block, or with a deferred request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradehall.operators.blocks import decide_in_order, walk
from tradehall.operators.joins import aggregate, with_columns, lookup, union
from tradehall.sources.scratch import scratch_table

_NAMES = ("first", "second")
_HOLDER_TYPE = "struct<entity: string, expires: bigint>"
_OUTPUTS = (
    "applied boolean, first_holder string, second_holder string, "
    f"first_after {_HOLDER_TYPE}, second_after {_HOLDER_TYPE}"
)


def register(requests: DataFrame, stored_holders: DataFrame) -> DataFrame:
    """Evaluate requests in `seq` order, returning the prior holders of their keys and an `applied` flag.

    `stored_holders` maps each key (`name`) to its holder (`tenant`): an `entity` and the `seq` at
    which it `expires` through a cascade. A request has an `action` on the keys `first` and `second`,
    which is applied only if the request is `allowed`:

    - `claim` assigns both keys to the request's `tenant`, if both are free;
    - `attach` assigns it the first key, if that is free and the second is held;
    - `move` moves the first key's holder to the second key, unless another entity holds it;
    - `free` releases the first key.

    A null `second` imposes no condition.
    """
    for name in _NAMES:
        requests = lookup(
            requests, stored_holders, {name: "name"}, **{f"{name}_before": "tenant"}
        )
    columns = ("seq", "applied", "first_holder", "second_holder")
    requests = scratch_table(_with_conflict_flag(requests))
    decided = decide_in_order(
        requests.where("has_rival").drop("has_rival"),
        ["seq"],
        _evaluate_requests,
        _remaining_requests,
    )
    return union(
        [_evaluate_against_stored_holders(requests.where("not has_rival")), *decided]
    ).select(*columns)


def _with_conflict_flag(requests: DataFrame) -> DataFrame:
    """Add `has_rival`, which is true if another request references one of the same keys."""
    key_references = requests.selectExpr("seq", "explode(array(first, second)) as name")
    shared_keys = aggregate(
        key_references, "name", is_shared="min(seq) < max(seq)"
    ).where("is_shared")
    for name in _NAMES:
        requests = lookup(
            requests, shared_keys, {name: "name"}, **{f"{name}_shared": "true"}
        )
    flagged = with_columns(
        requests, has_rival="coalesce(first_shared, second_shared, false)"
    )
    return flagged.drop("first_shared", "second_shared")


def _evaluate_against_stored_holders(requests: DataFrame) -> DataFrame:
    holder_exprs = {
        f"{name}_holder": f"if(seq <= {name}_before.expires, {name}_before.entity, null)"
        for name in _NAMES
    }
    can_apply_sql = """
        case action
            when 'claim' then first_holder is null and second_holder is null
            when 'attach' then first_holder is null and (second_holder is not null or second is null)
            when 'move' then first_holder is not null and (second_holder is null or first_before = second_before)
            else first_holder is not null
        end"""
    return with_columns(
        with_columns(requests, **holder_exprs),
        applied=f"(allowed and {can_apply_sql}) is true",
    )


def _remaining_requests(requests: DataFrame, decided: DataFrame) -> DataFrame:
    """Return the undecided requests, with their key holders updated from the decided ones."""
    writes = decided.where("applied").selectExpr(
        "seq", "stack(2, first, first_after, second, second_after) as (name, tenant)"
    )
    latest_writes = aggregate(writes, "name", written="array(max_by(tenant, seq))")
    pending = requests.join(decided, "seq", "left_anti")
    for name in _NAMES:
        pending = lookup(pending, latest_writes, {name: "name"}, written="written")
        holder_update = {
            f"{name}_before": f"if(written is null, {name}_before, written[0])"
        }
        pending = with_columns(pending, **holder_update).drop("written")
    return pending


def _with_potential_conflicts(requests: DataFrame) -> DataFrame:
    """Flag the keys that an earlier block also references, unless their holder cannot change yet."""
    is_held = "coalesce(seq <= {0}_before.expires, false)"
    key_references = requests.selectExpr(
        "block",
        f"""stack(2, first, allowed and {is_held.format("first")} = (action in ('move', 'free')),
                     second, allowed and not {is_held.format("second")} and action != 'attach')
            as (name, may_change)""",
    )
    changeable_keys = aggregate(
        key_references.where("name is not null"),
        "name",
        first_asked="min(block)",
        first_changed="min(block) filter (where may_change)",
    ).where("first_changed is not null")
    for name in _NAMES:
        first_conflict_block = {
            f"{name}_doubt": "greatest(first_asked + 1, first_changed)"
        }
        requests = lookup(
            requests, changeable_keys, {name: "name"}, **first_conflict_block
        )
    return with_columns(
        requests, **{f"{name}_doubt": f"{name}_doubt <= block" for name in _NAMES}
    )


def _evaluate_requests(requests: DataFrame, alone: bool) -> DataFrame:
    flagged = (
        with_columns(requests, first_doubt="false", second_doubt="false")
        if alone
        else _with_potential_conflicts(requests)
    )
    return walk(flagged, ["block"], ["seq"], _make_registration_step, _OUTPUTS).where(
        "applied is not null"
    )


def _make_registration_step():
    holders, deferred_keys = {}, set()

    def get_holder(key, initial_holder, seq):
        holder = holders.get(key, initial_holder)
        return (
            holder if key is not None and holder and seq <= holder["expires"] else None
        )

    def step(
        seq,
        action,
        allowed,
        tenant,
        first,
        first_before,
        first_doubt,
        second,
        second_before,
        second_doubt,
    ):
        keys = {first, second} - {None}
        if first_doubt or second_doubt or not deferred_keys.isdisjoint(keys):
            deferred_keys.update(keys)
            return None, None, None, None, None
        first_holder = get_holder(first, first_before, seq)
        second_holder = get_holder(second, second_before, seq)
        match action:
            case "claim":
                can_apply = not first_holder and not second_holder
                new_holders = (tenant, tenant)
            case "attach":
                can_apply = not first_holder and (second_holder or second is None)
                new_holders = (tenant, second_holder)
            case "move":
                can_apply = first_holder and second_holder in (None, first_holder)
                new_holders = (second_holder, first_holder)
            case _:
                can_apply = first_holder
                new_holders = (None, None)
        applied = bool(allowed and can_apply)
        if applied:
            holders[first], holders[second] = new_holders
        return (
            applied,
            first_holder and first_holder["entity"],
            second_holder and second_holder["entity"],
            *new_holders,
        )

    return step
