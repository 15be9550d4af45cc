"""Test that replaying a mixed change feed matches applying its requests sequentially."""

from __future__ import annotations

import random
import re
from collections.abc import Callable
from itertools import product

import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.exports import FEEDS, read_export, write_export
from tests.support.row_by_row import (
    ReferenceModel,
    key,
    build_insert_row,
    parse_request_fields,
)
from tradehall.replay import registry
from tradehall.schema import FOREIGN_KEYS, TABLES, foreign_keys_to

MAX_SEQ = 2**63 - 1


def apply_in_order(
    model: ReferenceModel, should_apply: Callable[[dict], bool] = bool
) -> dict[int, str | None]:
    """Apply the feed sequentially and map each seq to its rejection reason, or None if accepted.

    `should_apply` is evaluated just before each request; skipped requests are omitted from the result.
    """
    reserved_keys = {
        (fk.parent.name, key(row[fk.column]))
        for fk in FOREIGN_KEYS
        for row in (model.rows(fk.child.name) if fk.column in fk.child.key else ())
        if model.is_orphan(fk, row)
    }

    def apply_rename(request: dict) -> str | None:
        table = request["target_table"]
        row = model.named(request)
        [column] = TABLES[table].key
        new_name = (parse_request_fields(request) or {}).get(column)
        if new_name is None or not row:
            return "UNREADABLE" if new_name is None else "NOT_FOUND"
        if (model.get(table, new_name) or row) is not row or (
            table,
            key(new_name),
        ) in reserved_keys:
            return "KEY_TAKEN"
        model.change(table, row, {column: new_name})
        return None

    def apply_request(request: dict) -> str | None:
        table = TABLES.get(request["target_table"])
        match request["op"] if table else None:
            case "insert":
                return model.insert(request)[0]
            case "upsert" if table.name == "fx_rates":
                rejection_reason = (
                    "REQUIRED_NULL" if build_insert_row(request) else "UNREADABLE"
                )
                return rejection_reason if model.upsert(request) is None else None
            case "update" if table.key:
                return model.edit(request)
            case "delete" if table.key:
                return model.try_delete(request)
            case "rename" if foreign_keys_to(table):
                return apply_rename(request)
        return "UNSUPPORTED"

    return {
        request["seq"]: apply_request(request)
        for request in model.feed
        if should_apply(request)
    }


def write_export_with_renames(export: str, output_dir) -> str:
    """Copy the export, merging both feeds and adding four renames of each parent table's first row."""
    tables = read_export(export)
    requests = [
        r | {"seq": 4 * r["seq"] + n}
        for n, feed in enumerate(FEEDS)
        for r in tables[feed]
    ]
    min_seq, max_seq = (
        agg(request["seq"] for request in requests) // 4 for agg in (min, max)
    )
    for table_index, table in enumerate(
        table for table in TABLES.values() if foreign_keys_to(table)
    ):
        [column] = table.key
        names = [
            tables[table.name][0][column],
            *(f"n{n}.{table_index}@example.com" for n in range(4)),
        ]
        for step in range(1, len(names)):
            seq = (
                4 * (min_seq + (max_seq - min_seq) * (step - 1) // 4 + table_index) + 2
            )
            old_name_pattern = re.compile(
                rf"(?<![\w-]){re.escape(names[step - 1])}(?!\w)", re.IGNORECASE
            )
            for request in (
                request
                for request in requests
                if request["seq"] > seq and request["seq"] % 7
            ):
                for field in ("row_key", "row_key2", "payload"):
                    request[field] = request[field] and old_name_pattern.sub(
                        names[step], request[field]
                    )
            rename_request = made_up.request(
                "rename", table.name, names[step - 1], **{column: names[step]}
            )
            requests.append(rename_request | {"seq": seq, "sent_at": made_up.START})
    return write_export(output_dir, **tables | {"change_feed": requests})


def drop_mispredicted_deletes(export: str) -> str:
    """Drop deletes whose outcome is mispredicted from the initial child rows, as each may add a replay pass."""
    initial_state = ReferenceModel(export)
    model = ReferenceModel(export)

    def is_blocked(state: ReferenceModel, request: dict) -> bool:
        return bool(
            (row := state.named(request))
            and state.blockers(request["target_table"], row)
        )

    def should_apply(request: dict) -> bool:
        is_matched_delete = request["op"] == "delete" and model.named(request)
        return not is_matched_delete or is_blocked(
            initial_state, request
        ) == is_blocked(model, request)

    results_by_seq = apply_in_order(model, should_apply)
    feed = [request for request in model.feed if request["seq"] in results_by_seq]
    return write_export(export, **read_export(export) | {"change_feed": feed})


def test_registry_matches_dict_reference(spark, any_block_size):
    rng = random.Random(11)
    names = ["hot"] * 12 + [f"n{i}" for i in range(60)]
    initial_owners = {
        name: (name, rng.choice([MAX_SEQ, MAX_SEQ, 90])) for name in names[::2]
    }
    requests = []
    for seq in range(260):
        action = rng.choice(["claim", "attach", "attach", "move", "free"])
        first = rng.choice(names)
        allowed = rng.random() < 0.8
        second = (
            rng.choice(names)
            if action == "move" or (action != "free" and seq % 2)
            else None
        )
        owner = (f"row {seq}", rng.choice([MAX_SEQ, MAX_SEQ, seq + 30]))
        requests.append((seq, action, first, second, allowed, owner))
    assert_registered(spark, requests, initial_owners)


def test_non_conflicting_requests_skip_sequential_processing(
    spark, any_block_size, monkeypatch
):
    monkeypatch.delattr(registry, "walk")
    expiries = (None, -1, MAX_SEQ)
    initial_owners = {}
    requests = []
    cases = product(
        ("claim", "attach", "move", "free"),
        (None, "a", "b"),
        (True, False, None),
        expiries,
        expiries,
    )
    for seq, (action, second, allowed, *expiry_pair) in enumerate(cases):
        initial_owners |= {
            f"{name}{seq}": (f"{name}{seq}", exp)
            for name, exp in zip("ab", expiry_pair)
            if exp
        }
        requests.append(
            (
                seq,
                action,
                f"a{seq}",
                second and f"{second}{seq}",
                allowed,
                (f"row {seq}", MAX_SEQ),
            )
        )
    assert_registered(spark, requests, initial_owners)


def assert_registered(
    spark, requests: list[tuple], initial_owners: dict[str, tuple]
) -> None:
    owners, expected = dict(initial_owners), []
    for seq, action, first, second, allowed, new_owner in requests:
        owners = {name: owner for name, owner in owners.items() if owner[1] >= seq}
        first_owner = owners.get(first)
        second_owner = owners.get(second)
        preconditions = {
            "claim": not first_owner and not second_owner,
            "attach": not first_owner and (second_owner or not second),
            "move": first_owner and second_owner in (None, first_owner),
            "free": first_owner,
        }
        applied = bool(allowed and preconditions[action])
        expected.append(
            (
                seq,
                applied,
                first_owner and first_owner[0],
                second_owner and second_owner[0],
            )
        )
        if applied and action in ("claim", "attach"):
            owners |= dict.fromkeys(
                {first, second if action == "claim" else first} - {None}, new_owner
            )
        elif applied and second_owner is None:
            del owners[first]
            owners |= {second: first_owner} if action == "move" and second else {}

    owner_field = "tenant struct<entity: string, expires: bigint>"
    schema = f"seq long, action string, first string, second string, allowed boolean, {owner_field}"
    result_df = registry.register(
        spark.createDataFrame(requests, schema),
        spark.createDataFrame(
            list(initial_owners.items()), f"name string, {owner_field}"
        ),
    )

    assert_same_rows(result_df, expected)
