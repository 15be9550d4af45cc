"""Test that deletes and renames respect foreign keys and that repairs are idempotent."""

from __future__ import annotations

import pytest

from tests.support.compare import (
    assert_quarantined,
    assert_same_rows,
    assert_same_tables,
)
from tests.support.row_by_row import (
    ReferenceModel,
    key,
    get_row_label,
    parse_request_fields,
)
from tradehall import open_snapshot
from tradehall.operators.renames import RENAMEABLE_TABLES
from tradehall.plans import maintenance
from tradehall.plans.update import update_order_items
from tradehall.reports.audits import blocked_deletes
from tradehall.reports.sales import order_total_reconciliation
from tradehall.schema import FOREIGN_KEYS, TABLES, OnDelete, foreign_keys_to


def classify_deletes(
    model: ReferenceModel, *tables: str
) -> list[tuple[dict, str, int]]:
    results = []
    for request in model.requests("delete", *tables):
        row = model.named(request)
        blocker_count = model.blockers(request["target_table"], row) if row else 0
        results.append(
            (
                request,
                "BLOCKED" if blocker_count else "FREE" if row else "NOT_FOUND",
                blocker_count,
            )
        )
    return results


def get_deletable_rows(model: ReferenceModel, deletes) -> list[tuple[str, dict]]:
    return [
        (r["target_table"], model.named(r))
        for r, status, _ in deletes
        if status == "FREE"
    ]


def test_blocked_deletes(spark, export):
    deletes = classify_deletes(ReferenceModel(export))
    expected = (
        (r["seq"], r["target_table"], status, blocker_count)
        for r, status, blocker_count in deletes
    )
    assert_same_rows(blocked_deletes(spark, export), expected)


def test_delete_with_cascade(spark, export, output):
    model = ReferenceModel(export)
    deletes = classify_deletes(model)
    deletable = get_deletable_rows(model, deletes)
    removed = {
        get_row_label(*cascaded): False
        for target in deletable
        for cascaded in model.cascade(*target)
    }
    removed |= {get_row_label(*target): True for target in deletable}
    for target in deletable:
        model.delete(*target)

    result_df = maintenance.delete_with_cascade(spark, export, output)

    assert_same_rows(
        result_df, ((*label, is_direct) for label, is_direct in removed.items())
    )
    assert_same_tables(spark, output, model)
    assert_quarantined(
        spark, output, model, (r["seq"] for r, status, _ in deletes if status != "FREE")
    )


def test_nullify_references(spark, export, output):
    model = ReferenceModel(export)
    original_model = ReferenceModel(export)
    for target in get_deletable_rows(
        model, classify_deletes(model, "brands", "categories")
    ):
        model.delete(*target)
    expected = [
        (table, row[key_column], old_value)
        for table, key_column, fk_column in (
            ("products", "product_sku", "brand_name"),
            ("categories", "name", "parent_name"),
        )
        for row in model.rows(table)
        if (old_value := original_model.get(table, row[key_column])[fk_column])
        != row[fk_column]
    ]

    assert_same_rows(maintenance.nullify_references(spark, export, output), expected)
    assert_same_tables(spark, output, model)


def count_children(model: ReferenceModel, table: str, row: dict) -> int:
    count = sum(len(model.children(fk, row)) for fk in foreign_keys_to(TABLES[table]))
    for shopper in (
        model.find("shoppers", country_name=row["name"]) if table == "countries" else ()
    ):
        orders = model.find(
            "shop_orders",
            user_email=shopper["email"],
            shipping_country_name=row["name"],
        )
        count += len(orders)
    return count


def test_rename_keys(spark, export, output):
    model = ReferenceModel(export)
    requests = model.requests("rename", *RENAMEABLE_TABLES)
    new_keys = {
        r["seq"]: (parse_request_fields(r) or {}).get(TABLES[r["target_table"]].key[0])
        for r in requests
    }
    latest_by_row = {
        id(model.named(r)): r
        for r in requests
        if new_keys[r["seq"]] is not None and model.named(r)
    }
    expected, requested_keys, accepted = [], set(), []
    for request in requests:
        table = request["target_table"]
        row = model.named(request)
        new_key = new_keys[request["seq"]]
        if new_key is None:
            reason = "UNREADABLE"
        elif not row:
            reason = "NOT_FOUND"
        elif latest_by_row[id(row)] is not request:
            reason = "SUPERSEDED"
        else:
            has_conflict = (model.get(table, new_key) or row) is not row or (
                table,
                key(new_key),
            ) in requested_keys
            reason = "KEY_TAKEN" if has_conflict else None
            requested_keys.add((table, key(new_key)))
        expected.append(
            (
                request["seq"],
                table,
                reason,
                0 if reason else count_children(model, table, row),
            )
        )
        if not reason:
            accepted.append((table, row, {TABLES[table].key[0]: new_key}))
    # Rename parents first, so that an orphan that gains a parent from one rename is not updated by another's cascade.
    for change in sorted(accepted, key=lambda change: list(TABLES).index(change[0])):
        model.change(*change, even_unchanged=True)

    assert_same_rows(maintenance.rename_keys(spark, export, output), expected)
    assert_same_tables(spark, output, model)
    assert_quarantined(
        spark, output, model, (seq for seq, _, reason, _ in expected if reason)
    )


@pytest.mark.parametrize(
    "repair", [maintenance.repair_order_totals, maintenance.repair_total_sold]
)
def test_repair_is_idempotent(spark, unruly, output, repair):
    assert not repair(spark, unruly, output).isEmpty()
    assert repair(spark, output).isEmpty()


def test_in_place_repair_detects_changes_since_last_run(spark, unruly, output):
    repair = maintenance.repair_order_totals
    repair(spark, unruly, output)
    assert repair(spark, output, output).isEmpty()
    update_order_items(spark, output, output, f"{unruly}/change_feed.parquet")
    assert not repair(spark, output, output).isEmpty()
    assert repair(spark, output, output).isEmpty()
    totals_df = order_total_reconciliation(spark, output)
    assert dict(totals_df.dtypes)["total_amount"] == "decimal(12,2)"
    assert totals_df.where("calc_total != total_amount").isEmpty()


def test_repair_references(spark, export, output):
    model = ReferenceModel(export)
    affected = []
    removed = []

    def find_orphans(*policies: OnDelete) -> dict[tuple, tuple]:
        foreign_keys = (fk for fk in FOREIGN_KEYS if fk.on_delete in policies)
        pairs = (
            (fk, row)
            for fk in foreign_keys
            for row in model.rows(fk.child.name)
            if model.is_orphan(fk, row)
        )
        return {get_row_label(fk.child.name, row): (fk, row) for fk, row in pairs}

    while orphans := find_orphans(OnDelete.CASCADE, OnDelete.RESTRICT):
        affected += [(*label, "removed", not removed) for label in orphans]
        for fk, row in orphans.values():
            model.remove(fk.child.name, row)
            removed.append({"table_name": fk.child.name} | row)
    for label, (fk, row) in find_orphans(OnDelete.SET_NULL).items():
        affected.append((*label, "nulled", True))
        model.change(fk.child.name, row, {fk.column: None})

    assert_same_rows(maintenance.repair_references(spark, export, output), affected)
    assert_same_tables(spark, output, model)
    quarantine_df = open_snapshot(spark, output).read("quarantine").drop("direct")
    assert_same_rows(
        quarantine_df,
        ([row.get(column) for column in quarantine_df.columns] for row in removed),
    )
