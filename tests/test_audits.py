"""Test that the audits match row-by-row validation of stored rows and feed requests."""

from __future__ import annotations

from collections import defaultdict

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.exports import write_export
from tests.support.row_by_row import (
    ReferenceModel,
    is_digits,
    key,
    get_row_label,
    parse_payload,
    parse_phones,
    parse_value,
    parse_request_fields,
)
from tests.support.task_log import logged_tasks
from tradehall.reports import audits
from tradehall.schema import FOREIGN_KEYS, TABLES

AUDITED_REASONS = {
    "shoppers": {"UNDERAGE", "EMAIL_INVALID", "PHONE_INVALID"},
    "product_variants": {"PRICE_NOT_POSITIVE", "STOCK_NEGATIVE"},
    "shop_orders": {"ADDRESS_INCOMPLETE", "BUYER_UNDERAGE"},
    "order_items": {
        "TAX_OUT_OF_RANGE",
        "SOLD_BEFORE_CREATED",
        "SOLD_BEFORE_REGISTERED",
    },
    "shipments": {"SHIPPED_AFTER_DELIVERY", "SHIPPED_BEFORE_ORDER"},
    "reviews": {"NOT_PURCHASED", "DUPLICATE_REVIEW"},
}


def test_audit_references_finds_orphans(spark, export):
    model = ReferenceModel(export)
    expected = [
        (
            fk.child.name,
            fk.column,
            *get_row_label(fk.child.name, row)[1:],
            row[fk.column],
        )
        for fk in FOREIGN_KEYS
        for row in model.rows(fk.child.name)
        if model.is_orphan(fk, row)
    ]
    assert len(FOREIGN_KEYS) == 15 and expected
    assert_same_rows(audits.audit_references(spark, export), expected)


def test_audit_stored_rules(spark, export):
    model, expected = ReferenceModel(export), []
    for table, reasons in AUDITED_REASONS.items():
        for row in model.rows(table):
            violations = model.rules(table, dict(row))
            violations["PHONE_INVALID"] = any(
                violations[r] for r in violations if r.startswith("PHONE")
            )
            matches = violations.get("DUPLICATE_REVIEW", [])
            violations["DUPLICATE_REVIEW"] = any(
                review["review_id"] < row["review_id"] for review in matches
            )
            expected += [
                (*get_row_label(table, row), reason)
                for reason in reasons
                if violations[reason]
            ]
    assert_same_rows(audits.audit_stored_rules(spark, export), expected)


def test_linked_accounts(spark, export):
    users_by_phone = defaultdict(set)
    for shopper in ReferenceModel(export).rows("shoppers"):
        for phone in parse_phones(shopper["tel_no"]) or []:
            if is_digits(phone) and len(phone) <= 15:
                users_by_phone[phone].add(shopper["user_id"])
    groups = {}
    for users in users_by_phone.values():
        merged = users.union(*(groups.get(user, ()) for user in users))
        groups |= dict.fromkeys(merged, merged)
    expected = [
        (user, min(group), len(group))
        for user, group in groups.items()
        if len(group) > 1
    ]
    assert expected
    assert_same_rows(audits.linked_accounts(spark, export), expected)


def get_field_error(payload: dict, field) -> str | None:
    if payload.get(field.name) is None:
        is_optional = (
            field.nullable
            or field.derived
            or (field.default and field.name not in payload)
        )
        return None if is_optional else "REQUIRED_NULL"
    try:
        parse_value(payload[field.name], field)
    except ValueError:
        return "UNFIT"
    return None


def test_field_violations(spark, export):
    expected = []
    for request in ReferenceModel(export).requests("insert", *TABLES):
        table, payload = request["target_table"], parse_payload(request)
        if payload is None:
            errors = {"": "MALFORMED"}
        else:
            errors = {
                field.name: get_field_error(payload, field)
                for field in TABLES[table].fields
            }
        expected += [
            (request["seq"], c, table, error) for c, error in errors.items() if error
        ]
    assert_same_rows(audits.feed_field_violations(spark, export), expected)


def test_key_conflicts(spark, export):
    model = ReferenceModel(export)
    first_seen = {}
    expected = []
    for request in model.requests("insert", *(TABLES.keys() - {"reviews"})):
        seq, table, fields = (
            request["seq"],
            request["target_table"],
            parse_request_fields(request) or {},
        )
        unique_keys = {"key": TABLES[table].key} | {
            c: [c] for c in TABLES[table].also_unique
        }
        for key_name, columns in unique_keys.items():
            key_fields = {column: fields.get(column) for column in columns}
            if None not in key_fields.values():
                first_seq = first_seen.setdefault(
                    (table, key_name, *map(key, key_fields.values())), seq
                )
                is_stored = bool(model.find(table, **key_fields))
                if is_stored or first_seq < seq:
                    expected.append((seq, key_name, table, is_stored, first_seq))
    assert_same_rows(audits.feed_key_conflicts(spark, export), expected)


def test_key_conflicts_bounds_shuffle_read_per_task(
    spark, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr("tradehall.reports.audits._KEYS_PER_TASK", 500, raising=False)
    configure(
        {
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.autoBroadcastJoinThreshold": "16k",
        }
    )
    stored_sellers = [
        made_up.row("sellers", n, vendor_name=str(n)) for n in range(3_000)
    ]
    names = [*range(2_999, 6_000), 5_999]
    feed = made_up.feed(
        *(made_up.request("insert", "sellers", vendor_name=str(name)) for name in names)
    )
    export = write_export(tmp_path / "export", sellers=stored_sellers, change_feed=feed)
    stored_key_seq, first_seq, duplicate_seq = (
        feed[index]["seq"] for index in (0, -2, -1)
    )

    with logged_tasks(spark, tmp_path) as tasks:
        conflicts_df = audits.feed_key_conflicts(spark, export).select(
            "seq", "stored", "first_seq"
        )
        assert_same_rows(
            conflicts_df,
            [(stored_key_seq, True, stored_key_seq), (duplicate_seq, False, first_seq)],
        )
    assert max(task.fetched for task in tasks) < 750
