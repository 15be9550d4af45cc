"""Test that snapshot diffs report exactly the added, removed and changed rows."""

from __future__ import annotations

import json

from tests.support.compare import assert_same_rows
from tests.support.exports import COMBINED_TYPES, write_export, write_table
from tests.support.made_up import feed, request, row
from tradehall import open_snapshot
from tradehall.plans.publish import snapshot_diff
from tradehall.plans.update import update_categories


def test_diff_export_against_combined_export(spark, tmp_path, output):
    line = row("order_items", order_code="O-1", stock_control_unit="Vé")
    reviews = [row("reviews", index) for index in range(4)]
    other_tables = {name: [row(name)] for name in ("brands", "fx_rates")}
    export = write_export(tmp_path, reviews=reviews, order_items=[line], **other_tables)
    next_snapshot = [
        ("reviews", reviews[0] | {"rating": 1}),
        ("reviews", reviews[0] | {"title": "not a column of reviews"}),
        ("reviews", reviews[1] | {"comment": "", "user_email": "X"}),
        ("reviews", reviews[2] | {"review_id": 9}),
        ("reviews", reviews[3] | {"review_id": None}),
        ("order_items", line | {"stock_control_unit": "VE "}),
        ("lookups", row("brands") | {"kind": "carriers"}),
        ("fx_rates", row("fx_rates")),
        ("wish_lists", reviews[3]),
    ]
    rows = [
        values | {"export_id": index, "table_name": name}
        for index, (name, values) in enumerate(next_snapshot)
    ]
    write_table(f"{export}/next_snapshot.parquet", COMBINED_TYPES, rows)

    expected = [
        ("reviews", "1", "", "changed", "comment,user_email"),
        ("reviews", "2", "", "removed", None),
        ("reviews", "9", "", "added", None),
        ("reviews", "3", "", "removed", None),
        ("order_items", "O-1", "VE ", "changed", "stock_control_unit"),
        ("lookups", "1", "", "changed", "kind"),
    ]
    assert_same_rows(snapshot_diff(spark, export, output=output), expected)
    diff_row = (
        open_snapshot(spark, output)
        .read("differences")
        .where("changed_columns like 'comment%'")
        .first()
    )
    assert [
        json.loads(values)["comment"]
        for values in (diff_row.old_values, diff_row.new_values)
    ] == [None, ""]


def test_diff_store_against_source_reports_only_job_changes(spark, tmp_path, output):
    categories = [
        row("categories", index, name=name) for index, name in enumerate("AB")
    ]
    requests = feed(request("update", "categories", "b", parent_name="A"))
    export = write_export(
        tmp_path,
        categories=categories,
        payments=[row("payments")],
        change_feed=requests,
    )
    update_categories(spark, export, output)

    assert_same_rows(
        snapshot_diff(spark, export, output),
        [("lookups", "1", "", "changed", "parent_name")],
    )
