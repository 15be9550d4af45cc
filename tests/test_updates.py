"""Batch updates and FX rate upserts produce the same rows as row-by-row processing."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.support.compare import (
    assert_quarantined,
    assert_same_rows,
    assert_same_tables,
)
from tests.support.row_by_row import ReferenceModel, key, build_insert_row
from tradehall.plans import update

UPDATE_JOBS = {
    "shoppers": update.update_shoppers,
    "categories": update.update_categories,
    "product_variants": update.update_variants,
    "order_items": update.update_order_items,
    "payments": update.update_payments,
    "shipments": update.update_shipments,
}


def apply_net_country_changes(
    model: ReferenceModel, initial_model: ReferenceModel
) -> None:
    """Move each shopper's orders directly from the original country to the final one, as a batch does."""
    for order in model.rows("shop_orders"):
        order.update(initial_model.get("shop_orders", order["order_code"]))
    for shopper in model.rows("shoppers"):
        original_country = initial_model.get("shoppers", shopper["email"])[
            "country_name"
        ]
        orders = initial_model.find(
            "shop_orders",
            user_email=shopper["email"],
            shipping_country_name=original_country,
        )
        moved_orders = (
            orders if key(original_country) != key(shopper["country_name"]) else []
        )
        for order in moved_orders:
            model.get("shop_orders", order["order_code"])["shipping_country_name"] = (
                shopper["country_name"]
            )
        shopper["orders_moved"] = len(moved_orders)


@pytest.mark.parametrize("table", UPDATE_JOBS)
def test_updates(spark, export, output, table):
    model = ReferenceModel(export)
    target_rows = {}
    rejected_seqs = []
    for request in model.requests("update", table):
        applied = model.update(request)
        if row := model.named(request):
            _, counts = target_rows.setdefault(
                id(row), (row, {"applied": 0, "refused": 0})
            )
            counts["applied" if applied else "refused"] += 1
        if not applied:
            rejected_seqs.append(request["seq"])
    if table == "shoppers":
        apply_net_country_changes(model, ReferenceModel(export))

    result_df = UPDATE_JOBS[table](spark, export, output)

    expected = (
        [(row | counts)[column] for column in result_df.columns]
        for row, counts in target_rows.values()
    )
    assert_same_rows(result_df, expected)
    assert_same_tables(spark, output, model)
    assert_quarantined(spark, output, model, rejected_seqs)


def test_fx_rate_upserts(spark, export, output):
    model = ReferenceModel(export)
    change_counts = Counter()
    rejected_seqs = []
    for request in model.requests("upsert", "fx_rates"):
        if (changed := model.upsert(request)) is None:
            rejected_seqs.append(request["seq"])
        else:
            quote = build_insert_row(request)
            change_counts[
                id(model.get("fx_rates", quote["from_currency"], quote["to_currency"]))
            ] += changed

    result_df = update.upsert_fx_rates(spark, export, output)

    assert_same_rows(
        result_df,
        ((*rate.values(), change_counts[id(rate)]) for rate in model.rows("fx_rates")),
    )
    assert_same_tables(spark, output, model)
    assert_quarantined(spark, output, model, rejected_seqs)
