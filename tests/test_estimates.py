"""Test that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.support.row_by_row import ReferenceModel, key
from tradehall.reports import estimates


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def model(large) -> ReferenceModel:
    return ReferenceModel(large)


def test_vendor_reach(spark, large, model):
    buyers = defaultdict(set)
    for line in model.rows("order_items"):
        variant = model.get("product_variants", line["stock_control_unit"])
        product = model.get("products", variant.get("product_sku"))
        seller = model.get("sellers", product.get("vendor_name"))
        if seller and (order := model.get("shop_orders", line["order_code"])):
            ordered_at = order["created_at"]
            for period in (f"{ordered_at.year}-Q{(ordered_at.month + 2) // 3}", "all"):
                buyers[seller["vendor_name"], period].add(key(order["user_email"]))

    estimated = {
        row[:2]: row.customers
        for row in estimates.approx_vendor_reach(spark, large).collect()
    }

    assert estimated.keys() == buyers.keys()
    assert all(
        abs(estimated[group] - len(exact)) <= max(0.05 * len(exact), 2)
        for group, exact in buyers.items()
    )


def test_delivery_percentiles(spark, large, model):
    rows = estimates.approx_delivery_percentiles(spark, large).collect()
    assert rows
    for carrier, delivery_count, *percentiles in rows:
        transit_seconds = [
            (shipment["delivered_at"] - shipment["shipped_at"]).total_seconds()
            for shipment in model.find("shipments", carrier_name=carrier)
            if shipment["delivered_at"] and shipment["shipped_at"]
        ]
        assert delivery_count == len(transit_seconds)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in transit_seconds
            assert (
                sum(s < value for s in transit_seconds)
                <= (quantile + 0.01) * delivery_count
            )
            assert (
                sum(s <= value for s in transit_seconds)
                >= (quantile - 0.01) * delivery_count
            )


@pytest.mark.parametrize(
    "share", [0.001, 0.005], ids=["all variants fit", "the sketch overflows"]
)
def test_best_selling_variants(spark, large, model, share):
    lines = model.rows("order_items")
    variants = (
        model.get("product_variants", line["stock_control_unit"]) for line in lines
    )
    exact = Counter(variant["stock_control_unit"] for variant in variants if variant)
    threshold = share * len(lines)

    estimated = dict(
        estimates.approx_best_selling_variants(spark, large, share).collect()
    )

    assert (
        estimated
        and {variant for variant, count in exact.items() if count >= threshold}
        <= estimated.keys()
    )
    assert all(
        0 <= count - exact[variant] <= 0.3 * threshold
        for variant, count in estimated.items()
    )
