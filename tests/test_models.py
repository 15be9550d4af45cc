"""Test that models beat a naive baseline on held-out data without label leakage."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from statistics import mean, median

import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.exports import read_export, write_export
from tests.support.row_by_row import ReferenceModel, key
from tradehall.models import DEFAULT_CUTOFF as CUTOFF
from tradehall.models.delivery_time import delivery_time_model
from tradehall.models.recommendations import product_recommendations
from tradehall.models.refund_risk import refund_risk_model


@pytest.fixture(scope="module")
def model(sample) -> ReferenceModel:
    return ReferenceModel(sample)


@pytest.fixture(scope="module")
def other_future(sample, tmp_path_factory) -> str:
    """Copy the sample with altered post-cutoff delivery and refund labels, to detect leakage."""
    tables = read_export(sample)
    for shipment in tables["shipments"]:
        if shipment["shipped_at"] and shipment["shipped_at"] >= CUTOFF:
            shipment["delivered_at"] = CUTOFF
    for payment in tables["payments"]:
        if payment["created_at"] >= CUTOFF:
            payment["refund_amount"] = Decimal(1)
    return write_export(tmp_path_factory.mktemp("other_future"), **tables)


def test_delivery_time_model_beats_baseline_without_leakage(
    spark, sample, other_future, model
):
    shipped = [s for s in model.rows("shipments") if s["shipped_at"]]
    actual_days = {
        s["shipment_id"]: (s["delivered_at"] - s["shipped_at"]).total_seconds() / 86_400
        for s in shipped
        if s["delivered_at"]
    }

    predicted = dict(delivery_time_model(spark, sample).collect())

    assert predicted.keys() == {
        s["shipment_id"] for s in shipped if s["shipped_at"] >= CUTOFF
    }
    baseline = median(
        actual_days[shipment] for shipment in actual_days.keys() - predicted.keys()
    )
    held_out = actual_days.keys() & predicted.keys()
    mae = mean(
        abs(actual_days[shipment] - predicted[shipment]) for shipment in held_out
    )
    assert mae <= 0.6 * mean(
        abs(actual_days[shipment] - baseline) for shipment in held_out
    )
    assert dict(delivery_time_model(spark, other_future).collect()) == predicted


@pytest.mark.parametrize(
    ("carriers", "fastest", "slowest"), [(12, 20, 55), (4000, 1, 12)]
)
def test_delivery_time_model_handles_slow_lanes_and_many_carriers(
    spark, tmp_path, carriers, fastest, slowest
):
    rng = random.Random(1)
    shipments = []
    actual_days = {}
    carrier_mean_days = [rng.uniform(fastest, slowest) for _ in range(carriers)]
    for i in range(16_000):
        carrier = rng.randrange(carriers)
        shipped_at = CUTOFF + timedelta(hours=i % 4000 - 3000)
        actual_days[i] = (
            carrier_mean_days[carrier]
            + rng.gauss(0, 0.5)
            + 300 * (shipped_at < CUTOFF and i % 200 == 0)
        )
        timestamps = {
            "shipped_at": shipped_at,
            "delivered_at": shipped_at + timedelta(days=actual_days[i]),
        }
        shipments.append(
            made_up.row(
                "shipments",
                i,
                order_code=str(i),
                carrier_name=str(carrier),
                **timestamps,
            )
        )

    predicted = dict(
        delivery_time_model(
            spark, write_export(tmp_path, shipments=shipments)
        ).collect()
    )

    baseline = median(actual_days[i] for i in actual_days.keys() - predicted.keys())
    mae = mean(abs(actual_days[i] - predicted[i]) for i in predicted)
    assert mae <= 0.5 * mean(abs(actual_days[i] - baseline) for i in predicted)


def test_refund_risk_model_meets_min_auc_without_leakage(
    spark, sample, other_future, model
):
    held_out = [
        payment for payment in model.rows("payments") if payment["created_at"] >= CUTOFF
    ]

    risk_scores = dict(refund_risk_model(spark, sample).collect())

    assert risk_scores.keys() == {payment["payment_id"] for payment in held_out}
    assert all(0 <= score <= 1 for score in risk_scores.values())
    labelled = [payment for payment in held_out if payment["refund_amount"] is not None]
    scored = [
        (risk_scores[payment["payment_id"]], payment["refund_amount"] > 0)
        for payment in labelled
    ]
    negatives = sorted(score for score, label in scored if not label)
    doubled_ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score, label in scored
        if label
    ]
    assert mean(doubled_ranks) / (2 * len(negatives)) >= 0.65
    assert dict(refund_risk_model(spark, other_future).collect()) == risk_scores


def test_models_handle_empty_and_small_training_sets(spark, tmp_path):
    def build_rows(table: str, time_col: str, train_size: int, **values) -> list[dict]:
        timestamps = [made_up.START] * train_size + [CUTOFF]
        return [
            made_up.row(table, n, order_code=str(n), **{time_col: t}, **values)
            for n, t in enumerate(timestamps)
        ]

    for train_size in (0, 8):
        export = write_export(
            tmp_path / str(train_size),
            shipments=build_rows(
                "shipments", "shipped_at", train_size, delivered_at=made_up.START
            ),
            payments=build_rows(
                "payments", "created_at", train_size, refund_amount="0"
            ),
        )
        assert_same_rows(delivery_time_model(spark, export), [(train_size, 0.0)])
        assert_same_rows(refund_risk_model(spark, export), [(train_size, 0.0)])


def test_recommendations_match_reference_and_meet_popularity_baseline(
    spark, sample, model
):
    train = defaultdict(set)
    held_out = defaultdict(set)
    item_category = {}
    for line in model.rows("order_items"):
        order = model.get("shop_orders", line["order_code"])
        variant = model.get("product_variants", line["stock_control_unit"])
        product = model.get("products", variant.get("product_sku"))
        if product and (buyer := model.get("shoppers", order.get("user_email"))):
            item = (product["product_id"], product["product_sku"])
            item_category[item] = key(product["category_name"])
            (train if order["created_at"] < CUTOFF else held_out)[buyer["user_id"]].add(
                item
            )
    buyer_counts = Counter(item for items in train.values() for item in items)
    category_sales = Counter(item_category[item] for item in buyer_counts.elements())

    def recommend_top_five(user: int, smoothing: float) -> list[tuple]:
        """Return the shopper's five highest-scoring unpurchased products, using only pre-cutoff orders."""
        user_counts = Counter(item_category[item] for item in train[user])
        affinity = {
            c: user_counts[c] / category_sales[c] + smoothing / category_sales.total()
            for c in category_sales
        }
        candidates = buyer_counts.keys() - train[user]
        return sorted(
            candidates,
            key=lambda item: (
                -buyer_counts[item] * affinity[item_category[item]],
                item,
            ),
        )[:5]

    personalized = {user: recommend_top_five(user, 50) for user in train}
    baseline = {user: recommend_top_five(user, 1e30) for user in train}

    rows = product_recommendations(spark, sample).orderBy("user_id", "rank").collect()

    expected = (
        (user, rank, sku)
        for user in train
        for rank, (_, sku) in enumerate(personalized[user], 1)
    )
    assert_same_rows((row[:3] for row in rows), expected)
    assert all(
        a.score >= b.score for a, b in zip(rows, rows[1:]) if a.user_id == b.user_id
    )
    hits = [
        sum(not held_out[u].isdisjoint(recommended[u]) for u in train)
        for recommended in (personalized, baseline)
    ]
    assert hits[0] >= hits[1] >= 100
    assert sum(personalized[user] != baseline[user] for user in train) > len(train) / 2
