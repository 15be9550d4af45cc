"""Streaming results match row-by-row processing regardless of batch boundaries or restarts."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import made_up
from tests.support.compare import (
    assert_quarantined,
    assert_same_rows,
    assert_same_tables,
)
from tests.support.exports import write_export
from tests.support.row_by_row import ReferenceModel, key, build_insert_row
from tradehall import SnapshotStore, open_snapshot
from tradehall.settings import BATCH_ROWS_SETTING
from tradehall.streaming.backlog import stream_carrier_backlog
from tradehall.streaming.demand import start_hourly_demand, stream_hourly_demand
from tradehall.streaming.inserts import (
    start_inserts,
    stream_marketplace_inserts,
    stream_order_intake,
)
from tradehall.streaming.ratings import start_product_ratings, stream_product_ratings


def run_with_crash_and_restart(job, *args, published: bool = True, **kwargs):
    """The result of a stream that is killed in its second batch, before or after publishing it."""
    original_commit = SnapshotStore.commit

    def fail_on_second_batch(store, *changes):
        is_first_batch = not store.versions()
        if is_first_batch or published:
            original_commit(store, *changes)
        if not is_first_batch:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(SnapshotStore, "commit", fail_on_second_batch)
        job(*args, **kwargs)
    return job(*args, **kwargs)


def test_inserts_into_all_tables(spark, export, output):
    model, expected = ReferenceModel(export), []
    for request in model.requests("insert"):
        if request["target_table"] != "wish_lists":
            reason, stored_row = model.insert(request)
            expected.append(
                (
                    request["seq"],
                    request["target_table"],
                    reason,
                    stored_row.get("amount"),
                )
            )

    assert_same_rows(
        run_with_crash_and_restart(
            stream_marketplace_inserts, spark, export, output, batches=2
        ),
        expected,
    )
    assert_same_tables(spark, output, model)
    assert_quarantined(
        spark, output, model, (seq for seq, _, reason, _ in expected if reason)
    )


def test_order_intake(spark, export, output):
    model = ReferenceModel(export)
    quantities_by_sku = defaultdict(list)
    for request in model.requests("insert", "order_items"):
        reason, line = model.insert(request)
        if not reason:
            quantities_by_sku[key(line["stock_control_unit"])].append(line["quantity"])
    expected = []
    for sku, quantities in quantities_by_sku.items():
        variant = model.get("product_variants", sku)
        total_sold = model.get("products", variant["product_sku"]).get("total_sold")
        accepted_totals = (len(quantities), sum(quantities))
        expected.append(
            (
                variant["stock_control_unit"],
                *accepted_totals,
                variant["stock_number"],
                total_sold,
            )
        )

    assert_same_rows(
        run_with_crash_and_restart(stream_order_intake, spark, export, output), expected
    )
    assert_same_tables(spark, output, model)


def test_carrier_backlog(spark, export, output):
    model = ReferenceModel(export)
    initial_model = ReferenceModel(export)
    rejected_seqs = [
        r["seq"] for r in model.requests("update", "shipments") if not model.update(r)
    ]
    expected = []
    for carrier in model.rows("carriers"):
        shipments = model.find("shipments", carrier_name=carrier["name"])
        delivered = [
            initial_model.get("shipments", s["order_code"])
            for s in shipments
            if s["delivered_at"]
        ]
        newly_delivered = sum(
            original["delivered_at"] is None for original in delivered
        )
        expected.append(
            (
                carrier["name"],
                len(shipments),
                len(shipments) - len(delivered),
                newly_delivered,
            )
        )

    assert_same_rows(
        run_with_crash_and_restart(stream_carrier_backlog, spark, export, output),
        expected,
    )
    assert_same_tables(spark, output, model)
    assert_quarantined(spark, output, model, rejected_seqs)


def hourly_demand(model: ReferenceModel) -> list[tuple]:
    request_counts, unit_counts = Counter(), Counter()
    for request in model.requests("insert", "order_items"):
        line = build_insert_row(request)
        if line and line["quantity"] is not None:
            variant = model.get("product_variants", line["stock_control_unit"])
            product = model.get("products", variant.get("product_sku"))
            if category := model.get("categories", product.get("category_name")):
                group_key = (
                    request["sent_at"].replace(minute=0, second=0),
                    category["name"],
                )
                request_counts[group_key] += 1
                unit_counts[group_key] += line["quantity"]
    return [
        (*group_key, request_counts[group_key], unit_counts[group_key])
        for group_key in request_counts
    ]


def test_hourly_demand(spark, export):
    assert_same_rows(
        stream_hourly_demand(spark, export), hourly_demand(ReferenceModel(export))
    )


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_processes_exactly_once_after_crash_in_second_batch(
    spark, unruly, output, published
):
    demand_df = run_with_crash_and_restart(
        stream_hourly_demand, spark, unruly, output, published=published
    )
    assert_same_rows(demand_df, hourly_demand(ReferenceModel(unruly)))
    assert SnapshotStore(spark, output).versions() == [1, 2, 3]


def test_ratings_recover_after_crash(spark, unruly, output):
    resumed_df = run_with_crash_and_restart(
        stream_product_ratings, spark, unruly, output, batches=2
    )
    assert_same_rows(resumed_df, stream_product_ratings(spark, unruly, batches=1))


def test_backlog_is_batched_in_arrival_order(spark, unruly, output, configure):
    configure({BATCH_ROWS_SETTING: 200})
    assert_same_rows(
        stream_hourly_demand(spark, unruly, output, batches=1),
        hourly_demand(ReferenceModel(unruly)),
    )
    store = SnapshotStore(spark, output)
    first, second, third = (
        store.open(version).notes["last_seq"] for version in store.versions()
    )
    assert first < second < third


def test_batch_size_scales_with_scanned_table_size(
    spark, monkeypatch, tmp_path, output
):
    monkeypatch.setattr("tradehall.settings.DEFAULT_BATCH_ROWS", 10)
    existing_sellers = [
        made_up.row("sellers", n, vendor_name=f"old {n}") for n in range(480)
    ]
    feed = made_up.feed(
        *(
            made_up.request("insert", "sellers", vendor_name=f"new {n}")
            for n in range(60)
        )
    )
    export = write_export(
        tmp_path / "export", sellers=existing_sellers, change_feed=feed
    )
    inbox = write_to_inbox(
        pq.read_table(f"{export}/change_feed.parquet"), tmp_path / "inbox", "backlog"
    )

    start_inserts(spark, export, inbox, output, ["sellers"]).awaitTermination()

    store = SnapshotStore(spark, output)
    assert len(store.versions()) == 2 and store.latest().read("journal").count() == 60


def write_to_inbox(rows: pa.Table, inbox: Path, name: str) -> str:
    inbox.mkdir(exist_ok=True)
    pq.write_table(rows, inbox / f"{name}.parquet")
    return str(inbox)


def test_handles_late_and_duplicate_requests(spark, unruly, output, tmp_path):
    requests = pq.read_table(f"{unruly}/change_feed.parquet").sort_by(
        [("seq", "descending")]
    )
    for name, rows in {
        "newest": requests[:1200],
        "older": requests[900:],
        "again": requests,
    }.items():
        inbox = write_to_inbox(rows, tmp_path / "inbox", name)
        start_hourly_demand(spark, unruly, inbox, output).awaitTermination()

    assert_same_rows(
        open_snapshot(spark, output).read("hourly_demand"),
        hourly_demand(ReferenceModel(unruly)),
    )
    assert SnapshotStore(spark, output).versions() == [1, 2]


def test_late_arriving_earlier_review_replaces_counted_review(spark, output, tmp_path):
    def make_review(day: int, email: str, rating: int) -> dict:
        values = {
            "user_email": email,
            "rating": rating,
            "created_at": datetime(2025, 1, day),
        }
        return made_up.row("reviews", day, product_sku="p", **values)

    reviews = [
        make_review(9, "A", 1),
        make_review(5, "b", 4),
        make_review(2, "a ", 5),
        make_review(1, "b", 6),
        make_review(7, "B", 1),
    ]
    export = write_export(
        tmp_path, products=[made_up.row("products", product_sku="P")], reviews=reviews
    )
    reviews_table = pq.read_table(f"{export}/reviews.parquet")
    actual = []
    for name, rows in {
        "first": reviews_table[:2],
        "late": reviews_table[2:],
        "again": reviews_table,
    }.items():
        inbox = write_to_inbox(rows, tmp_path / "inbox", name)
        start_product_ratings(spark, export, inbox, output).awaitTermination()
        actual += map(
            tuple, open_snapshot(spark, output).read("product_ratings").collect()
        )

    assert actual == [
        ("P", 2, 5, 1, datetime(2025, 1, 9)),
        *[("P", 2, 9, 0, datetime(2025, 1, 5))] * 2,
    ]
