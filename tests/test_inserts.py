"""Test that batch inserts produce the same validation results and tables as sequential inserts."""

from __future__ import annotations

import pytest

from tests.support import made_up
from tests.support.compare import (
    assert_quarantined,
    assert_same_rows,
    assert_same_tables,
)
from tests.support.exports import write_export
from tests.support.row_by_row import ReferenceModel, key
from tradehall.plans import allocation, ingest
from tradehall.rules import INSERT_RULES
from tradehall.schema import TABLES
from tradehall.settings import BLOCK_ROWS_SETTING

INGEST_JOBS = {
    "shoppers": ingest.ingest_shoppers,
    "categories": ingest.ingest_categories,
    "products": ingest.ingest_products,
    "product_variants": ingest.ingest_variants,
    "shop_orders": ingest.ingest_orders,
    "order_items": ingest.ingest_order_items,
    "payments": ingest.ingest_payments,
    "shipments": ingest.ingest_shipments,
    "reviews": ingest.ingest_reviews,
}


def insert_table_by_table(model: ReferenceModel, tables) -> list[dict]:
    """Apply inserts in table order. Return each request's `seq`, `target_table`, `reason` and any stored values."""
    results = []
    for table in tables:
        for request in model.requests("insert", table):
            reason, stored = model.insert(request)
            results.append(
                stored
                | {"seq": request["seq"], "target_table": table, "reason": reason}
            )
    return results


def assert_published(spark, output, model, results) -> None:
    assert_same_tables(spark, output, model)
    assert_quarantined(spark, output, model, (r["seq"] for r in results if r["reason"]))


def test_synthetic_feed_violates_every_rule(tmp_path):
    export = write_export(
        tmp_path, **made_up.generate_marketplace_with_conflicts(seed=1)
    )
    results = insert_table_by_table(ReferenceModel(export), TABLES)
    all_reasons = {rule.reason for rules in INSERT_RULES.values() for rule in rules}
    assert {r["reason"] for r in results} == all_reasons | {None}
    assert {r["target_table"] for r in results if not r["reason"]} == set(TABLES)


@pytest.mark.parametrize(
    ("table", "block_rows"),
    [
        *((table, 100_000) for table in INGEST_JOBS),
        ("order_items", 60),
        ("shipments", 2),
        ("categories", 2),
    ],
)
def test_ingest(spark, export, output, configure, table, block_rows):
    configure({BLOCK_ROWS_SETTING: block_rows})
    model = ReferenceModel(export)
    expected = insert_table_by_table(model, [table])

    result_df = INGEST_JOBS[table](spark, export, output)

    assert_same_rows(
        result_df, ([r.get(column) for column in result_df.columns] for r in expected)
    )
    assert_published(spark, output, model, expected)


def test_master_data_validation_ignores_countries_from_same_batch(
    spark, export, output
):
    model = ReferenceModel(export)
    expected = insert_table_by_table(
        model, ["sellers", "countries", "brands", "carriers", "fx_rates"]
    )

    result_df = ingest.ingest_master_data(spark, export, output)

    assert_same_rows(
        result_df, ((r["seq"], r["target_table"], r["reason"]) for r in expected)
    )
    assert_published(spark, output, model, expected)


def test_atomic_order_allocation_is_independent_of_block_size(spark, export, configure):
    single_block_rows = allocation.atomic_order_allocation(spark, export).collect()
    configure({BLOCK_ROWS_SETTING: 60})
    assert_same_rows(
        allocation.atomic_order_allocation(spark, export), single_block_rows
    )
