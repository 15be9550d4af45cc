"""Test that each query with a plain SQL equivalent matches its columns, types and rows."""

from __future__ import annotations

import duckdb
import pytest

from tests.support.compare import assert_same_rows
from tests.support.exports import FILE_TYPES
from tests.support.row_by_row import key
from tradehall.jobs import JOBS
from tradehall.plain_sql import all_plain_sql
from tradehall.plans.publish import report_suite_export

pytestmark = pytest.mark.on_sample

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

# Sort column for each report. A "-" prefix means descending; nulls sort as the lowest value.
SORT_KEYS = {
    "above_category_average": "-price",
    "average_basket_size": "-avg_units",
    "brand_inventory_value": "-inventory_value",
    "brand_ratings": "-avg_rating",
    "cancellations_by_method": "-cancellations",
    "carrier_backlog": "carrier_name",
    "carrier_delivery_speed": "avg_days",
    "catalog_labels": "label",
    "category_sales": "-revenue",
    "customer_category_diversity": "-order_lines",
    "customer_orders_in_country": "order_code",
    "dead_stock_brands": "-idle_stock",
    "global_vendors": "-countries",
    "high_spenders": "-spend",
    "line_price_gap": "-gap_pct",
    "low_rated_categories": "avg_rating",
    "order_total_reconciliation": "order_code",
    "orders_by_weekday": "-orders",
    "orders_in_country": "order_code",
    "party_directory": "-role",
    "refunds_by_method": "-refunded",
    "slow_carrier_ratings": "-avg_rating",
    "sold_variants": "product_sku",
    "stock_alerts": "-price",
    "stock_cover": "days_left",
    "top_export_vendors": "-export_lines",
    "trade_lanes": "-sold_weight",
    "vendor_customer_reach": "-customers",
}


@pytest.fixture(scope="module")
def database(export):
    with duckdb.connect() as connection:
        for name in FILE_TYPES:
            connection.execute(f"create view {name} as from '{export}/{name}.parquet'")
        yield connection


@pytest.mark.parametrize("name", all_plain_sql())
def test_query_matches_plain_sql(spark, export, database, name):
    expected = database.sql(all_plain_sql()[name])
    result_df = JOBS[name](spark, export)

    expected_types = [
        SPARK_TYPES.get(str(type_).lower(), str(type_).lower())
        for type_ in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    rows = result_df.collect()
    assert_same_rows(rows, expected.fetchall())

    if sort_spec := SORT_KEYS.get(name):
        values = [row[sort_spec.lstrip("-")] for row in rows]
        sort_values = [
            (v is not None, key(v) if isinstance(v, str) else v) for v in values
        ]
        assert sort_values == sorted(sort_values, reverse=sort_spec.startswith("-"))
