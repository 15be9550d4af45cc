"""Test reports on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tests.support.compare import assert_same_rows
from tests.support.exports import write_export
from tests.support.made_up import row
from tradehall.plans.publish import revenue_at_sale_rates
from tradehall.reports.catalog import stock_cover
from tradehall.reports.currencies import missing_fx_rates
from tradehall.reports.customers import cohort_retention


def rows(table: str, columns: str, *records: tuple) -> list[dict]:
    return [
        row(table, index, **dict(zip(columns.split(), record)))
        for index, record in enumerate(records)
    ]


def test_stock_cover_divides_stock_by_recent_daily_sales(spark, tmp_path):
    days = {"too old": 10, "first day": 11, "last day": 20, "today": 21}
    sales = [
        ("first day", "fast", 30),
        ("last day", "fast", 20),
        ("today", "fast", 99),
        ("last day", "slow", 1),
    ]
    sales += [("too old", "slow", 99), ("last day", "gone", 2)]
    stock = {"fast": 100, "slow": 3, "gone": -1}
    export = write_export(
        tmp_path,
        shop_orders=rows(
            "shop_orders",
            "order_code created_at",
            *((c, datetime(2025, 6, d)) for c, d in days.items()),
        ),
        order_items=rows(
            "order_items", "order_code stock_control_unit quantity", *sales
        ),
        product_variants=rows(
            "product_variants", "stock_control_unit stock_number", *stock.items()
        ),
    )
    cover_df = stock_cover(
        spark, export, datetime(2025, 6, 21), lookback_days=10, horizon_days=30
    )
    assert cover_df.collect() == [("gone", -1, 2, 0.0), ("fast", 100, 50, 20.0)]


def test_cohort_is_month_of_first_order(spark, tmp_path):
    months = [
        ("a", 1),
        ("a", 1),
        ("A", 3),
        ("b", 1),
        ("c", 3),
        ("c", 4),
        ("unknown", 1),
    ]
    export = write_export(
        tmp_path,
        shoppers=rows("shoppers", "email", "a", "b", "c", "d"),
        shop_orders=rows(
            "shop_orders",
            "user_email created_at",
            *((email, datetime(2025, m, 28)) for email, m in months),
        ),
    )
    january = date(2025, 1, 1)
    march = date(2025, 3, 1)
    expected = [
        (january, 0, 2, 100.0),
        (january, 2, 1, 50.0),
        (march, 0, 1, 100.0),
        (march, 1, 1, 100.0),
    ]
    assert_same_rows(cohort_retention(spark, export), expected)


def test_reports_missing_rates_from_variant_to_shopper_currencies(spark, tmp_path):
    currencies = {"1": "QNN", "2": "QNN", "3": "QNN", "4": "QSS"}
    export = write_export(
        tmp_path,
        countries=rows(
            "countries",
            "name currency_code",
            ("N", "QNN"),
            ("S", "QSS"),
            ("T", "QSS"),
            ("Empty", "QEE"),
        ),
        shoppers=rows("shoppers", "email country_name", "aN", "bS", "cT"),
        product_variants=rows(
            "product_variants", "stock_control_unit base_currency", *currencies.items()
        ),
        fx_rates=rows(
            "fx_rates", "from_currency to_currency", ("qss", "qnn"), ("QSS", "QSS")
        ),
    )
    assert missing_fx_rates(spark, export).collect() == [
        ("QNN", "QSS", 3, 2),
        ("QNN", "QNN", 3, 1),
    ]


def test_revenue_uses_rate_as_of_sale_and_rounds_unit_price_first(spark, tmp_path):
    noon = datetime(2025, 1, 10, 12)
    order_times = {
        "before all": datetime(2025, 1, 10, 11),
        "at the quote": noon,
        "much later": datetime(2025, 5, 1),
    }
    quotes = [
        (7, noon, "0.335"),
        (5, noon, "9"),
        (6, datetime(2025, 5, 1, 0, 0, 1), "9"),
    ]
    pair = {"from_currency": "X", "to_currency": "usd"}
    export = write_export(
        tmp_path,
        **{name: [row(name)] for name in ("sellers", "products", "product_variants")},
        shop_orders=rows("shop_orders", "order_code created_at", *order_times.items()),
        order_items=rows(
            "order_items", "order_code quantity", *((code, 3) for code in order_times)
        ),
        payments=rows("payments", "order_code refund_amount", ("much later", "1")),
        fx_rate_history=[
            pair | {"quote_id": n, "valid_from": ts, "rate": Decimal(rate)}
            for n, ts, rate in quotes
        ],
    )
    amount = Decimal("1.02")
    expected = [
        ("x", date(2025, 1, 1), 2, 1, amount, 0),
        ("x", date(2025, 5, 1), 1, 0, amount, amount),
    ]
    assert_same_rows(revenue_at_sale_rates(spark, export), expected)
