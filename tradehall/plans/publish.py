"""Jobs that publish the marketplace and its reports as tables for downstream consumers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tradehall.concurrency import map_concurrently
from tradehall.functions.money import convert_currency, coalesce_zero
from tradehall.functions.text import required_match_key
from tradehall.functions.times import month_start
from tradehall.marketplace import Changes, Marketplace
from tradehall.operators.diffs import changed_rows
from tradehall.operators.joins import aggregate, with_columns, join_all, lookup, union
from tradehall.operators.rates import with_rate_then
from tradehall.plans.job import publish_once
from tradehall.reports import (
    catalog,
    currencies,
    customers,
    logistics,
    payments,
    sales,
    sellers,
    views,
)
from tradehall.schema import EXPORTED_TABLES, TABLES
from tradehall.sources.snapshots import Snapshot
from tradehall.sources.tables import (
    read_exported_tables,
    read_rate_history,
    verify_schemas,
)

STANDARD_REPORTS = {
    report.__name__: report
    for report in (
        sales.order_total_reconciliation,
        sales.category_sales,
        sales.category_revenue_share,
        sales.line_price_gap,
        sales.orders_by_weekday,
        sales.sold_variants,
        sales.trade_lanes,
        sellers.top_export_vendors,
        sellers.vendor_customer_reach,
        sellers.global_vendors,
        customers.high_spenders,
        customers.customer_category_diversity,
        customers.inactive_customers,
        customers.average_basket_size,
        customers.domestic_spend,
        customers.orders_in_country,
        customers.customer_orders_in_country,
        customers.shared_countries,
        customers.party_directory,
        catalog.stock_alerts,
        catalog.dead_stock_brands,
        catalog.brand_inventory_value,
        catalog.brand_ratings,
        catalog.low_rated_categories,
        catalog.search_products,
        catalog.sold_unreviewed_products,
        catalog.never_sold_products,
        catalog.above_category_average,
        catalog.catalog_labels,
        payments.refunds_by_method,
        payments.cancellations_by_method,
        payments.payment_ledger,
        payments.refunded_low_rated_orders,
        logistics.carrier_delivery_speed,
        logistics.slow_carrier_ratings,
        logistics.carrier_deliveries,
        logistics.carrier_backlog,
        logistics.delivered_orders,
    )
}


def snapshot_publish(
    spark: SparkSession, source: str, output: str | None = None, view_prefix: str = ""
) -> DataFrame:
    """Copy the marketplace, unchanged, into a self-contained snapshot of 14 tables.

    The source must match the declared schemas. The new tables are registered as views
    for `spark.sql`, and the result has the row count and null count of each column.
    """

    def copy_tables(base: Snapshot) -> Changes:
        verify_schemas(base)
        return Changes(replaced={name: base.read(name) for name in TABLES})

    market = publish_once(
        spark, "snapshot_publish", source, output, copy_tables
    ).marketplace()
    market.create_views(view_prefix)
    return union(_column_counts(name, market.rows(name)) for name in TABLES)


def _column_counts(name: str, rows: DataFrame) -> DataFrame:
    non_null_counts_sql = ", ".join(
        f"'{column}', count({column})" for column in TABLES[name].columns
    )
    return (
        rows.selectExpr(
            "count(*) as row_count", f"map({non_null_counts_sql}) as filled"
        )
        .selectExpr("row_count", "explode(filled) as (column_name, filled)")
        .selectExpr(
            f"'{name}' as table_name",
            "column_name",
            "row_count",
            "row_count - filled as null_count",
        )
    )


def report_suite_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    parameters: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Run the 38 standard reports on one marketplace snapshot, writing each to its own folder.

    `parameters` holds keyword arguments by report, such as `{"high_spenders": {"more_than": 50}}`.
    The reports are published atomically. The result counts the rows read back from each.
    """
    parameters = parameters or {}
    if unknown_reports := parameters.keys() - STANDARD_REPORTS.keys():
        raise ValueError(f"no such reports: {sorted(unknown_reports)}")

    def run_reports(base: Snapshot) -> Changes:
        market = views.SharedViews(base.marketplace())

        def build_report(name: str) -> DataFrame:
            return STANDARD_REPORTS[name](spark, market, **parameters.get(name, {}))

        return Changes(replaced=map_concurrently(spark, build_report, STANDARD_REPORTS))

    snapshot = publish_once(
        spark, "report_suite_export", source, output, run_reports, parameters=parameters
    )
    report_names_sql = ", ".join(f"'{name}'" for name in STANDARD_REPORTS)
    zero_counts = spark.sql(
        f"select explode(array({report_names_sql})) as report, 0L as rows"
    )
    written_rows = (
        snapshot.read(name).selectExpr(f"'{name}' as report", "1L as rows")
        for name in STANDARD_REPORTS
    )
    return aggregate(
        union([zero_counts, *written_rows]), "report", row_count="sum(rows)"
    )


def local_price_list(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the table `price_list`: every variant's price in every currency used by a country."""

    def build_price_list(base: Snapshot) -> Changes:
        return Changes(
            replaced={"price_list": currencies.local_prices(spark, base.marketplace())}
        )

    return publish_once(
        spark, "local_price_list", source, output, build_price_list
    ).read("price_list")


def revenue_at_sale_rates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rates: str | None = None,
) -> DataFrame:
    """Publish the table `seller_months`: revenue and refunds in US dollars at historical rates.

    Each line is converted at the latest quote in `rates` that precedes its order, however old,
    so later quotes never change a closed month. Lines without a quote are counted but not summed.
    """
    rates = rates or f"{source}/fx_rate_history.parquet"

    def compute_revenue(base: Snapshot) -> Changes:
        monthly_revenue = _seller_months(
            base.marketplace(), read_rate_history(spark, rates)
        )
        return Changes(replaced={"seller_months": monthly_revenue})

    return publish_once(
        spark, "revenue_at_sale_rates", source, output, compute_revenue, [rates]
    ).read("seller_months")


def _seller_months(market: Marketplace, history: DataFrame) -> DataFrame:
    orders = lookup(
        market["shop_orders"],
        market["payments"],
        "order_key",
        refunded="refund_amount > 0",
    )
    lines = with_columns(
        views.lines(market), from_key=required_match_key("customer_currency")
    )
    sale_lines = lookup(
        lines,
        orders,
        "order_key",
        "inner",
        created_at="created_at",
        refunded="refunded",
    )
    sale_lines = with_rate_then(
        sale_lines, history, "USD", market["shop_orders"]
    ).selectExpr(
        "variant_key",
        "refunded",
        f"{month_start('created_at')} as month",
        f"quantity * {convert_currency('unit_price_customer', 'rate')} as usd",
    )
    aggregations = {
        "order_lines": "count(*)",
        "unconverted_lines": "count_if(usd is null)",
        "revenue_usd": coalesce_zero("sum(usd)"),
        "refunded_usd": coalesce_zero("sum(usd) filter (where refunded)"),
    }
    sale_lines = lookup(
        sale_lines,
        views.catalog(market),
        "variant_key",
        "inner",
        seller_key="seller_key",
    )
    monthly_revenue = aggregate(sale_lines, ["seller_key", "month"], **aggregations)
    return join_all(monthly_revenue, views.sellers(market), "seller_key").select(
        "vendor_name", "month", *aggregations
    )


def snapshot_diff(
    spark: SparkSession,
    source: str,
    later: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """List the rows added, removed and changed from `source` to `later`, to review a load before use.

    Either path may be a snapshot store or an export. `later` may also be a combined export, and defaults
    to the one next to the source tables. The published `differences` table also has old and new values.
    """
    later = later or f"{source}/next_snapshot.parquet"
    (old_tables, _), (new_tables, new_paths) = read_exported_tables(
        spark, source
    ), read_exported_tables(spark, later)

    def compare_tables(base: Snapshot) -> Changes:
        diffs = (
            changed_rows(table, old_tables[table.name], new_tables[table.name])
            for table in EXPORTED_TABLES
        )
        return Changes(replaced={"differences": union(diffs)})

    snapshot = publish_once(
        spark, "snapshot_diff", source, output, compare_tables, new_paths, later=later
    )
    return snapshot.read("differences").drop("old_values", "new_values")
