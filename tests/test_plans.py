"""Test the physical plan properties that determine query scalability."""

from __future__ import annotations

import re

import pytest

from tradehall import open_marketplace
from tradehall.operators.batch import MaterializedBatch
from tradehall.operators.claims import flag_duplicate_keys
from tradehall.operators.joins import aggregate, lookup
from tradehall.plans.publish import STANDARD_REPORTS
from tradehall.reports import payments, sales

# Simulate large tables by disabling broadcast joins and lowering skew thresholds to kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": 40,
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_share(df) -> float:
    partition_sizes = df.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def lopsided(spark):
    """Return skewed requests where a third of the rows share one key."""
    key_expr = "if(id % 3 = 0, 'hot', string(id div 2)) as key"
    ids_df = spark.range(0, 30_000, 1, 8)
    return ids_df.selectExpr(
        "id as seq", key_expr, "true as eligible", "md5(string(id)) as body"
    )


@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_reports_need_no_broadcast_cross_join_window_or_python_udf(
    spark, sample, configure, name
):
    configure(LARGE_SCALE_CONF)
    forbidden_operators = "Broadcast|CartesianProduct|Window|EvalPython|MapInArrow"
    assert not re.findall(
        forbidden_operators, get_executed_plan(STANDARD_REPORTS[name](spark, sample))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    read_schema = "ReadSchema: struct<stock_control_unit:string,quantity:int,unit_price:decimal(12,2)>"
    assert read_schema in get_executed_plan(sales.category_sales(spark, sample))
    refunds_plan = get_executed_plan(payments.refunded_low_rated_orders(spark, sample))
    pushed_filters = "".join(re.findall(r"PushedFilters: \[.*?\]", refunds_plan))
    assert (
        "GreaterThan(refund_amount,0.00)" in pushed_filters
        and "LessThan(rating,3)" in pushed_filters
    )


def test_aggregate_lookup_splits_skewed_partition(lopsided, configure):
    configure(LARGE_SCALE_CONF)
    totals_df = aggregate(lopsided, "key", requests="count(*)")
    assert max_partition_share(lopsided.join(totals_df, "key")) > 0.33
    assert (
        max_partition_share(lookup(lopsided, totals_df, "key", requests="requests"))
        < 0.1
    )


def test_flag_duplicate_keys_splits_skewed_partition(lopsided, configure):
    configure(LARGE_SCALE_CONF)
    assert (
        max_partition_share(
            flag_duplicate_keys(lopsided, lopsided.where("seq = 1"), ["key"])
        )
        < 0.1
    )


@pytest.mark.parametrize("report", [sales.sold_variants, sales.line_price_gap])
def test_sort_distributes_hot_key_across_partitions(spark, sample, configure, report):
    configure(
        LARGE_SCALE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    assert max_partition_share(report(spark, sample)) < 0.05


def test_batch_is_broadcast_only_within_threshold(spark, sample, configure):
    market = open_marketplace(spark, sample)
    lines_df = market["order_items"]
    batch = MaterializedBatch(market["shop_orders"].where("order_id <= 10"))

    configure({"spark.sql.autoBroadcastJoinThreshold": "1KB"})
    assert (
        batch.narrow(lines_df, "order_key").count()
        == lines_df.join(batch.rows, "order_key").count()
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": 8 * batch.size - 1})
    assert batch.narrow(lines_df, "order_key") is lines_df


def test_batch_above_broadcast_threshold_still_filters_most_unmatched_rows(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    df = spark.range(100_000).selectExpr("id", "string(id) as key")
    filtered_df = MaterializedBatch(df.where("id < 4000")).narrow(df, "key")
    matched_count, total_count = filtered_df.selectExpr(
        "count_if(id < 4000)", "count(*)"
    ).first()
    assert matched_count == 4_000 and total_count < 12_000
