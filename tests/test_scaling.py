"""Test limits on the rows that jobs shuffle and write per task, per micro-batch and per run."""

from __future__ import annotations

import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.exports import FILE_TYPES, write_export, write_table
from tests.support.task_log import logged_tasks
from tests.test_plans import LARGE_SCALE_CONF
from tradehall import Changes, Marketplace, SnapshotStore, open_snapshot
from tradehall.operators import claims
from tradehall.operators.inserts import insert
from tradehall.plans import publish
from tradehall.reports import audits, customers, payments, sales, sellers
from tradehall.schema import TABLES
from tradehall.settings import BLOCK_ROWS_SETTING
from tradehall.sources.feed import as_requests
from tradehall.sources.snapshots import Snapshot
from tradehall.streaming.inserts import start_inserts

NUM_ROWS = 12_000
CLAIMS_SCHEMA = "seq long, claims array<string>, needs string"


@pytest.fixture(scope="module")
def market(spark) -> Marketplace:
    """Build a marketplace where row n references row n of its parents and order 0 has a third of all lines."""

    def build_table(name: str, num_rows: int, **overrides: str):
        defaults = {
            "string": "id",
            "bigint": "id",
            "date": "'2024-01-01'",
            "timestamp_ntz": "'2024-01-01'",
        }
        exprs = {
            column: defaults.get(type_, "1")
            for column, type_ in TABLES[name].types.items()
        }
        exprs |= {
            column: "0"
            for column in exprs
            if "country" in column or "currency" in column
        } | overrides
        cast_exprs = (
            f"cast({exprs[column]} as {type_}) as {column}"
            for column, type_ in TABLES[name].types.items()
        )
        return spark.range(0, num_rows, 1, 4).selectExpr(*cast_exprs)

    tables = {
        name: build_table(name, 1 if name in ("countries", "fx_rates") else NUM_ROWS)
        for name in TABLES
    }
    order_code_expr = f"if(id % 3 = 0, 0, (id div 3 + id % 3) % {NUM_ROWS - 1} + 1)"
    lines_df = build_table(
        "order_items",
        3 * NUM_ROWS,
        order_code=order_code_expr,
        stock_control_unit="id div 3",
    )
    return Marketplace.of(spark, **tables | {"order_items": lines_df})


def review_verdicts(spark, market):
    requests_df = as_requests(
        market.rows("reviews").withColumnRenamed("review_id", "seq"),
        "insert",
        "reviews",
    )
    return insert(market, requests_df, ["reviews"]).verdicts()


@pytest.mark.parametrize(
    "job",
    [
        sellers.seller_scorecard,
        payments.refunded_low_rated_orders,
        audits.audit_stored_rules,
        review_verdicts,
    ],
)
def test_no_task_reads_all_lines_of_skewed_order(
    spark, market, configure, tmp_path, job
):
    configure(
        LARGE_SCALE_CONF
        | {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
        }
    )
    with logged_tasks(spark, tmp_path) as tasks:
        job(spark, market).write.format("noop").mode("overwrite").save()
    assert 0 < max(task.fetched for task in tasks) < 0.6 * NUM_ROWS


def test_micro_batch_shuffle_and_write_volume_stays_bounded(
    spark, market, configure, tmp_path, output
):
    source = str(tmp_path / "source")
    feed_dir = tmp_path / "inbox"
    batch_metrics = []
    SnapshotStore(spark, source).commit(
        Snapshot(spark), Changes().in_full(market, TABLES)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    feed_dir.mkdir()
    for batch_id in range(3):
        seqs = range(100 * batch_id + 1, 100 * batch_id + 11)
        keys = ({"order_code": f"{n + 50}", "stock_control_unit": f"{n}"} for n in seqs)
        line_inserts = (made_up.request("insert", "order_items", **key) for key in keys)
        requests = [
            request | {"seq": seq}
            for seq, request in zip(seqs, made_up.feed(*line_inserts))
        ]
        write_table(
            f"{feed_dir}/{batch_id}.parquet", FILE_TYPES["change_feed"], requests
        )
        with logged_tasks(spark, tmp_path) as tasks:
            start_inserts(spark, source, str(feed_dir), output).awaitTermination()
        batch_metrics.append(
            (sum(task.shuffled for task in tasks), sum(task.written for task in tasks))
        )

    assert open_snapshot(spark, output).read("order_items").count() == 3 * NUM_ROWS + 30
    assert (
        len({written for _, written in batch_metrics}) == 1
        and max(map(sum, batch_metrics)) < NUM_ROWS / 10
    )


def test_exported_reports_reuse_joins_and_match_standalone_runs(
    spark, configure, monkeypatch, tmp_path, output
):
    ids = range(60)
    dimension_tables = {
        name: [made_up.row(name)] for name in ("shoppers", "sellers", "products")
    }
    export = write_export(
        tmp_path / "export",
        **dimension_tables,
        shop_orders=[made_up.row("shop_orders", n, order_code=str(n)) for n in ids],
        product_variants=[
            made_up.row("product_variants", n, stock_control_unit=str(n)) for n in ids
        ],
        order_items=[
            made_up.row("order_items", order_code=str(n), stock_control_unit=str(m))
            for n in ids
            for m in ids
        ],
    )
    reports = [
        sellers.top_export_vendors,
        sellers.vendor_customer_reach,
        sellers.global_vendors,
    ]
    reports += [customers.domestic_spend, sales.sold_variants]
    monkeypatch.setattr(
        publish, "STANDARD_REPORTS", {report.__name__: report for report in reports}
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    with logged_tasks(spark, tmp_path) as tasks:
        publish.report_suite_export(spark, export, output)

    assert sum(task.shuffled for task in tasks) < 4 * len(ids) ** 2
    for report in reports:
        assert_same_rows(
            open_snapshot(spark, output).read(report.__name__),
            report(spark, export).collect(),
        )


def test_conflict_chain_across_blocks_has_bounded_write_amplification(
    spark, configure, tmp_path
):
    configure({BLOCK_ROWS_SETTING: 50, "spark.sql.shuffle.partitions": 2})
    claims_expr = "array(string(id), string(id + 1)) as claims"
    chain_df = spark.range(800).selectExpr(
        "id as seq", claims_expr, "string(null) as needs"
    )
    with logged_tasks(spark, tmp_path) as tasks:
        assert_same_rows(
            claims.grant_claims(chain_df).select("seq"), zip(range(0, 800, 2))
        )
    assert sum(task.written for task in tasks) <= 4 * 800
