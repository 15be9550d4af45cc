"""Test that snapshot commits are atomic and jobs publish exactly once."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows, assert_same_tables
from tests.support.exports import FILE_TYPES, write_export, write_table
from tests.support.row_by_row import ReferenceModel
from tradehall import Changes, Marketplace, SnapshotStore, open_snapshot
from tradehall.plans.ingest import ingest_products
from tradehall.plans.publish import local_price_list, snapshot_publish
from tradehall.plans.update import update_variants, upsert_fx_rates
from tradehall.reports.logistics import delivered_orders
from tradehall.schema import TABLES
from tradehall.sources import scratch, snapshots
from tradehall.sources.snapshots import Snapshot
from tradehall.sources.tables import SchemaMismatch


def test_publish_copies_all_values_and_registers_views(spark, unruly, output):
    model = ReferenceModel(unruly)

    column_stats_df = snapshot_publish(spark, unruly, output, view_prefix="copy_")

    expected = [
        (
            name,
            column,
            len(model.rows(name)),
            sum(row[column] is None for row in model.rows(name)),
        )
        for name, table in TABLES.items()
        for column in table.columns
    ]
    assert_same_rows(column_stats_df, expected)
    assert_same_tables(spark, output, model)
    for name, table in TABLES.items():
        view_df = spark.table(f"copy_{name}")
        assert dict(view_df.dtypes) == table.types
        assert all(output in file for file in view_df.inputFiles())


def test_publish_fails_on_missing_column_or_wrong_type(spark, tmp_path, output):
    export = write_export(tmp_path)
    invalid_table = pq.read_table(f"{export}/reviews.parquet").drop_columns(
        ["comment", "rating"]
    )
    pq.write_table(
        invalid_table.append_column("rating", pa.array([], pa.string())),
        f"{export}/reviews.parquet",
    )

    with pytest.raises(
        SchemaMismatch,
        match="reviews.rating should be int but is string.*comment.*missing",
    ):
        snapshot_publish(spark, export, output)
    assert SnapshotStore(spark, output).latest() is None


def test_failed_write_preserves_previous_snapshot(spark, output):
    store = SnapshotStore(spark, output)
    first_snapshot = store.commit(
        Snapshot(spark), Changes(replaced={"a": spark.range(1), "b": spark.range(1)})
    )
    failing_df = spark.range(1).selectExpr("raise_error('disk full') is null as id")

    with pytest.raises(Exception, match="disk full"):
        store.commit(
            first_snapshot, Changes(replaced={"a": spark.range(5), "b": failing_df})
        )

    assert store.versions() == [1] and store.latest().read("a").count() == 1


def test_appends_widen_types_and_use_size_tiered_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(snapshots, "FAN_IN", 3)
    store = SnapshotStore(spark, output)
    snapshot = Snapshot(spark)
    rows_written = []
    values = [1, 2, 3_000_000_000, *range(4, 13)]
    for value in values:
        snapshot = store.commit(
            snapshot, Changes(appended={"log": spark.sql(f"select {value} as n")})
        )
        rows_written.append(
            pq.read_table(
                snapshot.tables["log"].folders[-1].removeprefix("file:")
            ).num_rows
        )

    assert rows_written == [1, 1, 3, 1, 1, 3, 1, 1, 9, 1, 1, 3]
    assert_same_rows(store.latest().read("log"), zip(values))
    assert_same_rows(store.open(2).read("log"), [(1,), (2,)])


def test_patches_accumulate_across_stores_and_are_skipped_for_unpatched_columns(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "FAN_IN", 3)
    variants = [
        made_up.row("product_variants", n, stock_control_unit=c, color=c)
        for n, c in enumerate("ABC")
    ]
    state = open_snapshot(spark, write_export(tmp_path, product_variants=variants))
    for folder, column, values in (
        ("first", "stock_number", "('a', 1), ('b', 2)"),
        ("first", "color", "('b', 'red'), ('c', null)"),
        ("first", "stock_number", "('b', 3000000000)"),
        ("second", "color", "('b', 'blue')"),
    ):
        patch_df = spark.sql(
            f"select * from values {values} as t(variant_key, {column})"
        )
        state = SnapshotStore(spark, tmp_path / folder).commit(
            state, Changes(patched={"product_variants": patch_df})
        )

    result_df = open_snapshot(spark, tmp_path / "second").read("product_variants")
    assert_same_rows(
        result_df.select("color", "stock_number"),
        [("A", 1), ("blue", 3_000_000_000), (None, 20)],
    )
    assert not any(".patch" in file for file in result_df.select("price").inputFiles())


def test_feed_files_are_applied_once_and_new_files_are_detected(
    spark, tmp_path, output
):
    def write_feed_file(name: str, price: str, *variants: str) -> None:
        requests = (
            made_up.request("update", "product_variants", variant, price=price)
            for variant in variants
        )
        write_table(
            f"{feed_dir}/{name}.parquet",
            FILE_TYPES["change_feed"],
            made_up.feed(*requests),
        )

    (feed_dir := tmp_path / "the inbox").mkdir()
    variants = [
        made_up.row("product_variants", n, stock_control_unit=name)
        for n, name in enumerate("AB")
    ]
    write_feed_file("monday", "5", "A", "B")
    first_result = update_variants(
        spark, write_export(tmp_path, product_variants=variants), output, feed_dir
    ).collect()
    assert_same_rows(update_variants(spark, output, output, feed_dir), first_result)
    assert SnapshotStore(spark, output).versions() == [1]

    write_feed_file("tuesday", "7", "B")
    for _ in range(2):
        assert_same_rows(
            update_variants(spark, output, output, feed_dir), [(1, 7, 20, 1, 0)]
        )
    assert SnapshotStore(spark, output).versions() == [1, 2]
    assert update_variants(spark, output, feed=feed_dir).isEmpty()


def test_republish_creates_new_version_only_when_source_changes(
    spark, tmp_path, output
):
    rate_upsert = made_up.request(
        "upsert", "fx_rates", from_currency="x", to_currency="x", rate="3"
    )
    tables = {
        "countries": [made_up.row("countries")],
        "fx_rates": [made_up.row("fx_rates", rate="2")],
        "product_variants": [made_up.row("product_variants", price="10")],
        "change_feed": made_up.feed(rate_upsert),
    }
    source = write_export(tmp_path / "source", **tables)

    def publish_prices() -> list:
        return [
            row.local_price for row in local_price_list(spark, source, output).collect()
        ]

    assert publish_prices() == publish_prices() == [20]
    write_export(
        source,
        **tables | {"product_variants": [made_up.row("product_variants", price="100")]},
    )
    assert publish_prices() == [200]
    upsert_fx_rates(spark, source, source)
    assert publish_prices() == [300] and SnapshotStore(spark, output).versions() == [
        1,
        2,
        3,
    ]


def test_rerun_completes_interrupted_job_and_is_idempotent(
    spark, unruly, output, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(SnapshotStore, "_publish", raise_interrupted)
        ingest_products(spark, unruly, output)
    assert SnapshotStore(spark, output).latest() is None

    assert_same_rows(
        ingest_products(spark, unruly, output), ingest_products(spark, unruly, output)
    )

    model = ReferenceModel(unruly)
    for request in model.requests("insert", "products"):
        model.insert(request)
    assert SnapshotStore(spark, output).versions() == [1]
    assert_same_tables(spark, output, model)


def test_reports_run_on_plain_dataframes(spark, unruly):
    market = Marketplace.of(
        spark, shipments=spark.read.parquet(f"{unruly}/shipments.parquet")
    )
    assert_same_rows(delivered_orders(spark, market), delivered_orders(spark, unruly))
    assert market["reviews"].isEmpty()


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_file = get_first_input_file(scratch.scratch_table(spark.range(1)))
    with scratch.scratch_scope(spark):
        inner_file = get_first_input_file(scratch.scratch_table(spark.range(1)))
    assert outer_file.exists() and not inner_file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
