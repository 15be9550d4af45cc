"""Streaming inserts, each validated against the marketplace state at the time it arrives.

Each batch appends its accepted rows and updates only the affected stock, order totals and units
sold, so shuffle and write volumes do not grow with the stored tables. It still scans their key
columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradehall.marketplace import Changes
from tradehall.operators.inserts import VisibilityOrder, insert
from tradehall.operators.joins import aggregate, empty, union
from tradehall.operators.requests import quarantine
from tradehall.rules import Limits
from tradehall.schema import MONEY_TOTAL, TABLES
from tradehall.settings import DEFAULT_AS_OF
from tradehall.sources.feed import feed_path, read_feed, select_requests
from tradehall.sources.scratch import new_folder
from tradehall.sources.snapshots import Snapshot
from tradehall.streaming.runner import (
    DEFAULT_BATCHES,
    JOURNAL_TABLE,
    Trigger,
    load_current_snapshot,
    replay,
    start_feed_query,
)

_VALIDATION_RESULT_SCHEMA = {
    "seq": "bigint",
    "target_table": "string",
    "reason": "string",
}
_EFFECT_SCHEMA = {"variant_key": "string", "quantity": "int", "amount": MONEY_TOTAL}

# Columns journaled for an accepted request: the stock deducted or the amount charged.
_EFFECT_COLUMNS_BY_TABLE = {
    "order_items": ("variant_key", "quantity"),
    "payments": ("amount",),
}


def start_inserts(
    spark: SparkSession,
    source: str,
    inbox: str,
    output: str,
    tables: Sequence[str] = tuple(TABLES),
    as_of: datetime | None = None,
    trigger: Trigger = None,
    limits: Limits = Limits(),
) -> StreamingQuery:
    """Start a query that applies inserts for `tables` from `inbox` on top of `source`.

    Orders must not be dated after `as_of`, which defaults to the start time of their batch.
    """

    def process_batch(
        snapshot: Snapshot, requests: DataFrame, batch_tables: list[str]
    ) -> Changes:
        now = as_of or datetime.now(UTC).replace(tzinfo=None)
        result = insert(
            snapshot.marketplace(),
            requests,
            batch_tables,
            now,
            VisibilityOrder.ARRIVAL,
            limits=limits,
        )
        journal = union(
            _build_journal_entries(table, df) for table, df in result.judged.items()
        )
        logs = {JOURNAL_TABLE: journal, "quarantine": quarantine(requests, journal)}
        return result.changes | Changes(appended=logs)

    return start_feed_query(
        spark, source, inbox, output, "insert", tables, process_batch, trigger
    )


def _build_journal_entries(table: str, validated: DataFrame) -> DataFrame:
    exprs = {
        name: f"if(reason is null, {name}, null)"
        for name in _EFFECT_COLUMNS_BY_TABLE.get(table, ())
    }
    effect_columns = (
        f"cast({exprs.get(name, 'null')} as {dtype}) as {name}"
        for name, dtype in _EFFECT_SCHEMA.items()
    )
    return validated.selectExpr(*_VALIDATION_RESULT_SCHEMA, *effect_columns)


def stream_marketplace_inserts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    feed: str | None = None,
    batches: int = DEFAULT_BATCHES,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Replay the inserts for all tables as a stream, and return each request's validation result.

    A child row that arrives before its parent is rejected and never retried. A payment is charged
    only for the order lines that arrived before it.
    """
    _, journal = _replay_inserts(
        spark, source, output, feed, batches, list(TABLES), as_of
    )
    return journal.selectExpr(*_VALIDATION_RESULT_SCHEMA, "amount as charged_amount")


def stream_order_intake(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    feed: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the feed's order lines as a stream, and return one row per variant sold.

    Each row has the variant's accepted lines and units, its remaining stock and its product's
    total units sold.
    """
    snapshot, journal = _replay_inserts(
        spark, source, output, feed, batches, ["order_items"]
    )
    marketplace = snapshot.marketplace()
    accepted = aggregate(
        journal.where("reason is null"),
        "variant_key",
        accepted_lines="count(*)",
        accepted_units="sum(quantity)",
    )
    return (
        accepted.join(marketplace["product_variants"], "variant_key")
        .join(marketplace["products"], "product_key", "left")
        .selectExpr(
            "stock_control_unit",
            "accepted_lines",
            "accepted_units",
            "bigint(stock_number) as stock_number",
            "bigint(total_sold) as total_sold",
        )
    )


def _replay_inserts(
    spark: SparkSession,
    source: str,
    output: str | None,
    feed: str | None,
    batches: int,
    tables: list[str],
    as_of: datetime = DEFAULT_AS_OF,
) -> tuple[Snapshot, DataFrame]:
    output = output or new_folder(spark, "stream_inserts")
    requests = select_requests(
        read_feed(spark, feed_path(source, feed)), "insert", tables
    )

    def start_stream(inbox: str) -> StreamingQuery:
        return start_inserts(spark, source, inbox, output, tables, as_of)

    replay(requests, "seq", output, start_stream, batches)
    snapshot = load_current_snapshot(spark, source, output)
    return snapshot, snapshot.read_or(
        JOURNAL_TABLE, empty(spark, _VALIDATION_RESULT_SCHEMA | _EFFECT_SCHEMA)
    )
