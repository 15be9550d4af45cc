"""Incrementally aggregate requested units per hour and category from a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradehall.functions.times import hour_start
from tradehall.marketplace import Changes
from tradehall.operators.joins import aggregate, empty
from tradehall.operators.requests import parse_inserts
from tradehall.reports import views
from tradehall.schema import ORDER_ITEMS, TIME
from tradehall.sources.feed import feed_path, read_feed, select_requests
from tradehall.sources.scratch import new_folder
from tradehall.sources.snapshots import Snapshot
from tradehall.sources.tables import open_marketplace
from tradehall.streaming.runner import (
    DEFAULT_BATCHES,
    JOURNAL_TABLE,
    Trigger,
    load_current_snapshot,
    replay,
    start_feed_query,
)

TABLE = "hourly_demand"

_COLUMNS = {
    "hour_start": TIME,
    "category_name": "string",
    "requests": "bigint",
    "units": "bigint",
}


def start_hourly_demand(
    spark: SparkSession, source: str, inbox: str, output: str, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that aggregates order lines from `inbox` into the `hourly_demand` table.

    This measures demand, not sales, so stock checks and business rules are not applied. Each
    request is counted once, in the hour it was sent, even if it arrives late or is redelivered.
    """
    categories = views.categorised_catalog(open_marketplace(spark, source))

    def process_batch(
        snapshot: Snapshot, requests: DataFrame, batch_tables: list[str]
    ) -> Changes:
        variant_demand = aggregate(
            parse_inserts(requests, ORDER_ITEMS).where(
                "readable and quantity is not null"
            ),
            [f"{hour_start('sent_at')} as hour_start", "variant_key"],
            requests="count(*)",
            units="sum(quantity)",
        )
        batch_demand = variant_demand.join(categories, "variant_key").selectExpr(
            *_COLUMNS
        )
        demand = aggregate(
            _read_hourly_demand(snapshot).unionByName(batch_demand),
            ["hour_start", "category_name"],
            requests="sum(requests)",
            units="sum(units)",
        )
        return Changes(
            replaced={TABLE: demand}, appended={JOURNAL_TABLE: requests.select("seq")}
        )

    return start_feed_query(
        spark, source, inbox, output, "insert", ["order_items"], process_batch, trigger
    )


def _read_hourly_demand(snapshot: Snapshot) -> DataFrame:
    return snapshot.read_or(TABLE, empty(snapshot.spark, _COLUMNS))


def stream_hourly_demand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    feed: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the feed's order lines as a stream, and return the demand per hour and category."""
    output = output or new_folder(spark, "stream_hourly_demand")
    requests = select_requests(
        read_feed(spark, feed_path(source, feed)), "insert", ["order_items"]
    )

    def start_stream(inbox: str) -> StreamingQuery:
        return start_hourly_demand(spark, source, inbox, output)

    replay(requests, "seq", output, start_stream, batches)
    return _read_hourly_demand(load_current_snapshot(spark, source, output))
