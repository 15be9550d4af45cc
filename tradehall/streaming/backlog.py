"""Incrementally maintain each carrier's backlog from a stream of tracking updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradehall.functions.text import match_key
from tradehall.marketplace import Changes, Marketplace
from tradehall.operators.batch import MaterializedBatch
from tradehall.operators.joins import aggregate, lookup
from tradehall.operators.requests import quarantine
from tradehall.operators.updates import update
from tradehall.reports import views
from tradehall.rules import EDITABLE_COLUMNS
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

TABLE = "carrier_backlog"


def start_carrier_backlog(
    spark: SparkSession, source: str, inbox: str, output: str, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that merges shipment updates from `inbox` and maintains `carrier_backlog`.

    The full shipments table is aggregated only once. After that, each batch subtracts the old
    state of the shipments it updates and adds their new state.
    """
    origin = open_marketplace(spark, source)

    def process_batch(
        snapshot: Snapshot, requests: DataFrame, batch_tables: list[str]
    ) -> Changes:
        result = update(
            snapshot.marketplace(), requests, "shipments", EDITABLE_COLUMNS["shipments"]
        )
        counts = snapshot.read_or(TABLE, _initial_counts(origin)).unionByName(
            _backlog_deltas(origin, result.rows), allowMissingColumns=True
        )
        backlog = aggregate(
            counts,
            "carrier_key",
            carrier_name="max(carrier_name)",
            shipments="sum(shipments)",
            undelivered="sum(undelivered)",
            newly_delivered="sum(newly_delivered)",
        ).where("carrier_name is not null")
        logs = {
            JOURNAL_TABLE: result.verdicts,
            "quarantine": quarantine(requests, result.verdicts),
        }
        return result.changes | Changes(replaced={TABLE: backlog}, appended=logs)

    return start_feed_query(
        spark, source, inbox, output, "update", ["shipments"], process_batch, trigger
    )


def _initial_counts(origin: Marketplace) -> DataFrame:
    counts = aggregate(
        origin["shipments"],
        "carrier_key",
        shipments="count(*)",
        delivered="count(delivered_at)",
    )
    return (
        views.carriers(origin)
        .join(counts, "carrier_key", "left")
        .selectExpr(
            "carrier_key",
            "carrier_name",
            "coalesce(shipments, 0) as shipments",
            "coalesce(shipments - delivered, 0) as undelivered",
            "0L as newly_delivered",
        )
    )


def _backlog_deltas(origin: Marketplace, updated: DataFrame) -> DataFrame:
    """Return two delta rows per updated shipment: -1 for its old state and +1 for its new state."""
    origin = MaterializedBatch(updated.select("order_key")).narrow_tables(
        origin, "order_key", "shipments"
    )
    initially_undelivered = origin["shipments"].where("delivered_at is null")
    signed_states = lookup(
        updated, initially_undelivered, "order_key", was_open="true"
    ).selectExpr(
        "was_open",
        f"""stack(2, -1L, stored.carrier_key, stored.delivered_at,
                      1L, {match_key("carrier_name")}, delivered_at)
            as (sign, carrier_key, delivered_at)""",
    )
    return signed_states.selectExpr(
        "carrier_key",
        "sign as shipments",
        "if(delivered_at is null, sign, 0) as undelivered",
        "if(was_open and delivered_at is not null, sign, 0) as newly_delivered",
    )


def stream_carrier_backlog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    feed: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the feed's tracking updates as a stream, and return each carrier's final counts.

    `newly_delivered` counts the shipments that were undelivered in `source` and are now delivered.
    """
    output = output or new_folder(spark, "stream_carrier_backlog")
    requests = select_requests(
        read_feed(spark, feed_path(source, feed)), "update", ["shipments"]
    )

    def start_stream(inbox: str) -> StreamingQuery:
        return start_carrier_backlog(spark, source, inbox, output)

    replay(requests, "seq", output, start_stream, batches)
    snapshot = load_current_snapshot(spark, source, output)
    return snapshot.read_or(
        TABLE, _initial_counts(open_marketplace(spark, source))
    ).drop("carrier_key")
