"""Shared micro-batch runner for all streaming jobs.

A job's state is its latest snapshot, and each micro-batch commits a new one. The snapshot also
records which input has been processed, so replaying a batch after a restart is idempotent.
No watermark is used, so late rows are never dropped.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradehall.marketplace import Changes
from tradehall.operators.joins import union
from tradehall.settings import batch_rows
from tradehall.sources.feed import FEED_SCHEMA, select_requests
from tradehall.sources.files import Location
from tradehall.sources.scratch import scratch_scope, scratch_table
from tradehall.sources.snapshots import Snapshot, SnapshotStore
from tradehall.sources.tables import open_snapshot

DEFAULT_BATCHES = 3

# Keyword arguments for `DataStreamWriter.trigger`. None means `availableNow`: stop once caught up.
Trigger = Mapping[str, object] | None

# The table that records the `seq` of every request a job has processed.
JOURNAL_TABLE = "journal"


def load_current_snapshot(spark: SparkSession, source: str, output: str) -> Snapshot:
    """Return the job's latest snapshot, or the source snapshot if none has been committed yet."""
    return (
        SnapshotStore(spark, output).latest()
        or open_snapshot(spark, source).marketplace_only()
    )


def read_inbox(spark: SparkSession, inbox: str, schema: str) -> DataFrame:
    """Read the Parquet files under `inbox` recursively as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox)
    )


def start_query(
    stream: DataFrame,
    source: str,
    output: str,
    process_batch: Callable[[Snapshot, DataFrame], tuple[Changes, dict] | None],
    order_by: str,
    trigger: Trigger = None,
    partition_columns: Iterable[str] = (),
    scanned: Collection[str] = (),
) -> StreamingQuery:
    """Start a query that commits any changes and metadata `process_batch` returns per micro-batch.

    A large backlog is processed in chunks, in ascending order of the numeric expression
    `order_by`, regardless of file boundaries. Each micro-batch is staged by `partition_columns` so
    that `process_batch` can benefit from partition pruning. Chunk size grows with the size of the
    `scanned` tables, which `process_batch` reads for every chunk (see `batch_rows`).
    """
    spark = stream.sparkSession

    def count_stored_rows() -> int:
        tables = load_current_snapshot(spark, source, output).tables
        scans = [
            tables[name].scan(spark).selectExpr("1 as row")
            for name in scanned
            if name in tables
        ]
        return union(scans).count() if scans else 0

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            for chunk in _split_backlog(
                scratch_table(batch_df, *partition_columns, reader=spark),
                order_by,
                count_stored_rows,
            ):
                snapshot = load_current_snapshot(spark, source, output)
                with scratch_scope(spark):
                    if result := process_batch(snapshot, chunk):
                        SnapshotStore(spark, output).commit(snapshot, *result)

    writer = stream.writeStream.foreachBatch(on_batch).trigger(
        **(trigger or {"availableNow": True})
    )
    return writer.option("checkpointLocation", f"{output}/progress").start()


def _split_backlog(
    df: DataFrame, order_by: str, count_stored_rows: Callable[[], int]
) -> Iterator[DataFrame]:
    spark, row_count = df.sparkSession, df.count()
    num_slices = math.ceil(
        row_count
        / batch_rows(spark, count_stored_rows() if row_count > batch_rows(spark) else 0)
    )
    if num_slices <= 1:
        yield df
        return
    sliced = scratch_table(_assign_slices(df, order_by, num_slices), "slice")
    for index in range(num_slices):
        yield sliced.where(f"int(slice) = {index}").drop("slice")


def start_feed_query(
    spark: SparkSession,
    source: str,
    inbox: str,
    output: str,
    op: str,
    tables: Collection[str],
    process_batch: Callable[[Snapshot, DataFrame, list[str]], Changes],
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a query that passes unprocessed requests and their target tables to `process_batch`.

    Requests are deduplicated against the journal, so `process_batch` must append at least their
    `seq` to it.
    """

    def process_new_requests(
        snapshot: Snapshot, requests: DataFrame
    ) -> tuple[Changes, dict] | None:
        summary = _summarize_requests(requests)
        last_seq = snapshot.notes.get("last_seq")
        if summary.tables and last_seq is not None and summary.first <= last_seq:
            processed = snapshot.read(JOURNAL_TABLE).where(
                f"seq between {summary.first} and {summary.last}"
            )
            requests = scratch_table(
                requests.join(processed, "seq", "left_anti"), "target_table"
            )
            summary = _summarize_requests(requests)
        if not summary.tables:
            return None
        metadata = {
            "last_seq": (
                summary.last if last_seq is None else max(summary.last, last_seq)
            )
        }
        return process_batch(snapshot, requests, summary.tables), metadata

    stream = select_requests(read_inbox(spark, inbox, FEED_SCHEMA), op, tables)
    return start_query(
        stream,
        source,
        output,
        process_new_requests,
        "seq",
        trigger,
        ["target_table"],
        tables,
    )


def _summarize_requests(requests: DataFrame):
    agg_exprs = (
        "min(seq) as first",
        "max(seq) as last",
        "collect_set(target_table) as tables",
    )
    return requests.selectExpr(*agg_exprs).first()


def replay(
    df: DataFrame,
    order_by: str,
    output: str,
    start_stream: Callable[[str], StreamingQuery],
    batches: int = DEFAULT_BATCHES,
) -> None:
    """Replay `df` into an inbox directory in slices ordered by the SQL expression `order_by`.

    After each slice, `start_stream(inbox)` resumes the query from its checkpoint and runs it until
    it catches up. Rerunning an interrupted replay continues where it left off.
    """
    root = Location(df.sparkSession, output)
    outbox, inbox = root / "outbox", root / "inbox"
    if not outbox.exists():
        staging_dir = root / f"outbox-{uuid.uuid4().hex}"
        _assign_slices(df, order_by, batches).write.parquet(
            staging_dir.uri, partitionBy="slice"
        )
        staging_dir.move_to(outbox)
    if inbox.exists():
        start_stream(inbox.uri).awaitTermination()
    for name in outbox.names():
        if name.startswith("slice="):
            (outbox / name).move_to(inbox / name)
            start_stream(inbox.uri).awaitTermination()


def _assign_slices(df: DataFrame, order_by: str, num_slices: int) -> DataFrame:
    percentiles = ", ".join(
        f"{(index + 1) / num_slices}d" for index in range(num_slices)
    )
    upper_bounds = df.selectExpr(
        f"percentile_approx({order_by}, array({percentiles}))"
    ).scalar()
    index_expr = f"size(filter(slice_ends, slice_end -> slice_end < {order_by}))"
    return df.withColumn("slice_ends", upper_bounds).selectExpr(
        *df.columns, f"lpad({index_expr}, 6, '0') as slice"
    )
