"""Shared job defaults and Spark session configuration."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import SparkSession

# Default reference time for jobs that take `as_of`. A fixed timestamp rather than the wall clock
# keeps reruns deterministic; scheduled runs pass their own value.
DEFAULT_AS_OF = datetime(2025, 7, 1)

BLOCK_ROWS_SETTING = "spark.tradehall.blockRows"
DEFAULT_BLOCK_ROWS = 100_000
BATCH_ROWS_SETTING = "spark.tradehall.batchRows"
DEFAULT_BATCH_ROWS = 1_000_000
STORED_ROWS_PER_REQUEST = 16

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled hash joins avoid two sorts; Spark uses them only if every partition is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load runs several hundred distinct stages; the default codegen cache holds only 100 entries.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Per-session class loaders cause generated code to be recompiled for tasks and for each stream.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive execution renders the whole plan for its listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column costs more than planning most reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def block_rows(spark: SparkSession) -> int:
    """Return the row limit for sequential processing in one task (see `operators.blocks`)."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def batch_rows(spark: SparkSession, stored_rows: int = 0) -> int:
    """Return the approximate number of requests a stream ingests per snapshot, regardless of backlog.

    Each batch scans the stored data. The default scales with `stored_rows`, so the total scan cost
    is proportional to the backlog size rather than to backlog size times `stored_rows`.
    """
    default = max(DEFAULT_BATCH_ROWS, stored_rows // STORED_ROWS_PER_REQUEST)
    return int(spark.conf.get(BATCH_ROWS_SETTING, str(default)))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SESSION_SETTINGS`. All jobs also accept externally built sessions."""
    builder = SparkSession.builder.appName("tradehall")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()
