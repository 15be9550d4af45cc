"""Collect per-task shuffle and output metrics from a Spark event log."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple


class Task(NamedTuple):
    """Metrics for one task: shuffle records read and written, output records, and shuffle bytes written."""

    fetched: int
    shuffled: int
    written: int
    shuffled_bytes: int


@contextmanager
def logged_tasks(spark, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with metrics for the tasks that ran in the block."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    tasks = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()

    for event in map(json.loads, (folder / log_name).read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            fetched = metrics["Shuffle Read Metrics"]["Total Records Read"]
            shuffled = metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            shuffled_bytes = metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            tasks.append(
                Task(
                    fetched,
                    shuffled,
                    metrics["Output Metrics"]["Records Written"],
                    shuffled_bytes,
                )
            )
