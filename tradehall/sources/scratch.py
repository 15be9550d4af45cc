"""Materialized intermediate results that survive executor loss.

Results are stored under `spark.checkpoint.dir`, which must point to shared storage on a cluster.
Scratch tables not already cleaned up by a scope are deleted on process exit.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tradehall.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()
_scratch_folders: dict[str, str] = {}
_scratch_tables: ContextVar[list[str] | None] = ContextVar(
    "scratch_tables", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            folder = tempfile.mkdtemp(prefix="tradehall-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/tradehall/{prefix}-{uuid.uuid4().hex}"


def _scratch_folder(spark: SparkSession) -> str:
    """Return this process's scratch directory under the shared directory."""
    shared_root = shared_folder(spark)
    candidate_path = new_folder(spark, "scratch")
    if _scratch_folders.setdefault(shared_root, candidate_path) == candidate_path:
        atexit.register(_remove_if_reachable, Location(spark, candidate_path))
    return _scratch_folders[shared_root]


def _remove_if_reachable(folder: Location) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` so that multiple consumers can reuse the result without recomputing it."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(
    rows: DataFrame, *partition_by: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write `rows` as Parquet and read them back, using their own session unless `reader` is given.

    This costs more than a checkpoint, but gives the optimizer accurate sizes and allows column and
    partition pruning. Iterative jobs need this, as checkpoint size estimates compound per iteration.
    """
    spark = reader or rows.sparkSession
    folder = f"{_scratch_folder(spark)}/{uuid.uuid4().hex}"
    if (tracked_folders := _scratch_tables.get()) is not None:
        tracked_folders.append(folder)
    rows.write.parquet(folder, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables written inside the block and delete them on exit."""
    tracked_folders: list[str] = []
    token = _scratch_tables.set(tracked_folders)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for folder in tracked_folders:
            Location(spark, folder).remove()


def scratch_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize `compute()` as a scratch table and clean up its intermediate tables and shuffle files.

    Shuffle cleanup is enabled temporarily, as Spark otherwise keeps the files until garbage collection.
    """
    outer_context = copy_context()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark):
            return outer_context.run(scratch_table, compute())
    finally:
        if previous_setting is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
        elif previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
