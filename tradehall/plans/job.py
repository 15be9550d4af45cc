"""Shared runner for batch jobs, with atomic and idempotent publishing.

A run is identified by its job name, parameters and input files. Rerunning it returns the existing
snapshot, while a changed source or feed produces a new one. Once a job has applied a feed file,
it never reapplies that file to the resulting snapshot or to any snapshot derived from it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tradehall.marketplace import Changes, Marketplace
from tradehall.sources.feed import feed_path, read_feed
from tradehall.sources.files import file_fingerprints
from tradehall.sources.scratch import new_folder, scratch_scope
from tradehall.sources.snapshots import Snapshot, SnapshotStore
from tradehall.sources.tables import open_snapshot


@dataclass(frozen=True)
class Result:
    outcome: DataFrame
    changes: Changes
    quarantine: DataFrame | None = None

    def all_changes(self) -> Changes:
        quarantine_tables = (
            {} if self.quarantine is None else {"quarantine": self.quarantine}
        )
        return self.changes | Changes(
            replaced={"outcome": self.outcome, **quarantine_tables}
        )


def publish_once(
    spark: SparkSession,
    job: str,
    source: str,
    output: str | None,
    transform: Callable[[Snapshot], Changes],
    also_read: Iterable[str] = (),
    applies: Iterable[str] = (),
    **parameters: object,
) -> Snapshot:
    """Apply `transform` to `source` and publish the result, unless `output` already contains this run.

    `also_read` lists additional input paths, and `applies` lists the fingerprints of the feed files
    the run consumes. An interrupted run publishes nothing, so a retry starts from the same state.
    """
    store = SnapshotStore(spark, output or new_folder(spark, job))
    base = open_snapshot(spark, source).marketplace_only()
    run_metadata = {
        name: str(value)
        for name, value in dict(job=job, source=source, **parameters).items()
    }
    if output:
        fingerprints = file_fingerprints(spark, {*base.folders, *also_read})
        run_metadata["inputs"] = fingerprints.selectExpr(
            "string(sum(cast(mark as decimal(38))))"
        ).first()[0]
        if existing_snapshot := store.latest(**run_metadata):
            return existing_snapshot
    if applied := sorted({*base.applied.get(job, ()), *applies}):
        base = replace(base, applied=base.applied | {job: applied})
    with scratch_scope(spark):
        return store.commit(base, transform(base), run_metadata)


def run_job(
    spark: SparkSession,
    job: str,
    source: str,
    output: str | None,
    transform: Callable[[Marketplace], Result],
    **parameters: object,
) -> DataFrame:
    """Publish the result of `transform` and return its outcome, read back from the snapshot."""

    def compute_changes(base: Snapshot) -> Changes:
        return transform(base.marketplace()).all_changes()

    return publish_once(spark, job, source, output, compute_changes, **parameters).read(
        "outcome"
    )


def run_feed_job(
    spark: SparkSession,
    job: str,
    source: str,
    output: str | None,
    feed: str | None,
    transform: Callable[[Marketplace, DataFrame], Result],
    dry_run: bool = False,
    **parameters: object,
) -> DataFrame:
    """Call `run_job` with a feed, skipping the files this job has already applied to `source`.

    A `dry_run` leaves the marketplace unchanged, so no files are recorded as applied.
    """
    path, pending_files, fingerprints = feed_path(source, feed), None, {}
    applied = set(open_snapshot(spark, source).applied.get(job, ()))
    if not dry_run and (output or applied):
        fingerprints = {
            file: str(fingerprint)
            for file, fingerprint in file_fingerprints(spark, [path]).collect()
        }
    if not applied.isdisjoint(fingerprints.values()):
        pending_files = [
            file
            for file, fingerprint in fingerprints.items()
            if fingerprint not in applied
        ]
        in_place = (
            output
            and SnapshotStore(spark, output).root.uri
            == SnapshotStore(spark, source).root.uri
        )
        if (
            in_place
            and not pending_files
            and (
                existing_snapshot := SnapshotStore(spark, output).latest(
                    job=job, feed=path
                )
            )
        ):
            return existing_snapshot.read("outcome")

    def transform_with_feed(market: Marketplace) -> Result:
        return transform(market, read_feed(spark, path, pending_files))

    feed_options = {"feed": path, "also_read": [path], "applies": fingerprints.values()}
    return run_job(
        spark, job, source, output, transform_with_feed, **feed_options, **parameters
    )
