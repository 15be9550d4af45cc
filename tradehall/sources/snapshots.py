"""Versioned snapshots with atomic commits across multiple Parquet tables.

A commit writes its files to a new directory and then renames a small JSON manifest into place.
Readers use the latest manifest, so they never see a partial write, and an interrupted commit can
simply be retried. A manifest may reference files from its base snapshot, so the cost of an append
or patch scales with the changed rows rather than the table size. A store supports only one writer
at a time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tradehall.concurrency import map_concurrently
from tradehall.marketplace import (
    Changes,
    Marketplace,
    RowFilter,
    everything,
    patch_rows,
)
from tradehall.operators.joins import aggregate, with_columns, union
from tradehall.schema import TABLES
from tradehall.sources.files import Location

# Number of similarly sized directories compacted into one, which keeps write amplification logarithmic.
FAN_IN = 8


@dataclass(frozen=True)
class TableFiles:
    """The Parquet directories of one table. `kind` selects its rows from a file shared by several tables.

    If `key` is set, the directories form a last-write-wins log in which `<column>_written` holds each
    value's version. `levels` holds the compaction level of each of the trailing directories.
    """

    schema: str
    folders: list[str]
    kind: str | None = None
    key: list[str] = field(default_factory=list)
    levels: list[int] = field(default_factory=list)

    def scan(self, spark: SparkSession) -> DataFrame:
        if self.kind is None:
            return spark.read.schema(self.schema).parquet(*self.folders)
        rows = spark.read.schema(f"{self.schema}, kind string").parquet(*self.folders)
        return rows.where(f"kind = '{self.kind}' or kind is null").drop("kind")

    def current(self, rows: DataFrame) -> DataFrame:
        """Deduplicate scanned rows by `key`, if set, keeping the latest value of each column."""
        if not self.key:
            return rows
        latest_exprs = {
            name: (
                f"max({name})"
                if name.endswith("_written")
                else f"max_by({name}, {name}_written)"
            )
            for name in rows.columns
            if name not in self.key
        }
        return aggregate(rows, self.key, **latest_exprs)


@dataclass(frozen=True)
class Snapshot:
    """A set of file-backed tables: the marketplace tables and any job-specific auxiliary tables.

    `patches` holds row-level updates that are merged on read. `applied` lists the feed files already
    processed by each job, and `commits` counts the commits in this snapshot's lineage, across all
    stores.
    """

    spark: SparkSession
    tables: dict[str, TableFiles] = field(default_factory=dict)
    patches: dict[str, TableFiles] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    applied: dict[str, list[str]] = field(default_factory=dict)
    commits: int = 0

    @property
    def folders(self) -> set[str]:
        all_files = (*self.tables.values(), *self.patches.values())
        return {folder for files in all_files for folder in files.folders}

    def read(self, name: str, row_filter: RowFilter = everything) -> DataFrame:
        """Read a table. The result is complete and up to date only for keys selected by `row_filter`."""
        files = self.tables[name]
        rows = files.scan(self.spark)
        if files.key:
            return files.current(row_filter(rows)).drop(
                *(c for c in rows.columns if c.endswith("_written"))
            )
        if patch := self.patches.get(name):
            # Spark knows the keys are distinct, so it skips the patch if no patched column is used.
            return patch_rows(
                rows, TABLES[name], patch.current(row_filter(patch.scan(self.spark)))
            )
        return rows

    def read_or(self, name: str, default: DataFrame) -> DataFrame:
        return self.read(name) if name in self.tables else default

    def marketplace(self) -> Marketplace:
        return Marketplace(self.spark, self.read)

    def marketplace_only(self) -> Snapshot:
        """Return a copy of this snapshot without job-specific notes and auxiliary tables."""
        tables = {name: files for name, files in self.tables.items() if name in TABLES}
        return replace(self, tables=tables, notes={})


class SnapshotStore:
    """A directory of versioned snapshots."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.root = Location(spark, folder)
        self._manifests = self.root / "_snapshots"

    def versions(self) -> list[int]:
        names = self._manifests.names()
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def open(self, version: int) -> Snapshot:
        manifest = json.loads(self._manifest(version).read_text())
        tables, patches = (
            {name: TableFiles(**files) for name, files in manifest[section].items()}
            for section in ("tables", "patches")
        )
        return Snapshot(self.spark, **manifest | {"tables": tables, "patches": patches})

    def latest(self, **notes: str) -> Snapshot | None:
        """Return the latest snapshot whose metadata includes all the given `notes`, or None."""
        snapshots = map(self.open, sorted(self.versions(), reverse=True))
        return next(
            (
                snapshot
                for snapshot in snapshots
                if notes.items() <= snapshot.notes.items()
            ),
            None,
        )

    def commit(
        self, base: Snapshot, changes: Changes, notes: dict | None = None
    ) -> Snapshot:
        """Write `changes` on top of `base` and publish the result as the next snapshot."""
        if conflicting_tables := changes.replaced.keys() & changes.appended.keys():
            raise ValueError(
                f"one commit cannot both replace and append to {sorted(conflicting_tables)}"
            )
        version = max(self.versions(), default=0) + 1
        attempt_id = f"{version:08d}-{uuid.uuid4().hex[:12]}"
        staged_writes: dict[str, DataFrame] = {}

        def stage_write(name: str, rows: DataFrame) -> str:
            folder = f"{self.root.uri}/{attempt_id}/{name}"
            staged_writes[folder] = rows
            return folder

        def stage_append(
            name: str, stored: TableFiles | None, rows: DataFrame, key: list[str]
        ) -> TableFiles:
            if key:
                value_columns = (column for column in rows.columns if column not in key)
                rows = with_columns(
                    rows,
                    **{
                        f"{column}_written": f"{base.commits}L"
                        for column in value_columns
                    },
                )
            retained, rows, level = self._make_room(
                stored or TableFiles(_ddl(rows), [], key=key), rows
            )
            folders = [*retained.folders, stage_write(name, rows)]
            return replace(
                retained,
                schema=_ddl(rows),
                folders=folders,
                levels=[*retained.levels, level],
            )

        tables = dict(base.tables)
        patches = dict(base.patches)
        for name, rows in changes.replaced.items():
            tables[name] = TableFiles(_ddl(rows), [stage_write(name, rows)])
            patches.pop(name, None)
        for name, rows in changes.appended.items():
            tables[name] = stage_append(name, tables.get(name), rows, [])
        for name, rows in changes.upserted.items():
            tables[name] = stage_append(name, tables.get(name), rows, rows.columns[:1])
        for name, rows in changes.patched.items():
            patches[name] = stage_append(
                f"{name}.patch", patches.get(name), rows, TABLES[name].row_keys
            )

        map_concurrently(
            self.spark,
            lambda folder: staged_writes[folder].write.parquet(folder),
            staged_writes,
        )
        snapshot = Snapshot(
            self.spark, tables, patches, notes or {}, base.applied, base.commits + 1
        )
        self._publish(snapshot, version, attempt_id)
        return snapshot

    def _make_room(
        self, stored: TableFiles, rows: DataFrame
    ) -> tuple[TableFiles, DataFrame, int]:
        """Plan compaction for an append.

        Return the retained files, the rows to write (with types widened to fit both existing and
        new data), and the new directory's compaction level.
        """
        levels, level = stored.levels, 0
        while levels[1 - FAN_IN :] == [level] * (FAN_IN - 1):
            levels, level = levels[: 1 - FAN_IN], level + 1
        num_retained = len(stored.folders) - len(stored.levels) + len(levels)
        if level:
            rows_to_compact = replace(
                stored, folders=stored.folders[num_retained:]
            ).scan(self.spark)
            rows = stored.current(union([rows_to_compact, rows]))
        elif stored.folders:
            rows = union([stored.scan(self.spark).limit(0), rows])
        return (
            replace(stored, folders=stored.folders[:num_retained], levels=levels),
            rows,
            level,
        )

    def _publish(self, snapshot: Snapshot, version: int, attempt_id: str) -> None:
        manifest = {
            "tables": {name: asdict(files) for name, files in snapshot.tables.items()},
            "patches": {
                name: asdict(files) for name, files in snapshot.patches.items()
            },
            "notes": snapshot.notes,
            "applied": snapshot.applied,
            "commits": snapshot.commits,
        }
        temp_file = self._manifests / f"{attempt_id}.draft"
        temp_file.write_text(json.dumps(manifest, indent=2))
        temp_file.move_to(self._manifest(version))

    def _manifest(self, version: int) -> Location:
        return self._manifests / f"{version:08d}.json"


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {type_}" for name, type_ in rows.dtypes)
