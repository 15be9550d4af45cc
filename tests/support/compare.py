"""Assertion helpers that compare results as multisets of rows, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tradehall import open_snapshot
from tradehall.concurrency import map_concurrently
from tradehall.schema import TABLES


def _to_multiset(rows: DataFrame | Iterable) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, label=""
) -> None:
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    if unexpected or missing:
        raise AssertionError(
            f"{label}\n{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"
        )


def assert_same_tables(spark, output_dir: str, model) -> None:
    """Assert that all 14 tables in the latest snapshot match the reference model.

    Generated IDs only need to be unique and above the last stored ID; their exact values are ignored.
    """
    snapshot = open_snapshot(spark, output_dir)
    rows_by_table = map_concurrently(
        spark, lambda name: snapshot.read(name).collect(), TABLES
    )
    for name, table in TABLES.items():
        assert snapshot.read(name).columns == table.columns
        rows = [row.asDict() for row in rows_by_table[name]]
        if table.id:
            assert len({row[table.id] for row in rows} - {None}) == len(rows), name
            for row in rows:
                if row[table.id] > model.last_stored_id[name]:
                    row[table.id] = None
        expected = (
            [row.get(column) for column in table.columns] for row in model.rows(name)
        )
        assert_same_rows((row.values() for row in rows), expected, name)


def assert_quarantined(
    spark, output_dir: str, model, rejected_seqs: Iterable[int]
) -> None:
    """Assert that the quarantine table contains exactly the rejected requests, unmodified."""
    rejected_seqs = set(rejected_seqs)
    expected = [request for request in model.feed if request["seq"] in rejected_seqs]
    quarantine_df = (
        open_snapshot(spark, output_dir).read("quarantine").where("reason is not null")
    )
    columns = [column for column in quarantine_df.columns if column != "reason"]
    assert_same_rows(
        quarantine_df.select(columns), ([row[c] for c in columns] for row in expected)
    )
