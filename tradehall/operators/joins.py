"""Shared join and aggregation helpers, all skew-safe even when one key holds a third of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

# Join keys: a column name, a sequence of names, or a mapping from left to right column names.
Keys = str | Sequence[str] | Mapping[str, str]


def key_pairs(on: Keys) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {key: key for key in ([on] if isinstance(on, str) else on)}


def aggregate(rows: DataFrame, by: str | Sequence[str], /, **columns: str) -> DataFrame:
    """Group by the `by` expressions and compute the named SQL aggregates."""
    group_exprs = [expr(key) for key in ([by] if isinstance(by, str) else by)]
    return rows.groupBy(*group_exprs).agg(
        *(expr(f"{sql} as {name}") for name, sql in columns.items())
    )


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    return (
        rows.withColumns({name: expr(sql) for name, sql in columns.items()})
        if columns
        else rows
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def empty(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    select_list = ", ".join(
        f"cast(null as {type_}) as {name}" for name, type_ in column_types.items()
    )
    return spark.sql(f"select {select_list} where false")


def _force_shuffle_key(key: str) -> str:
    """Wrap `key` in an identity expression that the planner treats as a new column.

    Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a
    shuffle. An input just grouped or joined by the same key would otherwise keep its partitioning,
    leaving all rows of the hot key in one task.
    """
    return f"greatest({key}, {key})"


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "left",
    /,
    **columns: str,
) -> DataFrame:
    """Add `columns`, given as SQL expressions over `lookup_df`, using a many-to-one join.

    Spark broadcasts `lookup_df` if it is small at runtime, and otherwise splits the hot keys of `rows`.
    """
    join_keys = key_pairs(on)
    right = lookup_df.selectExpr(
        *(
            f"{_force_shuffle_key(right_key)} as {left_key}"
            for left_key, right_key in join_keys.items()
        ),
        *(f"{sql} as {name}" for name, sql in columns.items()),
    )
    return with_columns(
        rows, **{key: _force_shuffle_key(key) for key in join_keys}
    ).join(right, list(join_keys), how)


def join_all(rows: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Inner join with all columns of `lookup_df`, handling skew as in `lookup`."""
    return lookup(
        rows,
        lookup_df,
        on,
        "inner",
        **{name: name for name in lookup_df.columns if name != on},
    )


def apply_patch(rows: DataFrame, patch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Update matching rows with the non-key columns of `patch`, including null values.

    If `patch` has a `<name>_written` column, `<name>` is updated only where that marker is not null.
    """
    update_columns = [name for name in patch.columns if name not in on]
    updates = patch.selectExpr(*on, f"struct({', '.join(update_columns)}) as patch")

    def build_column_sql(name: str) -> str:
        marker = (
            f"patch.{name}_written" if f"{name}_written" in update_columns else "patch"
        )
        return (
            f"if({marker} is null, {name}, patch.{name}) as {name}"
            if name in update_columns
            else name
        )

    return rows.join(updates, list(on), "left").selectExpr(
        *map(build_column_sql, rows.columns)
    )


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out step, since AQE cannot anticipate the increase in rows."""
    return rows.repartition(shuffle_partitions(rows), *keys)


def repeat_rows(
    rows: DataFrame, count_sql: str, index_column: str, chunk: int = 1000
) -> DataFrame:
    """Repeat each row `count_sql` times (at least once), numbering the copies from 1 in `index_column`.

    Copies are generated in chunks that are first distributed across the cluster, so no single
    array or task has to hold all copies of a row.
    """
    chunks = rows.selectExpr(
        "*", f"explode(sequence(1L, {count_sql}, {chunk})) as chunk_start"
    )
    indices_sql = (
        f"sequence(chunk_start, least(chunk_start + {chunk - 1}, {count_sql}))"
    )
    return repartition_for_fanout(chunks, *chunks.columns).selectExpr(
        *rows.columns, f"explode({indices_sql}) as {index_column}"
    )
