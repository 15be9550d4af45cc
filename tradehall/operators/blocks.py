"""Work that depends on arrival order, spread over the cluster.

Stock, chains of updates and running totals are sequential within a key. Most keys are small and
simply go through one task each. A hot key is cut into consecutive *blocks* of bounded size that
run side by side, and what one block hands to the next is worked out from per-block summaries.
The results are always exact.
"""

from __future__ import annotations

import inspect
import math
from collections.abc import Callable, Sequence
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradehall.operators.joins import (
    aggregate,
    with_columns,
    lookup,
    shuffle_partitions,
    union,
)
from tradehall.settings import block_rows
from tradehall.sources.scratch import checkpoint, scratch_table

# Positions in the arrival order: that of a stored row, and the end of time.
MIN_BIGINT = f"{-(2**63)}L"
MAX_BIGINT = f"{2**63 - 1}L"

# A chain that has to be decided from front to back is cut into this many parts at a time.
_PARTS = 8

_PRECEDING_FRAME = "rows between unbounded preceding and 1 preceding"
_COMBINE = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def preceding_window(by: Sequence[str], order: Sequence[str]) -> str:
    """The window clause for all rows of a group that come before the current one."""
    return f"over (partition by {', '.join(by)} order by {', '.join(order)} {_PRECEDING_FRAME})"


def assign_blocks(rows: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Give consecutive runs of the `count` rows, none longer than the block size, a rising `block`."""
    limit = block_rows(rows.sparkSession)
    if count <= limit:
        return rows.selectExpr("*", "0 as block")
    ranges = rows.repartitionByRange(
        min(count // limit, shuffle_partitions(rows)), *order
    )
    # The low 33 bits of this id count the rows of a partition.
    numbered = with_columns(
        ranges.sortWithinPartitions(*order), block="monotonically_increasing_id()"
    )
    return checkpoint(
        with_columns(numbered, block=f"block - block % {2**33} % {limit}")
    )


def split_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    at_most: float = math.inf,
) -> tuple[DataFrame, DataFrame | None]:
    """The rows of keys that fit one block, and those of hot keys, if any, cut into blocks.

    `at_most` is a known bound on the rows of one key, which can save looking for hot ones.
    """
    limit = block_rows(rows.sparkSession)
    if at_most <= limit:
        return rows.selectExpr("*", "0 as block"), None
    rows, keys = checkpoint(rows), list(keys)
    hot_keys = aggregate(rows, keys, size="count(*)").where(f"size > {limit}")
    count = hot_keys.selectExpr("sum(size)").first()[0]
    if count is None:
        return rows.selectExpr("*", "0 as block"), None
    hot_keys = scratch_table(hot_keys)
    cold = rows.join(hot_keys, keys, "left_anti").selectExpr("*", "0 as block")
    return cold, assign_blocks(
        rows.join(hot_keys, keys, "left_semi"), [*keys, *order], count
    )


def walk(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    start: Callable[[], Callable[..., tuple]],
    outputs: str,
) -> DataFrame:
    """Pass each group's rows, in order, through a stateful step and append what it returns.

    `start()` makes a fresh step for every group. The step's parameters are column names, and it
    returns one value for each column of the DDL `outputs`. Only those columns leave the JVM.
    Groups stream through in Arrow batches; none is held in memory.
    """
    inputs = list(inspect.signature(start()).parameters)
    added = StructType.fromDDL(outputs)
    result_type = pa.struct(to_arrow_schema(added))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current = step = None
        for batch in batches:
            groups, arguments = (
                zip(*(batch.field(c).to_pylist() for c in names))
                for names in (by, inputs)
            )
            results = []
            for group, values in zip(groups, arguments):
                if group != current:
                    current, step = group, start()
                results.append(step(*values))
            yield pa.array(results, result_type)

    # Marked like this, the function keeps its sorted input: no filter or join moves below it.
    stepper = arrow_udf(run, added).asNondeterministic()
    ordered = rows.repartition(*by).sortWithinPartitions(*by, *order)
    stepped = ordered.withColumn(
        "stepped", stepper(struct(*dict.fromkeys([*by, *inputs])))
    )
    return stepped.selectExpr(*rows.columns, "stepped.*")


def evaluate_until_stable(
    rows: DataFrame,
    keys: Sequence[str],
    judge: Callable[[DataFrame], DataFrame],
    revise: Callable[[DataFrame], DataFrame],
    at_most: float = math.inf,
) -> DataFrame:
    """Judge each key's rows in `seq` order, where every verdict changes the state for the next.

    `judge` walks each block from a guess of its opening state, which `rows` carries and which is
    right for a key's first block. `revise` derives better guesses from the judged rows and marks
    the changed ones as `revised`. Each pass gets at least one more block right, and blocks soon
    forget their opening state, so a few passes usually settle a hot key of any size. Only blocks
    with a changed guess are walked again, and a key without any leaves the loop.
    """
    cold, hot = split_hot_keys(rows, keys, ["seq"], at_most)
    settled = [judge(cold)]
    walked = [] if hot is None else [judge(hot)]
    while walked:
        judged = checkpoint(union(walked))
        guesses = revise(judged)
        stale = scratch_table(
            guesses.where("revised").select(*keys, "block").distinct()
        )
        if stale.isEmpty():
            settled.append(judged)
            break
        unsettled = stale.select(*keys).distinct()
        settled.append(judged.join(unsettled, list(keys), "left_anti"))
        guesses = lookup(
            lookup(guesses, unsettled, keys, "inner"),
            stale,
            [*keys, "block"],
            stale="true",
        )
        unchanged = guesses.where("stale is null").select(judged.columns)
        walked = [judge(guesses.where("stale").select(hot.columns)), unchanged]
    return union(settled).drop("block")


def decide_in_order(
    pending: DataFrame,
    order: Sequence[str],
    judge: Callable[[DataFrame, bool], DataFrame],
    after: Callable[[DataFrame, DataFrame], DataFrame],
) -> list[DataFrame]:
    """Decide requests whose verdicts may depend on any earlier one, and return the verdicts in parts.

    Rows that are equal in the number `order[0]` are one request. `judge(blocks, alone)` decides what
    it can in all blocks at once, which includes the first request, and everything if the block is
    `alone`. `after(rows, decided)` is the undecided rows as those verdicts leave them.

    Passes over all blocks go on while each halves the open rows. What is left then is a long chain.
    It is decided from front to back, so no row is handled more than a logarithmic number of times.
    """
    decided, before, count = [], math.inf, pending.count()
    while block_rows(pending.sparkSession) < count <= before / 2:
        decided.append(checkpoint(judge(assign_blocks(pending, order, count), False)))
        pending = scratch_table(after(pending, decided[-1]))
        before, count = count, pending.count()

    def front_to_back(rows: DataFrame, count: int) -> list[DataFrame]:
        parts = min(math.ceil(count / block_rows(rows.sparkSession)), _PARTS)
        turn = order[0]
        if parts <= 1:
            return (
                [checkpoint(judge(assign_blocks(rows, order, count), True))]
                if count
                else []
            )
        shares = ", ".join(f"{number / parts}D" for number in range(1, parts))
        summary = rows.selectExpr(
            f"min({turn})",
            f"max({turn})",
            f"percentile_approx({turn}, array({shares}))",
        )
        first, last, cuts = summary.first()
        if first == last:
            return [checkpoint(judge(assign_blocks(rows, order, count), False))]
        verdicts = []
        for end in sorted({last, *(min(cut, last - 1) for cut in cuts)}):
            part = rows.where(f"{turn} between {first} and {end}")
            first = end + 1
            part = scratch_table(after(part, union(verdicts))) if verdicts else part
            found = front_to_back(part, part.count())
            verdicts += found if len(found) < _PARTS else [scratch_table(union(found))]
        return verdicts

    return decided + front_to_back(pending, count)


def with_totals(
    rows: DataFrame, keys: Sequence[str], at_most: float, /, **totals: str
) -> DataFrame:
    """Add SQL aggregates over all rows of each row's key, which has `at_most` so many and is not null."""
    if at_most <= block_rows(rows.sparkSession):
        window = f"over (partition by {', '.join(keys)})"
        return with_columns(
            rows, **{name: f"{sql} {window}" for name, sql in totals.items()}
        )
    return lookup(
        rows, aggregate(rows, keys, **totals), keys, **{name: name for name in totals}
    )


def with_preceding_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    at_most: float = math.inf,
    /,
    **totals: tuple[str, str],
) -> DataFrame:
    """Add totals over the earlier rows of each row's key, without one window holding a hot key.

    A total is a pair of `sum`, `min` or `max` and the SQL to aggregate; over no rows it is null.
    Keys must not be null, and `order` must be unique within a key.
    """
    cold, hot = split_hot_keys(rows, keys, order, at_most)
    by_block = [*keys, "block"]
    within = {
        name: f"{fn}({sql}) {preceding_window(by_block, order)}"
        for name, (fn, sql) in totals.items()
    }
    result = with_columns(cold, **within)
    if hot is not None:
        summaries = aggregate(
            hot, by_block, **{n: f"{fn}({sql})" for n, (fn, sql) in totals.items()}
        )
        carried = {
            f"carried_{name}": f"{fn}({name}) {preceding_window(keys, ['block'])}"
            for name, (fn, _) in totals.items()
        }
        combined = {
            n: _COMBINE[fn].format(n, f"carried_{n}") for n, (fn, _) in totals.items()
        }
        hot = with_columns(
            with_columns(lookup(hot, summaries, by_block, **carried), **within),
            **combined,
        )
        result = result.unionByName(hot.drop(*carried))
    return result.drop("block")
