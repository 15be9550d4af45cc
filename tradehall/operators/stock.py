"""Allocate stock to order lines in arrival order.

This is not a running sum, because a rejected line consumes no stock: with 10 in stock and requests
for 6, 5 and 4, the first and third are allocated. This only affects variants that run out of stock,
so only their lines are processed sequentially.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tradehall.operators.blocks import (
    with_preceding_totals,
    evaluate_until_stable,
    walk,
    with_totals,
)
from tradehall.operators.joins import aggregate, with_columns, lookup, union
from tradehall.settings import block_rows
from tradehall.sources.scratch import checkpoint, scratch_table

_INPUTS = (
    "seq",
    "variant_key",
    "order_key",
    "quantity",
    "stock_number",
    "eligible",
    "restocks",
)
_OUTPUTS = ("short", "repeated", "stock_left")
_ALLOCATED = "eligible and not short and not repeated"
_UNALLOCATED = "eligible and short and not repeated"


def allocate_stock(lines: DataFrame, max_rows: float = math.inf) -> DataFrame:
    """Allocate each variant's `stock_number` to its lines in `seq` order. `max_rows` bounds the line count.

    A line is allocated if it is `eligible`, the remaining stock covers its `quantity`, and its order
    has no earlier allocation of this variant. A negative quantity adds stock. Three columns are added:
    `short`, `repeated` and `stock_left`. They are null for a line without a `stock_number`.

    A row where the optional `restocks` column is true resets the stock to its `stock_number`.
    """
    input_columns = [column for column in lines.columns if column in _INPUTS]
    if max_rows <= block_rows(lines.sparkSession) or input_columns == lines.columns:
        return _allocate(lines, max_rows)
    # Large inputs need several shuffles, so prune unused columns and join them back afterwards.
    numbered = scratch_table(
        with_columns(lines, line_number="monotonically_increasing_id()")
    )
    allocations = _allocate(
        numbered.select("line_number", *input_columns), max_rows
    ).select("line_number", *_OUTPUTS)
    return numbered.join(allocations, "line_number").drop("line_number")


def _allocate(lines: DataFrame, max_rows: float) -> DataFrame:
    # Lines without a matching variant are independent, so each gets its own partition key.
    queued = with_columns(
        lines,
        queue="if(stock_number is null, concat(seq, ' '), variant_key)",
        restock=(
            "if(restocks, stock_number, null)"
            if "restocks" in lines.columns
            else "int(null)"
        ),
    )
    totals = {
        "demand": "sum(if(eligible, greatest(quantity, 0), 0))",
        "restockings": "count(restock)",
    }
    queued = with_totals(checkpoint(queued), ["queue"], max_rows, **totals)
    may_run_out = "(demand > stock_number or restockings > 0)"
    constrained_lines = with_columns(
        queued.where(may_run_out),
        opening="bigint(stock_number)",
        served_earlier="false",
    )
    allocations = [
        _allocate_all(queued.where(f"{may_run_out} is not true"), max_rows),
        evaluate_until_stable(
            constrained_lines,
            ["queue"],
            _allocate_blocks,
            _revise_opening_state,
            max_rows,
        ),
    ]
    return union(df.selectExpr(*lines.columns, *_OUTPUTS) for df in allocations)


def _allocate_all(lines: DataFrame, max_rows: float) -> DataFrame:
    """For variants with enough stock, allocate each order's first eligible line using a running sum."""
    lines = with_totals(
        lines,
        ["queue", "order_key"],
        max_rows,
        served_at="min(if(eligible, seq, null))",
    )
    allocated_units = "if(seq = served_at, quantity, 0)"
    stock_before = "stock_number - coalesce(sold_before, 0)"
    return with_columns(
        with_preceding_totals(
            lines, ["queue"], ["seq"], max_rows, sold_before=("sum", allocated_units)
        ),
        short=f"if(stock_number is null, null, ({stock_before} < quantity) is true)",
        repeated="if(stock_number is null, null, (served_at < seq) is true)",
        stock_left=f"{stock_before} - {allocated_units}",
    )


def _allocate_blocks(lines: DataFrame) -> DataFrame:
    output_schema = "short boolean, repeated boolean, stock_left bigint"
    return walk(
        lines, ["queue", "block"], ["seq"], _make_allocation_step, output_schema
    )


def _make_allocation_step():
    stock, allocated_orders = None, set()

    def step(opening, restock, served_earlier, order_key, quantity, eligible):
        nonlocal stock
        if opening is None:
            return None, None, None
        if restock is not None:
            stock = restock
        elif stock is None:
            stock = opening
        exceeds_stock = quantity is not None and stock < quantity
        is_duplicate = served_earlier or order_key in allocated_orders
        if eligible and not exceeds_stock and not is_duplicate:
            stock -= quantity
            allocated_orders.add(order_key)
        return exceeds_stock, is_duplicate, stock

    return step


def _revise_opening_state(lines: DataFrame) -> DataFrame:
    """Re-estimate each block's opening stock and which orders were allocated in earlier blocks."""
    blocks = aggregate(
        lines,
        ["queue", "block"],
        stock_number="min_by(stock_number, seq)",
        opening="min_by(opening, seq)",
        restocked="count(restock) > 0",
        closing="max_by(stock_left, seq)",
        spare=f"min(stock_left) filter (where {_ALLOCATED})",
        least_missing=f"min(quantity - stock_left) filter (where {_UNALLOCATED})",
        unserved=f"sum(quantity) filter (where {_UNALLOCATED})",
    )
    forecasts = scratch_table(
        walk(blocks, ["queue"], ["block"], _make_stock_forecast_step, "forecast bigint")
    )
    cross_block_duplicates = aggregate(
        lines,
        ["queue", "order_key"],
        served_in=f"min(block) filter (where {_ALLOCATED})",
        last_block="max(block)",
    ).where("served_in < last_block")
    lines = lookup(lines, forecasts, ["queue", "block"], forecast="forecast")
    lines = lookup(
        lines,
        scratch_table(cross_block_duplicates),
        ["queue", "order_key"],
        served_in="served_in",
    )
    served_earlier = "coalesce(served_in < block, false)"
    return with_columns(
        lines,
        opening="forecast",
        served_earlier=served_earlier,
        revised=f"opening != forecast or served_earlier != {served_earlier}",
    )


def _make_stock_forecast_step():
    """Create a step function that estimates each block's opening stock from the previous iteration.

    A change in opening stock propagates unchanged to closing stock unless it alters an allocation.
    A decrease is capped at the block's spare stock. An increase large enough to cover a rejected
    line is first reduced by the block's unmet demand.
    """
    stock = None

    def step(stock_number, opening, closing, restocked, spare, least_missing, unserved):
        nonlocal stock
        forecast = stock_number if stock is None else stock
        delta = forecast - opening
        if restocked:
            delta = 0
        elif spare is not None and delta < -spare:
            delta = -spare
        elif least_missing is not None and delta >= least_missing:
            delta = max(0, delta - unserved)
        stock = closing + delta
        return (forecast,)

    return step
