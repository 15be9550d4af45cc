"""All-or-nothing stock allocation to baskets in arrival order.

A basket can span several variants, so the work cannot be partitioned by variant. Instead, consecutive
blocks of baskets run in parallel using bounds on each block's opening stock: the lower bound assumes
all earlier pending baskets are accepted, and the upper bound assumes none are. Decisions reached from
these bounds are final; the remaining baskets, fewer each time, carry over to the next pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradehall.operators.blocks import decide_in_order, preceding_window, walk
from tradehall.operators.joins import aggregate, with_columns, lookup, union
from tradehall.sources.scratch import checkpoint, scratch_table


def allocate_baskets(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `accepted` flag per `basket` and the units `taken` per `variant_key`.

    `lines` has one row per `basket` and `variant_key`, with a positive `quantity` and the
    variant's opening `stock`. Baskets are allocated in ascending order. A variant whose stock covers
    total demand never causes a rejection, so only lines of oversubscribed variants are processed in order.
    """
    lines = checkpoint(with_columns(lines, stock="bigint(stock)"))
    shortages = aggregate(
        lines, "variant_key", missing="sum(quantity) - min(stock)"
    ).where("missing > 0")
    oversubscribed_lines = scratch_table(
        lookup(lines, shortages, "variant_key", "inner")
    )
    decided = decide_in_order(
        oversubscribed_lines, ["basket", "variant_key"], _decide_lines, _remaining_lines
    )
    line_decisions = union([with_columns(lines, accepted="true"), *decided])
    basket_decisions = checkpoint(
        aggregate(line_decisions, "basket", accepted="bool_and(accepted)")
    )
    return basket_decisions, _allocated_units(
        lookup(lines, basket_decisions, "basket", accepted="accepted")
    )


def _decide_lines(lines: DataFrame, alone: bool) -> DataFrame:
    """Return the lines of baskets that can be decided in this pass, with an `accepted` flag."""
    bounded = (
        with_columns(lines, assured="stock", whole="true")
        if alone
        else _with_stock_bounds(lines)
    )
    return lookup(
        lines,
        _evaluate_baskets(bounded).where("accepted is not null"),
        "basket",
        "inner",
        accepted="accepted",
    )


def _allocated_units(lines: DataFrame) -> DataFrame:
    return aggregate(lines.where("accepted"), "variant_key", taken="sum(quantity)")


def _with_stock_bounds(lines: DataFrame) -> DataFrame:
    """Add `assured` (lower bound on the block's opening stock) and `whole` (the basket is in a single block)."""
    demand = aggregate(lines, ["variant_key", "block"], asked="sum(quantity)")
    prior_demand_sql = (
        f"coalesce(sum(asked) {preceding_window(['variant_key'], ['block'])}, 0)"
    )
    lines = lookup(
        lines, demand, ["variant_key", "block"], asked_before=prior_demand_sql
    )

    boundary_baskets = aggregate(
        lines, "block", ends="array_distinct(array(min(basket), max(basket)))"
    )
    block_counts = aggregate(
        boundary_baskets.selectExpr("explode(ends) as basket"),
        "basket",
        blocks="count(*)",
    )
    lines = lookup(lines, block_counts.where("blocks > 1"), "basket", is_cut="true")
    return with_columns(lines, assured="stock - asked_before", whole="is_cut is null")


def _evaluate_baskets(lines: DataFrame) -> DataFrame:
    """Return `accepted` per basket: true, false, or null if undecided."""
    order_by = ["basket", "variant_key"]
    is_last_line_sql = f"lead(basket) over (partition by block order by {', '.join(order_by)}) is distinct from basket"
    stock_checks = walk(
        with_columns(lines, closes=is_last_line_sql),
        ["block"],
        order_by,
        _make_stock_check_step,
        "covered boolean",
    )
    return aggregate(
        stock_checks.where("closes"),
        "basket",
        accepted="case when bool_or(not covered) then false when count(covered) = count(*) then true end",
    )


def _make_stock_check_step():
    """Build a stateful step that reports, on a basket's last line in a block, whether stock covers its lines in that block."""
    min_stock, max_stock, basket_lines = {}, {}, []

    def step(variant_key, quantity, assured, stock, closes, whole):
        min_stock.setdefault(variant_key, assured)
        max_stock.setdefault(variant_key, stock)
        basket_lines.append((variant_key, quantity))
        if not closes:
            return (None,)
        fits_max_stock = all(
            max_stock[variant] >= units for variant, units in basket_lines
        )
        fits_min_stock = all(
            min_stock[variant] >= units for variant, units in basket_lines
        )
        for variant, units in basket_lines if fits_max_stock else ():
            min_stock[variant] -= units
            if fits_min_stock and whole:
                max_stock[variant] -= units
        basket_lines.clear()
        return (fits_min_stock if fits_min_stock == fits_max_stock else None,)

    return step


def _remaining_lines(lines: DataFrame, decided: DataFrame) -> DataFrame:
    """Return the lines of undecided baskets, with accepted quantities deducted from stock.

    A basket is accepted only if stock covers it after all earlier pending baskets, so deducting
    its units first cannot cause a shortage for any of them.
    """
    pending_lines = lines.join(decided, ["basket", "variant_key"], "left_anti")
    pending_lines = lookup(
        pending_lines, _allocated_units(decided), "variant_key", taken="taken"
    )
    return with_columns(pending_lines, stock="stock - coalesce(taken, 0)").select(
        lines.columns
    )
