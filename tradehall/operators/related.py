"""Enrich rows with the related-table columns needed by validation rules and derived columns."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from tradehall.functions.json_text import is_json, parse_json_array
from tradehall.marketplace import KeyedTables
from tradehall.operators.blocks import MAX_BIGINT, MIN_BIGINT, with_preceding_totals
from tradehall.operators.joins import Keys, aggregate, with_columns, join_all, lookup
from tradehall.operators.sieves import prefilter_if_large
from tradehall.rules import Limits
from tradehall.schema import REVIEW_PAIR, ForeignKey

ARRIVED = "arrived"
UNTIL = "until"

# An aggregate function (`sum`, `min` or `max`) and the SQL expression to aggregate.
AggregateSpec = tuple[str, str]


class Facts:
    """Point-in-time lookups against the tables and their match keys.

    When inserts into several tables are validated in a single arrival order, each table also holds
    the batch's accepted rows, with their `seq` in the `arrived` column. Only stored rows and earlier
    arrivals are then visible to a request. `at_most` is an upper bound on the request count, if known.
    """

    def __init__(
        self, tables: KeyedTables, at_most: float = math.inf, limits: Limits = Limits()
    ):
        self._tables = tables
        self._limits = limits
        self.at_most = at_most

    def __getitem__(self, table: str) -> DataFrame:
        return self._tables[table]

    def with_limits(self, rows: DataFrame) -> DataFrame:
        return with_columns(
            rows, **{name: str(limit) for name, limit in asdict(self._limits).items()}
        )

    def fetch(
        self, rows: DataFrame, table: str, on: Keys, /, **columns: str
    ) -> DataFrame:
        """Add `columns` from the matching row of `table`, or nulls if no match is visible."""
        if ARRIVED not in self[table].columns:
            return lookup(rows, self[table], on, **columns)
        joined = lookup(rows, self[table], on, arrived=ARRIVED, **columns)
        visible_columns = {
            name: f"if({ARRIVED} > seq, null, {name})" for name in columns
        }
        return with_columns(joined, **visible_columns).drop(ARRIVED)

    def totals(
        self,
        rows: DataFrame,
        details: DataFrame,
        keys: Sequence[str],
        /,
        **aggs: AggregateSpec,
    ) -> DataFrame:
        """Add aggregates over the `details` matching each row's key, or nulls if no match is visible."""
        details = prefilter_if_large(details, rows, keys, self.at_most)
        if ARRIVED in details.columns:
            return rows.join(
                self._totals_so_far(rows, details, keys, aggs), "seq", "left"
            )
        values = details.selectExpr(
            *keys, *(f"{sql} as {name}" for name, (_, sql) in aggs.items())
        )
        combined = values.unionByName(
            rows.selectExpr(*keys, "true as asks"), allowMissingColumns=True
        )
        key_totals = aggregate(
            combined, keys, asks="max(asks)", **merge_aggregates(aggs)
        ).where("asks")
        return lookup(rows, key_totals, keys, **{name: name for name in aggs})

    def _totals_so_far(
        self,
        rows: DataFrame,
        details: DataFrame,
        keys: Sequence[str],
        aggs: Mapping[str, AggregateSpec],
    ) -> DataFrame:
        """For each `seq` in `rows`, aggregate the matching `details` that arrived before it."""
        events = aggregate(
            details,
            [*keys, f"coalesce({ARRIVED}, {MIN_BIGINT}) as seq", "true as is_part"],
            **{name: f"{function}({sql})" for name, (function, sql) in aggs.items()},
        )
        request_keys = rows.selectExpr(*keys, "seq", "false as is_part").dropna(
            subset=keys
        )
        running_totals = with_preceding_totals(
            events.unionByName(request_keys, allowMissingColumns=True),
            keys,
            ["seq", "is_part"],
            self.at_most,
            **{name: (function, name) for name, (function, _) in aggs.items()},
        )
        return running_totals.where("not is_part").select("seq", *aggs)


def merge_aggregates(aggs: Mapping[str, AggregateSpec]) -> dict[str, str]:
    """Return the SQL expressions that merge partial results of `aggs`."""
    return {name: f"{function}({name})" for name, (function, _) in aggs.items()}


def with_parents(
    facts: Facts, rows: DataFrame, foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Flag each non-null foreign key without a parent as `orphan_<column>`, and set `orphan` if any is flagged."""
    flags = {}
    for fk in foreign_keys:
        flag = f"orphan_{fk.column}"
        rows = facts.fetch(rows, fk.parent.name, fk.keys, **{flag: "false"})
        flags[flag] = f"coalesce({flag}, {fk.column} is not null)"
    return with_columns(rows, **flags, orphan=" or ".join(flags.values()) or "false")


def with_phones(shoppers: DataFrame) -> DataFrame:
    """Add `phones_are_json` and the list `phones`, which is null unless `tel_no` is a JSON array."""
    return with_columns(
        shoppers, phones_are_json=is_json("tel_no"), phones=parse_json_array("tel_no")
    )


def with_buyer(facts: Facts, rows: DataFrame) -> DataFrame:
    """Look up `buyer_age` and `buyer_country_key` by `shopper_key`."""
    return facts.fetch(
        rows,
        "shoppers",
        "shopper_key",
        buyer_age="age",
        buyer_country_key="country_key",
    )


def with_order(facts: Facts, rows: DataFrame) -> DataFrame:
    """Look up `ordered_at` and the buyer's `shopper_key` by `order_key`."""
    return facts.fetch(
        rows,
        "shop_orders",
        "order_key",
        ordered_at="created_at",
        shopper_key="shopper_key",
    )


def with_variant(facts: Facts, rows: DataFrame) -> DataFrame:
    """Look up `product_key`, `stock_number`, `price` and `base_currency` by `variant_key`."""
    columns = ("product_key", "stock_number", "price", "base_currency")
    return facts.fetch(
        rows, "product_variants", "variant_key", **{name: name for name in columns}
    )


def with_product_and_seller(facts: Facts, rows: DataFrame) -> DataFrame:
    """Look up `listed_at`, the seller's `registration_date` and `seller_country_key` by `product_key`."""
    rows = facts.fetch(
        rows, "products", "product_key", listed_at="created_at", seller_key="seller_key"
    )
    return facts.fetch(
        rows,
        "sellers",
        "seller_key",
        registration_date="registration_date",
        seller_country_key="country_key",
    )


def with_purchases(facts: Facts, reviews: DataFrame) -> DataFrame:
    """Add `purchased` (true or null) and `last_delivery` by `shopper_key` and `product_key`."""
    tables = {
        "order_items": ["order_key", "variant_key"],
        "shop_orders": ["order_key", "shopper_key"],
        "product_variants": ["variant_key", "product_key"],
        "shipments": ["order_key", "delivered_at"],
    }
    bounds = {
        name: [bound for bound in (ARRIVED, UNTIL) if bound in facts[name].columns]
        for name in tables
    }
    lines, orders, variants, shipments = (
        facts[name].selectExpr(
            *columns, *(f"{bound} as {name}_{bound}" for bound in bounds[name])
        )
        for name, columns in tables.items()
    )
    purchases = join_all(
        lines, orders.join(shipments, "order_key", "left"), "order_key"
    )
    purchases = join_all(purchases, variants, "variant_key")

    def validity_overlap_sql(*names: str) -> str:
        starts, ends = (
            "".join(f", {name}_{bound}" for name in names if bound in bounds[name])
            for bound in (ARRIVED, UNTIL)
        )
        return f"greatest(null, {MIN_BIGINT}{starts}), least(null, {MAX_BIGINT}{ends})"

    if any(bounds.values()):
        purchase_span = validity_overlap_sql(*list(tables)[:3])
        delivery_span = validity_overlap_sql(*tables)
        stack = f"stack(2, {purchase_span}, null, {delivery_span}, delivered_at) as ({ARRIVED}, {UNTIL}, delivered_at)"
        purchases = purchases.selectExpr(*REVIEW_PAIR, stack)
    return facts.totals(
        reviews,
        purchases,
        REVIEW_PAIR,
        purchased=("max", "true"),
        last_delivery=("max", "delivered_at"),
    )
