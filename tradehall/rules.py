"""Business validation rules and the order in which they are evaluated on write.

A rule is violated only when its condition is true, so a comparison with null passes. Conditions
can reference the row's own columns and the related columns added by `operators.related`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, expr, when

from tradehall.functions.text import full_match, is_blank
from tradehall.schema import TABLES

MIN_RATING, MAX_RATING = 1, 5
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


@dataclass(frozen=True)
class Limits:
    """Configurable validation thresholds, exposed to rule conditions as columns."""

    min_age: int = 18
    max_phone_digits: int = 15
    max_tax_percent: float = 50


@dataclass(frozen=True)
class Rule:
    """A rejection reason and the SQL condition that triggers it.

    A `contested` rule depends on which earlier requests in the same batch were accepted.
    """

    reason: str
    sql: str
    contested: bool = False

    def verdict(self) -> Column:
        return expr(f"if({self.sql}, '{self.reason}', null)")


@dataclass(frozen=True)
class RowRule:
    """A rule that must also hold after every update.

    The parameter names of `test` must match column names. It is called with Spark columns, or with
    Python values when a row's updates are validated sequentially. A rule with `after_nulls` set is
    not reported for an update that violates a not-null constraint.
    """

    reason: str
    test: Callable
    contested: bool = False
    after_nulls: bool = False

    @property
    def columns(self) -> list[str]:
        return list(inspect.signature(self.test).parameters)

    def verdict(self, column_exprs: Mapping[str, str] | None = None) -> Column:
        """Return the reason if the rule is violated. SQL `column_exprs`, if given, replace the row's values."""
        arguments = (
            expr(column_exprs[column] if column_exprs else column)
            for column in self.columns
        )
        return when(self.test(*arguments), self.reason)


def first_violation(rules: Iterable[Rule | RowRule]) -> Column:
    """Return the reason for the first rule that the row violates, or null."""
    return coalesce(*(rule.verdict() for rule in rules), expr("string(null)"))


def all_violations(rules: Iterable[Rule | RowRule]) -> Column:
    """Return an array with one element per rule: its reason if violated, otherwise null."""
    return array(*(rule.verdict() for rule in rules))


# Constraints common to all tables
UNREADABLE = Rule("UNREADABLE", "not readable")
NOT_FOUND = Rule("NOT_FOUND", "stored is null")
DUPLICATE_KEY = Rule("DUPLICATE_KEY", "taken", contested=True)
ORPHAN = Rule("ORPHAN", "orphan")


def not_null_rule(table: str) -> Rule:
    null_checks = (
        f"{field.name} is null" for field in TABLES[table].fields if not field.nullable
    )
    return Rule("REQUIRED_NULL", " or ".join(null_checks))


# Shoppers
UNDERAGE = RowRule("UNDERAGE", lambda age, min_age: age < min_age)
PHONE_NOT_JSON = Rule("PHONE_NOT_JSON", "tel_no is not null and not phones_are_json")
PHONE_NOT_DIGITS = Rule(
    "PHONE_NOT_DIGITS", f"exists(phones, p -> not {full_match('p', '[0-9]+')})"
)
PHONE_TOO_LONG = Rule(
    "PHONE_TOO_LONG", "exists(phones, p -> length(p) > max_phone_digits)"
)
PHONE_INVALID = Rule(
    "PHONE_INVALID",
    f"{PHONE_NOT_JSON.sql} or {PHONE_NOT_DIGITS.sql} or {PHONE_TOO_LONG.sql}",
)
EMAIL_INVALID = Rule("EMAIL_INVALID", f"not {full_match('email', EMAIL_PATTERN)}")

# Catalog
SELF_PARENT = RowRule(
    "SELF_PARENT", lambda category_key, parent_key: category_key == parent_key
)
PARENT_MISSING = Rule("ORPHAN", "orphan", contested=True)
PRICE_NOT_POSITIVE = Rule("PRICE_NOT_POSITIVE", "price <= 0")
STOCK_NEGATIVE = Rule("STOCK_NEGATIVE", "stock_number < 0")
VENDOR_CURRENCY_MISSING = Rule("VENDOR_CURRENCY_MISSING", "base_currency is null")

# Orders
ADDRESS_INCOMPLETE = Rule(
    "ADDRESS_INCOMPLETE",
    f"{is_blank('shipping_city')} or {is_blank('shipping_address_line')}",
)
ORDER_IN_FUTURE = Rule("ORDER_IN_FUTURE", "created_at > as_of")
BUYER_UNDERAGE = Rule("BUYER_UNDERAGE", "buyer_age < min_age")
BUYER_COUNTRY_MISMATCH = RowRule(
    "ORPHAN",
    lambda readdressed, home_key, country_key: readdressed & (home_key != country_key),
    after_nulls=True,
)

# Order lines
VARIANT_NOT_FOUND = Rule("VARIANT_NOT_FOUND", "stock_number is null")
INSUFFICIENT_STOCK = Rule("INSUFFICIENT_STOCK", "short", contested=True)
TAX_OUT_OF_RANGE = Rule(
    "TAX_OUT_OF_RANGE", "tax_rate < 0 or tax_rate > max_tax_percent"
)
CUSTOMER_CURRENCY_MISSING = Rule(
    "CUSTOMER_CURRENCY_MISSING", "customer_currency is null"
)
FX_RATE_MISSING = Rule("FX_RATE_MISSING", "rate is null")
PRICE_OUT_OF_RANGE = Rule("PRICE_OUT_OF_RANGE", "unit_price_customer is null")
SOLD_BEFORE_CREATED = Rule("SOLD_BEFORE_CREATED", "ordered_at < listed_at")
SOLD_BEFORE_REGISTERED = Rule(
    "SOLD_BEFORE_REGISTERED", "date(ordered_at) < registration_date"
)
UNIT_PRICE_CHANGED = Rule(
    "UNIT_PRICE_CHANGED", "new_unit_price[0] != stored.unit_price"
)

# Payments
ORDER_HAS_NO_ITEMS = Rule("ORDER_HAS_NO_ITEMS", "currency is null")
AMOUNT_NOT_POSITIVE = Rule("AMOUNT_NOT_POSITIVE", "amount <= 0")
REFUND_NEGATIVE = Rule("REFUND_NEGATIVE", "refund_amount < 0")
REFUND_NOT_FULL = RowRule(
    "REFUND_NOT_FULL",
    lambda amount, refund_amount: (refund_amount != amount)
    & ((refund_amount != 0) | (amount < 0)),
)

# Shipments
SHIPPED_AFTER_DELIVERY = RowRule(
    "SHIPPED_AFTER_DELIVERY", lambda shipped_at, delivered_at: shipped_at > delivered_at
)
SHIPPED_BEFORE_ORDER = RowRule(
    "SHIPPED_BEFORE_ORDER", lambda shipped_at, ordered_at: shipped_at < ordered_at
)
ORDER_CODE_CHANGED = Rule("ORDER_CODE_CHANGED", "new_order_key[0] != order_key")

# Reviews
NOT_PURCHASED = Rule("NOT_PURCHASED", "purchased is null")
DUPLICATE_REVIEW = Rule("DUPLICATE_REVIEW", "taken", contested=True)
NOT_DELIVERED = Rule("NOT_DELIVERED", "last_delivery is null")
REVIEW_BEFORE_DELIVERY = Rule("REVIEW_BEFORE_DELIVERY", "created_at < last_delivery")
RATING_OUT_OF_RANGE = Rule(
    "RATING_OUT_OF_RANGE", f"rating < {MIN_RATING} or rating > {MAX_RATING}"
)
UPDATED_RATING_OUT_OF_RANGE = RowRule(
    RATING_OUT_OF_RANGE.reason,
    lambda rating: (rating < MIN_RATING) | (rating > MAX_RATING),
    after_nulls=True,
)

INSERT_RULES: dict[str, tuple[Rule | RowRule, ...]] = {
    "countries": (UNREADABLE, not_null_rule("countries"), DUPLICATE_KEY),
    "fx_rates": (UNREADABLE, not_null_rule("fx_rates"), DUPLICATE_KEY),
    "shoppers": (
        UNREADABLE,
        UNDERAGE,
        PHONE_NOT_JSON,
        PHONE_NOT_DIGITS,
        PHONE_TOO_LONG,
        EMAIL_INVALID,
        not_null_rule("shoppers"),
        DUPLICATE_KEY,
        ORPHAN,
    ),
    "sellers": (UNREADABLE, not_null_rule("sellers"), DUPLICATE_KEY, ORPHAN),
    "brands": (UNREADABLE, not_null_rule("brands"), DUPLICATE_KEY),
    "categories": (
        UNREADABLE,
        SELF_PARENT,
        not_null_rule("categories"),
        DUPLICATE_KEY,
        PARENT_MISSING,
    ),
    "products": (UNREADABLE, not_null_rule("products"), DUPLICATE_KEY, ORPHAN),
    "product_variants": (
        UNREADABLE,
        PRICE_NOT_POSITIVE,
        STOCK_NEGATIVE,
        VENDOR_CURRENCY_MISSING,
        not_null_rule("product_variants"),
        DUPLICATE_KEY,
    ),
    "carriers": (UNREADABLE, not_null_rule("carriers"), DUPLICATE_KEY),
    "shop_orders": (
        UNREADABLE,
        ADDRESS_INCOMPLETE,
        ORDER_IN_FUTURE,
        BUYER_UNDERAGE,
        not_null_rule("shop_orders"),
        DUPLICATE_KEY,
        ORPHAN,
    ),
    "order_items": (
        UNREADABLE,
        VARIANT_NOT_FOUND,
        INSUFFICIENT_STOCK,
        TAX_OUT_OF_RANGE,
        CUSTOMER_CURRENCY_MISSING,
        FX_RATE_MISSING,
        PRICE_OUT_OF_RANGE,
        SOLD_BEFORE_CREATED,
        SOLD_BEFORE_REGISTERED,
        not_null_rule("order_items"),
        DUPLICATE_KEY,
    ),
    "payments": (
        UNREADABLE,
        ORDER_HAS_NO_ITEMS,
        AMOUNT_NOT_POSITIVE,
        REFUND_NEGATIVE,
        REFUND_NOT_FULL,
        not_null_rule("payments"),
        DUPLICATE_KEY,
    ),
    "shipments": (
        UNREADABLE,
        SHIPPED_AFTER_DELIVERY,
        SHIPPED_BEFORE_ORDER,
        not_null_rule("shipments"),
        DUPLICATE_KEY,
        ORPHAN,
    ),
    "reviews": (
        UNREADABLE,
        NOT_PURCHASED,
        DUPLICATE_REVIEW,
        NOT_DELIVERED,
        REVIEW_BEFORE_DELIVERY,
        not_null_rule("reviews"),
        RATING_OUT_OF_RANGE,
        ORPHAN,
    ),
}

# The other tables that each table's rules read. Entries are in topological order.
TABLE_DEPENDENCIES: dict[str, tuple[str, ...]] = {
    "countries": (),
    "fx_rates": (),
    "brands": (),
    "categories": (),
    "carriers": (),
    "shoppers": ("countries",),
    "sellers": ("countries",),
    "products": ("sellers", "categories", "brands"),
    "shop_orders": ("shoppers",),
    "product_variants": ("products", "sellers", "countries"),
    "shipments": ("shop_orders", "carriers"),
    "order_items": (
        *("product_variants", "products", "sellers"),
        *("shop_orders", "shoppers", "countries", "fx_rates"),
    ),
    "payments": ("shop_orders", "order_items"),
    "reviews": (
        "shoppers",
        "products",
        "product_variants",
        "shop_orders",
        "order_items",
        "shipments",
    ),
}

# Columns that the storefront's update jobs can set. They ignore all other fields in an update.
EDITABLE_COLUMNS = {
    "shoppers": ("full_name", "age", "country_name"),
    "categories": ("parent_name",),
    "product_variants": ("price", "stock_number"),
    "order_items": ("quantity", "unit_price", "unit_price_customer", "tax_rate"),
    "payments": ("amount", "refund_amount"),
    "shipments": ("carrier_name", "shipped_at", "delivered_at"),
}

# The only rules applied to updates, apart from type, not-null and foreign key checks.
UPDATE_RULES: dict[str, tuple[RowRule, ...]] = {
    "shoppers": (UNDERAGE,),
    "categories": (SELF_PARENT,),
    "shop_orders": (BUYER_COUNTRY_MISMATCH,),
    "payments": (REFUND_NOT_FULL,),
    "shipments": (SHIPPED_AFTER_DELIVERY, SHIPPED_BEFORE_ORDER),
    "reviews": (UPDATED_RATING_OUT_OF_RANGE,),
}

# Columns that an update may include only if the value is unchanged.
IMMUTABLE_COLUMNS: dict[str, dict[str, Rule]] = {
    "order_items": {"unit_price": UNIT_PRICE_CHANGED},
    "shipments": {"order_code": ORDER_CODE_CHANGED},
}

# Rules that can still be checked after a row has been stored.
AUDIT_RULES: dict[str, tuple[Rule | RowRule, ...]] = {
    "shoppers": (UNDERAGE, EMAIL_INVALID, PHONE_INVALID),
    "product_variants": (PRICE_NOT_POSITIVE, STOCK_NEGATIVE),
    "shop_orders": (ADDRESS_INCOMPLETE, BUYER_UNDERAGE),
    "order_items": (TAX_OUT_OF_RANGE, SOLD_BEFORE_CREATED, SOLD_BEFORE_REGISTERED),
    "shipments": (SHIPPED_AFTER_DELIVERY, SHIPPED_BEFORE_ORDER),
    "reviews": (NOT_PURCHASED, DUPLICATE_REVIEW),
}
