"""Pure-Python reference model of the marketplace that processes one request at a time.

It shares only the table definitions with the library and provides the expected results for the set-based jobs.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from copy import copy
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache

from tests.support.exports import read_export
from tradehall.schema import TABLES, OnDelete, foreign_keys_of, foreign_keys_to

NOW = datetime(2025, 7, 1)
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
UPDATABLE_FIELDS = {
    "shoppers": ("full_name", "age", "country_name"),
    "categories": ("parent_name",),
    "product_variants": ("price", "stock_number"),
    "order_items": ("quantity", "unit_price", "unit_price_customer", "tax_rate"),
    "payments": ("amount", "refund_amount"),
    "shipments": ("carrier_name", "shipped_at", "delivered_at"),
}

_DECIMAL_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)


@cache
def key(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(c for c in decomposed if not unicodedata.combining(c)).rstrip(" ")


def below(a, b) -> bool:
    return a is not None and b is not None and a < b


def parse_strict_json(text: str):
    """Parse JSON, keeping numbers as their original strings."""

    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text, parse_int=str, parse_float=str, parse_constant=reject_constant
    )


def parse_phones(tel_no: str) -> list | None:
    """Return the non-null elements of a phone list, or None if the text is not valid JSON."""
    try:
        value = parse_strict_json(tel_no)
    except ValueError:
        return None
    return (
        [phone for phone in value if phone is not None]
        if isinstance(value, list)
        else []
    )


def is_digits(phone) -> bool:
    return isinstance(phone, str) and re.fullmatch("[0-9]+", phone) is not None


def parse_value(text: str, field):
    """Parse a payload string as the field's type. Raise ValueError if it is invalid."""

    def require(condition) -> None:
        if not condition:
            raise ValueError(text)

    if field.type == "string":
        require(field.length is None or len(text) <= field.length)
        return text
    if field.type == "int":
        require(re.fullmatch("-?[0-9]+", text) and -(2**31) <= int(text) < 2**31)
        return int(text)
    if field.type == "boolean":
        require(text in ("0", "1"))
        return text == "1"
    if field.type in ("date", "timestamp_ntz"):
        value = (date if field.type == "date" else datetime).fromisoformat(text)
        require(str(value) == text and len(text) <= 19)
        return value
    precision, scale = map(int, re.findall("[0-9]+", field.type))
    require(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text))
    value = _DECIMAL_CONTEXT.quantize(Decimal(text), Decimal(1).scaleb(-scale))
    require(abs(value) < 10 ** (precision - scale))
    return value


def parse_payload(request: dict) -> dict | None:
    try:
        payload = parse_strict_json(request["payload"] or "")
    except ValueError:
        return None
    return payload if isinstance(payload, dict) else None


def parse_request_fields(request: dict) -> dict | None:
    """Return the typed fields of a request, or None if it cannot be parsed."""
    if (payload := parse_payload(request)) is None:
        return None
    fields = [
        field
        for field in TABLES[request["target_table"]].fields
        if field.name in payload
    ]
    try:
        return {
            f.name: None if payload[f.name] is None else parse_value(payload[f.name], f)
            for f in fields
        }
    except ValueError:
        return None


def build_insert_row(request: dict) -> dict | None:
    """Return the row to insert with defaults applied, or None if the request cannot be parsed."""
    if (request_fields := parse_request_fields(request)) is None:
        return None
    defaults = {
        None: None,
        "0": 0,
        "1": 1,
        "'USD'": "USD",
        "sent_at": request["sent_at"],
    }
    return {
        f.name: defaults[f.default] for f in TABLES[request["target_table"]].fields
    } | request_fields


def get_row_label(table: str, row: dict) -> tuple[str, str, str]:
    key_parts = [row[column] for column in TABLES[table].key] or [str(row["review_id"])]
    return (table, *key_parts, "")[:3]


class ReferenceModel:
    """In-memory tables, indexed by every column that has a match key."""

    def __init__(self, export_dir: str, feed: str = "change_feed"):
        files = read_export(export_dir)
        tables = {name: files[name] for name in TABLES}
        by_seq = {request["seq"]: request for request in files[feed]}
        self.names_reviews = feed == "backoffice_feed"
        self.feed = [by_seq[seq] for seq in sorted(by_seq)]
        self._rows = defaultdict(dict)
        self._index = defaultdict(dict)
        self.last_stored_id = {}
        for name, rows in tables.items():
            self.last_stored_id[name] = max(
                (row.get(TABLES[name].id, 0) for row in rows), default=0
            )
            for row in rows:
                self.add(name, row)

    def copy(self) -> ReferenceModel:
        clone = copy(self)
        clone._rows, clone._index = defaultdict(dict), defaultdict(dict)
        for name in TABLES:
            for row in self.rows(name):
                clone.add(name, dict(row))
        return clone

    # Storage

    def _buckets(self, table: str, row: dict) -> list[dict]:
        indexed_columns = [field.name for field in TABLES[table].fields if field.key]
        return [
            self._rows[table],
            *(self._index[table, c, key(row[c])] for c in indexed_columns),
        ]

    def add(self, table: str, row: dict) -> None:
        for bucket in self._buckets(table, row):
            bucket[id(row)] = row

    def remove(self, table: str, row: dict) -> None:
        for bucket in self._buckets(table, row):
            bucket.pop(id(row), None)

    def change(
        self, table: str, row: dict, values: dict, even_unchanged: bool = False
    ) -> None:
        """Update a row and cascade the changed columns to the rows that reference it."""
        values = {
            column: value
            for column, value in values.items()
            if even_unchanged or row[column] != value
        }
        dependents = [
            (fk, self.children(fk, row)) for fk in foreign_keys_to(TABLES[table])
        ]
        self.remove(table, row)
        row.update(values)
        self.add(table, row)
        for fk, children in dependents:
            updates = {
                fk_col: values[ref_col]
                for fk_col, ref_col in fk.columns.items()
                if ref_col in values
            }
            for child in children if updates else ():
                self.change(fk.child.name, child, updates, even_unchanged)

    def rows(self, table: str) -> list[dict]:
        return list(self._rows[table].values())

    def find(self, table: str, /, **filters: str | None) -> list[dict]:
        if None in filters.values():
            return []
        buckets = [
            self._index[table, column, key(value)] for column, value in filters.items()
        ]
        return [
            row
            for row_id, row in min(buckets, key=len).items()
            if all(row_id in b for b in buckets)
        ]

    def get(self, table: str, *natural_key: str | None) -> dict:
        """Return the row with the given natural key, or an empty dict if there is none."""
        if table not in TABLES or not TABLES[table].key:
            return {}
        return next(
            iter(self.find(table, **dict(zip(TABLES[table].key, natural_key)))), {}
        )

    def children(self, fk, parent: dict) -> list[dict]:
        return self.find(
            fk.child.name,
            **{fk_col: parent[ref_col] for fk_col, ref_col in fk.columns.items()},
        )

    def is_orphan(self, fk, row: dict) -> bool:
        parent_key = {ref_col: row[fk_col] for fk_col, ref_col in fk.columns.items()}
        return row[fk.column] is not None and not self.find(
            fk.parent.name, **parent_key
        )

    def requests(self, op: str, *tables: str) -> list[dict]:
        return [
            r
            for r in self.feed
            if r["op"] == op and (not tables or r["target_table"] in tables)
        ]

    def named(self, request: dict) -> dict:
        if request["target_table"] == "reviews" and self.names_reviews:
            by_id = {
                str(review.get("review_id")): review for review in self.rows("reviews")
            }
            return by_id.get(key(request["row_key"]), {})
        return self.get(
            request["target_table"], request["row_key"], request["row_key2"]
        )

    # Inserts

    def insert(self, request: dict) -> tuple[str | None, dict]:
        """Attempt an insert. Return (rejection reason, {}) on failure or (None, stored values) on success."""
        table = request["target_table"]
        row = build_insert_row(request)
        if row is None:
            return "UNREADABLE", {}
        violations = self.rules(table, row)
        schema = TABLES[table]
        violations["REQUIRED_NULL"] = any(
            row[f.name] is None for f in schema.fields if not f.nullable
        )
        violations["RATING_OUT_OF_RANGE"] = table == "reviews" and row[
            "rating"
        ] not in range(1, 6)
        violations["DUPLICATE_KEY"] = self.get(
            table, *(row[c] for c in schema.key)
        ) or any(
            self.find(table, **{column: row[column]}) for column in schema.also_unique
        )
        violations["ORPHAN"] = any(
            self.is_orphan(fk, row) for fk in foreign_keys_of(schema)
        )
        if reason := next(
            (reason for reason, violated in violations.items() if violated), None
        ):
            return reason, {}
        self.add(table, row)
        return None, row | (self._count_line(row) if table == "order_items" else {})

    def rules(self, table: str, row: dict) -> dict[str, object]:
        """Return whether the row violates each table-specific rule, in order. Set derived columns in place."""
        return getattr(self, f"_{table}_rules", lambda row: {})(row)

    def _shoppers_rules(self, row):
        phones = [] if row["tel_no"] is None else parse_phones(row["tel_no"])
        return {
            "UNDERAGE": below(row["age"], 18),
            "PHONE_NOT_JSON": phones is None,
            "PHONE_NOT_DIGITS": not all(map(is_digits, phones or [])),
            "PHONE_TOO_LONG": any(
                is_digits(phone) and len(phone) > 15 for phone in phones or []
            ),
            "EMAIL_INVALID": row["email"] is not None
            and not re.fullmatch(EMAIL_PATTERN, row["email"]),
        }

    def _categories_rules(self, row):
        return {
            "SELF_PARENT": row["name"] is not None
            and key(row["name"]) == key(row["parent_name"])
        }

    def _product_variants_rules(self, row):
        seller = self.get(
            "sellers", self.get("products", row["product_sku"]).get("vendor_name")
        )
        row["base_currency"] = self.get("countries", seller.get("country_name")).get(
            "currency_code"
        )
        return {
            "PRICE_NOT_POSITIVE": row["price"] is not None and row["price"] <= 0,
            "STOCK_NEGATIVE": below(row["stock_number"], 0),
            "VENDOR_CURRENCY_MISSING": row["base_currency"] is None,
        }

    def _shop_orders_rules(self, row):
        return {
            "ADDRESS_INCOMPLETE": not (
                key(row["shipping_city"]) and key(row["shipping_address_line"])
            ),
            "ORDER_IN_FUTURE": below(NOW, row["created_at"]),
            "BUYER_UNDERAGE": below(
                self.get("shoppers", row["user_email"]).get("age"), 18
            ),
        }

    def _order_items_rules(self, row):
        variant = self.get("product_variants", row["stock_control_unit"])
        product = self.get("products", variant.get("product_sku"))
        registration_date = self.get("sellers", product.get("vendor_name")).get(
            "registration_date"
        )
        order = self.get("shop_orders", row["order_code"])
        buyer = self.get("shoppers", order.get("user_email"))
        currency = self.get("countries", buyer.get("country_name")).get("currency_code")
        rate = self.get("fx_rates", variant.get("base_currency"), currency).get("rate")
        price = _DECIMAL_CONTEXT.quantize(
            _DECIMAL_CONTEXT.multiply(variant.get("price", 0), rate or 0),
            Decimal("0.01"),
        )
        row.update(
            unit_price=variant.get("price"),
            customer_currency=currency,
            unit_price_customer=price,
        )
        return {
            "VARIANT_NOT_FOUND": not variant,
            "INSUFFICIENT_STOCK": below(variant.get("stock_number"), row["quantity"]),
            "TAX_OUT_OF_RANGE": below(row["tax_rate"], 0) or below(50, row["tax_rate"]),
            "CUSTOMER_CURRENCY_MISSING": currency is None,
            "FX_RATE_MISSING": rate is None,
            "PRICE_OUT_OF_RANGE": abs(price) >= 10**10,
            "SOLD_BEFORE_CREATED": below(
                order.get("created_at"), product.get("created_at")
            ),
            "SOLD_BEFORE_REGISTERED": order
            and below(order["created_at"].date(), registration_date),
        }

    def _payments_rules(self, row):
        lines = self.find("order_items", order_code=row["order_code"])
        row["amount"] = self.get("shop_orders", row["order_code"]).get("total_amount")
        row["currency"] = min(
            (line["customer_currency"] for line in lines), default=None
        )
        return {
            "ORDER_HAS_NO_ITEMS": not lines,
            "AMOUNT_NOT_POSITIVE": row["amount"] is not None and row["amount"] <= 0,
            "REFUND_NEGATIVE": below(row["refund_amount"], 0),
            "REFUND_NOT_FULL": self._partly_refunded(row),
        }

    @staticmethod
    def _partly_refunded(row) -> bool:
        amount = row["amount"]
        refund = row["refund_amount"]
        return below(amount, refund) or (below(refund, amount) and refund != 0)

    def _shipments_rules(self, row):
        ordered_at = self.get("shop_orders", row["order_code"]).get("created_at")
        return {
            "SHIPPED_AFTER_DELIVERY": below(row["delivered_at"], row["shipped_at"]),
            "SHIPPED_BEFORE_ORDER": below(row["shipped_at"], ordered_at),
        }

    def _reviews_rules(self, row):
        variants = self.find("product_variants", product_sku=row["product_sku"])
        purchases = [
            order["order_code"]
            for order in self.find("shop_orders", user_email=row["user_email"])
            if any(
                self.get("order_items", order["order_code"], v["stock_control_unit"])
                for v in variants
            )
        ]
        delivery_times = {
            self.get("shipments", code).get("delivered_at") for code in purchases
        } - {None}
        return {
            "NOT_PURCHASED": not purchases,
            "DUPLICATE_REVIEW": self.find(
                "reviews", user_email=row["user_email"], product_sku=row["product_sku"]
            ),
            "NOT_DELIVERED": not delivery_times,
            "REVIEW_BEFORE_DELIVERY": below(
                row["created_at"], max(delivery_times, default=None)
            ),
        }

    def _count_line(self, line: dict) -> dict:
        variant = self.get("product_variants", line["stock_control_unit"])
        variant["stock_number"] -= line["quantity"]
        self.get("shop_orders", line["order_code"])["total_amount"] = sum(
            item["quantity"] * item["unit_price_customer"]
            for item in self.find("order_items", order_code=line["order_code"])
        )
        self.get("products", variant["product_sku"])["total_sold"] = sum(
            item["quantity"]
            for product_variant in self.find(
                "product_variants", product_sku=variant["product_sku"]
            )
            for item in self.find(
                "order_items", stock_control_unit=product_variant["stock_control_unit"]
            )
        )
        return {"stock_left": variant["stock_number"]}

    # Updates, upserts and deletes

    def update(self, request: dict) -> bool:
        """Attempt a storefront update and return whether it was applied."""
        return self.edit(request, UPDATABLE_FIELDS[request["target_table"]]) is None

    def edit(self, request: dict, columns: tuple[str, ...] | None = None) -> str | None:
        """Attempt an update, restricted to `columns` if given. Return the rejection reason, if any."""
        table, row, fields = (
            request["target_table"],
            self.named(request),
            parse_request_fields(request),
        )
        if fields is None or not row:
            return "UNREADABLE" if fields is None else "NOT_FOUND"
        schema = TABLES[table]
        immutable_column = {"order_items": "unit_price", "shipments": "order_code"}.get(
            table
        )
        fields = {
            c: value
            for c, value in fields.items()
            if columns is None or c in (*columns, immutable_column)
        }
        values = {
            column: value
            for column, value in fields.items()
            if column not in schema.key
        }
        updated_row, violations = row | values, {}
        if table == "shoppers":
            violations["UNDERAGE"] = below(updated_row["age"], 18)
        elif table == "order_items":
            violations["UNIT_PRICE_CHANGED"] = updated_row["unit_price"] not in (
                None,
                row["unit_price"],
            )
        elif table == "payments":
            violations["REFUND_NOT_FULL"] = self._partly_refunded(updated_row)
        elif table in ("categories", "shipments"):
            violations["ORDER_CODE_CHANGED"] = key(fields.get("order_code")) not in (
                None,
                key(row.get("order_code")),
            )
            violations |= self.rules(table, updated_row)
        violations["REQUIRED_NULL"] = any(
            value is None and not schema[c].nullable for c, value in fields.items()
        )
        violations["RATING_OUT_OF_RANGE"] = table == "reviews" and updated_row[
            "rating"
        ] not in range(1, 6)
        affected_fks = [
            fk for fk in foreign_keys_of(schema) if fk.columns.keys() & values.keys()
        ]
        violations["ORPHAN"] = any(
            self.is_orphan(fk, updated_row) for fk in affected_fks
        )
        violations["DUPLICATE_KEY"] = any(
            key(updated_row[column]) != key(row[column])
            and self.find(table, **{column: updated_row[column]})
            for column in schema.also_unique
        )
        if reason := next(
            (reason for reason, violated in violations.items() if violated), None
        ):
            return reason
        if table == "fx_rates" and updated_row["rate"] != row["rate"]:
            values.setdefault("updated_at", request["sent_at"])
        self.change(table, row, values)
        return None

    def try_delete(self, request: dict) -> str | None:
        """Attempt a delete. Return the rejection reason, if any."""
        table = request["target_table"]
        row = self.named(request)
        if not row or self.blockers(table, row):
            return "BLOCKED" if row else "NOT_FOUND"
        self.delete(table, row)
        return None

    def upsert(self, request: dict) -> bool | None:
        """Upsert an FX quote. Return whether a rate was added or changed, or None if the quote is invalid."""
        quote = build_insert_row(request)
        if quote is None or None in (
            quote["from_currency"],
            quote["to_currency"],
            quote["rate"],
        ):
            return None
        updates = {"rate": quote["rate"], "updated_at": request["sent_at"]}
        stored = self.get("fx_rates", quote["from_currency"], quote["to_currency"])
        if not stored:
            self.add("fx_rates", quote | updates)
        elif stored["rate"] == quote["rate"]:
            return False
        stored.update(updates)
        return True

    def cascade(self, table: str, row: dict) -> list[tuple[str, dict]]:
        """Return (table, row) pairs for the row and everything its deletion would cascade to."""
        rows = [(table, row)]
        for fk in foreign_keys_to(TABLES[table], OnDelete.CASCADE):
            for child in self.children(fk, row):
                rows += self.cascade(fk.child.name, child)
        return rows

    def blockers(self, table: str, row: dict) -> int:
        return sum(
            len(self.children(fk, row_to_delete))
            for name, row_to_delete in self.cascade(table, row)
            for fk in foreign_keys_to(TABLES[name], OnDelete.RESTRICT)
        )

    def delete(self, table: str, row: dict) -> None:
        for name, row_to_delete in self.cascade(table, row):
            self.remove(name, row_to_delete)
        for fk in foreign_keys_to(TABLES[table], OnDelete.SET_NULL):
            for child in self.children(fk, row):
                self.change(fk.child.name, child, {fk.column: None})
