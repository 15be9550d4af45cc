"""Marketplace test data generators. All people, passwords, phone numbers and malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.row_by_row import UPDATABLE_FIELDS, key
from tradehall.schema import TABLES, Field, foreign_keys_to

# Falls in New York's 2024 DST gap, so this local time does not exist there.
START = datetime(2024, 3, 10, 2, 30)

_DEFAULT_VALUES = {
    "string": "x",
    "int": 20,
    "boolean": True,
    "date": date(2020, 1, 1),
    "timestamp_ntz": START,
}


def row(table: str, number: int = 1, /, **values) -> dict:
    """Build a table row from the given values, filling the other required columns with valid defaults."""
    schema = TABLES[table]
    defaults = {
        f.name: None if f.nullable else _DEFAULT_VALUES.get(f.type, Decimal(1))
        for f in schema.fields
    }
    decimals = {
        c: Decimal(v)
        for c, v in values.items()
        if v and schema[c].type.startswith("decimal")
    }
    return ({schema.id: number} if schema.id else {}) | defaults | values | decimals


def request(op: str, table: str, *key_values: str | None, **fields: str | None) -> dict:
    row_key, row_key2, *_ = (*key_values, None, None)
    payload = json.dumps(fields, ensure_ascii=False)
    return {
        "target_table": table,
        "op": op,
        "row_key": row_key,
        "row_key2": row_key2,
        "payload": payload,
    }


def feed(*requests: dict) -> list[dict]:
    """Build a change feed, assigning sequence numbers from 1 in the order given."""
    return [{"seq": seq, "sent_at": START} | req for seq, req in enumerate(requests, 1)]


# Match key -> (name template, number of stored names, total number of names).
_NAME_TEMPLATES = {
    "country_key": ("Land {}", 6, 8),
    "brand_key": ("Márka {}", 4, 7),
    "category_key": ("Şekil {}", 12, 22),
    "parent_key": ("Şekil {}", 12, 22),
    "carrier_key": ("Курьер {}", 4, 6),
    "shopper_key": ("buyer{}@example.com", 30, 40),
    "seller_key": ("Café {}", 12, 16),
    "product_key": ("P-{}", 26, 34),
    "variant_key": ("V-{}", 44, 54),
    "order_key": ("O-{}", 90, 115),
    "tracking_key": ("T-{}", 60, 130),
}
_REAL_COUNTRY_NAMES = {"Land 0": "Türkiye", "Land 1": "Almanya"}
_CURRENCIES = ["USD", "USD", "QAA", "QAA", "QBB", "qbb ", "QCC"]
_PHONES = [
    *(
        '["555{0}"]',
        '["555{0}", "555{1}"]',
        "[555{0}]",
        '["555{0}", null, "555{0}"]',
        "[]",
    )
    * 6,
    *(
        '["0555{0}"]',
        '["123456789012345"]',
        '["1234567890123456", "555{0}"]',
        '["+555"]',
        '[""]',
    ),
    *(
        '["555\\n"]',
        '["٥٥٥"]',
        "[5.0]",
        "[-0]",
        "[5e2]",
        "[true]",
        '[["555"]]',
        '{{"a": 1, "a": 2}}',
    ),
    *(
        "null",
        '"555"',
        "555 123",
        '["555{0}"] x',
        "['555']",
        "[555,]",
        "[NaN]",
        "",
        '["5"],["6"]',
    ),
]
_VALUE_CHOICES = {
    "age": [17, 18, 18, 25, 33, 40, 52, 67, 71],
    "quantity": [1, 1, 1, 2, 2, 3, 5, 9, 0, -2],
    "stock_number": [-1, 0, 4, 10, 11, 25, 60, 150, 2**31 - 1],
    "total_sold": [0, 0, 3, 50],
    "rating": [1, 1, 2, 2, 3, 4, 5, 5],
    "tax_rate": ["-0.01", "0", "8", "18", "18", "20", "20", "20", "50", "50.01"],
    "rate": ["0.5", "1", "0.021277", "43"],
    "price": ["0", "0.25", "19.99", "19.99", "45", "45", "300", "700", "9999999999.99"],
    "unit_price": ["0", "0.25", "45", "45"],
    "amount": ["-1", "0", "45", "45", "90"],
    "refund_amount": ["-1", "0", "0", "0", "0", "45", "90"],
    "full_name": [
        "Zoë Ek",
        "ZOE EK ",
        "Йордан",
        "иордан",
        "Ana Li",
        " Ana Li",
        "Ana Li\t",
    ],
    "title": ["SÄMSUNG tv", "Sam sung", "xsamsungx", "Lamp"],
    "method_type": ["card", "CARD ", "chèque", "cheque", "wire"],
    "order_status": ["CANCELED", "Canceled ", "OPEN", " CANCELED"],
    "shipping_city": ["Town"] * 12 + ["\t", "  ", ""],
}
_INVALID_VALUES = {
    "int": ["", " 1", "+1", "1.0", "1\n", "2147483648", "١"],
    "boolean": ["true", "2", ""],
    "date": ["2023-02-29", "2024-1-1", "0000-01-01", "2024-01-01 00:00:00"],
    "timestamp_ntz": [
        "2024-01-01",
        "2024-01-01T00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
    ],
    "decimal": ["1e2", ".5", "5.", "1,5", "NaN", "9" * 14],
}
_MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    "oops",
    '{"a": "1"',
    '{"a": "1"} x',
    "{'a': '1'}",
    "{},{}",
]

# Table -> (number of stored rows to generate, number of insert requests).
_ROW_COUNTS = {
    "countries": (6, 6),
    "fx_rates": (45, 8),
    "shoppers": (30, 70),
    "sellers": (12, 20),
    "brands": (4, 8),
    "categories": (12, 40),
    "products": (26, 40),
    "product_variants": (44, 50),
    "carriers": (4, 6),
    "shop_orders": (90, 110),
    "order_items": (260, 500),
    "payments": (55, 160),
    "shipments": (75, 160),
    "reviews": (80, 400),
}


class _MarketplaceGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.homes: dict[str, str] = {}

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def name(self, match_key: str, number: int | None = None, new: float = 0.06) -> str:
        template, stored_count, total_count = _NAME_TEMPLATES[match_key]
        if number is None and self.chance(new):
            number = self.random.randrange(stored_count, total_count)
        elif number is None and match_key == "variant_key":
            number = (
                0 if self.chance(0.3) else self.random.randrange(stored_count * 2 // 3)
            )
        elif number is None:
            number = self.random.randrange(stored_count)
        name = _REAL_COUNTRY_NAMES.get(template.format(number), template.format(number))
        if self.chance(0.85):
            return name
        return self.random.choice(
            [name.upper(), name + "  ", key(name), unicodedata.normalize("NFD", name)]
        )

    def value(self, table: str, field: Field, new: float):
        if field.nullable and self.chance(0.15):
            return None
        if "currency" in field.name:
            return self.random.choice(_CURRENCIES)
        if field.key:
            return self.name(field.key, new=new)
        if field.name == "tel_no":
            return self.random.choice(_PHONES).format(
                *self.random.choices(range(25), k=2)
            )
        if field.type == "timestamp_ntz":
            offset_days = {"products": -5, "shipments": 5, "reviews": 14}.get(table, 0)
            offset_days += 6 * (field.name == "delivered_at") + 900 * self.chance(0.07)
            return START + timedelta(
                days=offset_days, hours=12 * self.random.randrange(14)
            )
        if field.type == "date":
            return START.date() + timedelta(days=self.random.randrange(-8, 3))
        if field.type.startswith("decimal"):
            return Decimal(
                self.random.choice(
                    _VALUE_CHOICES.get(field.name, ["0", "45", "45", "90", "400"])
                )
            )
        return self.random.choice(
            _VALUE_CHOICES.get(field.name, [_DEFAULT_VALUES[field.type]])
        )

    def row(self, table: str, new: float, number: int | None = None) -> dict:
        schema = TABLES[table]
        values = {field.name: self.value(table, field, new) for field in schema.fields}
        if foreign_keys_to(schema):
            values[schema.key[0]] = self.name(schema.match_keys[0], number, new=0.75)
        if table == "shoppers":
            self.homes.setdefault(key(values["email"]), values["country_name"])
        if table == "shop_orders" and self.chance(0.85):
            values["shipping_country_name"] = self.homes.get(
                key(values["user_email"]), "Land 2"
            )
        if table == "shipments" and number is None:
            values["tracking_number"] = self.name("tracking_key", new=0.85)
        return values

    def stored(self, table: str, count: int, first_id: int) -> list[dict]:
        schema, rows_by_key = TABLES[table], {}
        for number in range(count):
            values = self.row(table, 0.06, number)
            if schema.id:
                values[schema.id] = first_id + number
            rows_by_key.setdefault(
                tuple(key(values[c]) for c in schema.key) or number, values
            )
        return list(rows_by_key.values())

    def request(self, op: str, table: str, columns) -> dict:
        schema = TABLES[table]
        values = self.row(table, 0.2)
        fields = {"note": "ignored"}
        for field in map(schema.__getitem__, columns):
            value = values[field.name]
            text = (
                None
                if value is None
                else str(int(value) if field.type == "boolean" else value)
            )
            if self.chance(0.012):
                text = None
            elif self.chance(0.012):
                boundary_strings = [
                    "🙂" * ((field.length or 0) + extra) for extra in (0, 1)
                ]
                text = self.random.choice(
                    _INVALID_VALUES.get(field.type.partition("(")[0], boundary_strings)
                )
            elif field.name == "rating" and self.chance(0.3):
                text = self.random.choice(["0", "6"])
            elif field.name == "price" and self.chance(0.1):
                text = self.random.choice(["0.004", "0.005", "007.125"])
            if not self.chance(0.25 if field.default else 0.012):
                fields[field.name] = text
        key_values = [] if op in ("insert", "upsert") else self.target(table)
        req = request(op, table, *key_values, **fields)
        return (
            req | {"payload": self.random.choice(_MALFORMED_PAYLOADS)}
            if self.chance(0.025)
            else req
        )

    def target(self, table: str) -> list[str | None]:
        schema = TABLES[table]
        if self.chance(0.7):
            rows = self.tables[table]
            values = rows[0] if self.chance(0.3) else self.random.choice(rows)
        else:
            values = self.row(table, 0.2)
        if not schema.key:
            number = values.get("review_id", 0)
            return [f"{number}{' ' * (number % 2)}", None]
        key_values = [
            None if self.chance(0.02) else values[column].upper()
            for column in schema.key
        ]
        return [*key_values, "ignored"][:2]

    def marketplace(self) -> dict[str, list[dict]]:
        self.tables = {
            name: self.stored(name, count, 1000 * position)
            for position, (name, (count, _)) in enumerate(_ROW_COUNTS.items())
        }
        self.tables["countries"][-1]["currency_code"] = None
        self.tables["product_variants"][0] |= {"stock_number": 60, "price": Decimal(5)}

        requests = [
            request(op, "wish_lists", "W-1") for op in ("insert", "update", "delete")
        ]
        for name, schema in TABLES.items():
            columns = [field.name for field in schema.fields]
            requests += [
                self.request("insert", name, columns)
                for _ in range(_ROW_COUNTS[name][1])
            ]
            requests += [
                self.request("delete", name, [])
                for _ in range(2 + _ROW_COUNTS[name][0] // 6)
            ]
            if foreign_keys_to(schema):
                requests += [self.request("rename", name, schema.key) for _ in range(9)]
        for name, columns in UPDATABLE_FIELDS.items():
            for _ in range(110):
                update_columns = [
                    c
                    for c in (*columns, *TABLES[name].key)
                    if self.chance(0.5 if c in columns else 0.1)
                ]
                requests.append(self.request("update", name, update_columns))
        quote_columns = ["from_currency", "to_currency", "rate", "updated_at"]
        requests += [
            self.request("upsert", "fx_rates", quote_columns) for _ in range(120)
        ]
        feeds = {
            "change_feed": self.numbered(requests),
            "backoffice_feed": self.numbered(self.corrections()),
        }
        return self.tables | feeds | {"fx_rate_history": self.rate_history()}

    def corrections(self) -> list[dict]:
        """Generate back-office requests: review deletes and updates to arbitrary columns of every table."""
        requests = [self.request("delete", "reviews", []) for _ in range(25)]
        for name, schema in TABLES.items():
            for _ in range(
                250 if name in ("shop_orders", "shipments", "reviews") else 50
            ):
                update_columns = [
                    f.name
                    for f in schema.fields
                    if self.chance(0.1 if f.name in schema.key else 0.35)
                ]
                requests.append(self.request("update", name, update_columns))
        return requests

    def rate_history(self) -> list[dict]:
        quotes = [self.row("fx_rates", 0) for _ in range(120)]
        return [
            quote | {"quote_id": n, "valid_from": quote["updated_at"]}
            for n, quote in enumerate(quotes)
        ]

    def numbered(self, requests: list[dict]) -> list[dict]:
        """Assign sequence numbers in random order, then simulate duplicate and out-of-order delivery."""
        self.random.shuffle(requests)
        feed_rows = [
            req
            | {
                "seq": 3 * seq - 40,
                "sent_at": START + timedelta(minutes=self.random.randrange(400)),
            }
            for seq, req in enumerate(requests)
        ]
        feed_rows += self.random.choices(feed_rows, k=120)
        self.random.shuffle(feed_rows)
        return feed_rows


def generate_marketplace_with_conflicts(seed: int) -> dict[str, list[dict]]:
    """Generate stored tables and feeds from a key space small enough to trigger every type of conflict."""
    return _MarketplaceGenerator(seed).marketplace()
