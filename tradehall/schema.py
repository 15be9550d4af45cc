"""Schemas for the marketplace's 14 tables: columns, natural keys and foreign keys.

Every other module derives its behaviour from these declarations: how files are read, how request
fields are cast, which rows count as duplicates, and how deletes and renames cascade.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(38,2)"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column that a write request may set.

    `default` is the SQL expression used when the field is omitted. A `derived` column is computed
    on insert, ignoring any supplied value. `key` names the companion column holding the value's
    match key; equivalent columns share that name across tables, so it serves as the join key.
    """

    name: str
    type: str
    length: int | None = None
    nullable: bool = False
    default: str | None = None
    derived: bool = False
    key: str | None = None


def text(name: str, length: int | None = None, **options) -> Field:
    """Define a string column of at most `length` code points."""
    return Field(name, "string", length, **options)


@dataclass(frozen=True)
class Table:
    """A table with an optional surrogate `id` and a natural `key` that is unique by match key."""

    name: str
    id: str | None
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    also_unique: tuple[str, ...] = ()

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def types(self) -> dict[str, str]:
        """Column names mapped to Spark types in storage order, with the id first."""
        surrogate_key = {self.id: "bigint"} if self.id else {}
        return surrogate_key | {field.name: field.type for field in self.fields}

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {type_}" for name, type_ in self.types.items())

    @property
    def match_keys(self) -> list[str]:
        """The match-key columns of the natural key."""
        return [self[column].key for column in self.key]

    @property
    def row_keys(self) -> list[str]:
        """The columns identifying a request's target row: the match keys, or else the id as a string."""
        return self.match_keys or ["id_key"]


COUNTRIES = Table(
    "countries",
    id="entry_id",
    key=("name",),
    fields=(
        text("name", 120, key="country_key"),
        text("currency_code", 10),
    ),
)
FX_RATES = Table(
    "fx_rates",
    id=None,
    key=("from_currency", "to_currency"),
    fields=(
        text("from_currency", 10, key="from_key"),
        text("to_currency", 10, key="to_key"),
        Field("rate", "decimal(18,6)"),
        Field("updated_at", TIME, default="sent_at"),
    ),
)
SHOPPERS = Table(
    "shoppers",
    id="user_id",
    key=("email",),
    fields=(
        text("full_name", 70),
        text("email", 60, key="shopper_key"),
        text("password_hash", 100),
        Field("birth_date", "date"),
        text("gender", 20, nullable=True),
        text("country_name", 120, key="country_key"),
        Field("created_at", TIME),
        Field("age", "int"),
        text("tel_no"),
    ),
)
SELLERS = Table(
    "sellers",
    id="vendor_id",
    key=("vendor_name",),
    fields=(
        text("vendor_name", 150, key="seller_key"),
        text("country_name", 120, key="country_key"),
        text("tax_no", 40),
        Field("registration_date", "date", nullable=True),
        text("vendor_type", 20),
    ),
)
BRANDS = Table(
    "brands",
    id="entry_id",
    key=("name",),
    fields=(
        text("name", 70, key="brand_key"),
        text("origin_country", 70, nullable=True),
        Field("sustainability_focus", "boolean", nullable=True),
    ),
)
CATEGORIES = Table(
    "categories",
    id="entry_id",
    key=("name",),
    fields=(
        text("name", 120, key="category_key"),
        text("parent_name", 120, nullable=True, key="parent_key"),
        text("description", 150, nullable=True),
        text("gender_focus", 20, nullable=True),
    ),
)
PRODUCTS = Table(
    "products",
    id="product_id",
    key=("product_sku",),
    fields=(
        text("product_sku", 40, key="product_key"),
        text("vendor_name", 150, key="seller_key"),
        text("category_name", 120, key="category_key"),
        text("brand_name", 50, nullable=True, key="brand_key"),
        text("title", 100),
        text("description", nullable=True),
        Field("eco_friendly", "boolean", nullable=True),
        text("target_age", 40, nullable=True),
        Field("created_at", TIME),
        Field("total_sold", "int", nullable=True, default="0"),
    ),
)
PRODUCT_VARIANTS = Table(
    "product_variants",
    id="variant_id",
    key=("stock_control_unit",),
    fields=(
        text("product_sku", 40, key="product_key"),
        text("color", 40, nullable=True),
        text("size", 40, nullable=True),
        Field("weight_gram", "decimal(15,2)", nullable=True),
        Field("stock_number", "int", default="0"),
        Field("price", MONEY),
        text("base_currency", 10, default="'USD'", derived=True),
        text("stock_control_unit", 80, key="variant_key"),
    ),
)
CARRIERS = Table(
    "carriers",
    id="entry_id",
    key=("name",),
    fields=(
        text("name", 50, key="carrier_key"),
        text("delivery_speed_category", 10, nullable=True),
    ),
)
SHOP_ORDERS = Table(
    "shop_orders",
    id="order_id",
    key=("order_code",),
    fields=(
        text("order_code", 40, key="order_key"),
        text("user_email", 60, key="shopper_key"),
        text("shipping_country_name", 120, key="country_key"),
        text("shipping_city", 50),
        text("shipping_postal_code", 20, nullable=True),
        text("shipping_address_line", 250),
        text("shipping_address_type", 30),
        Field("total_amount", MONEY, default="0"),
        Field("created_at", TIME),
        text("order_status", nullable=True),
    ),
)
ORDER_ITEMS = Table(
    "order_items",
    id=None,
    key=("order_code", "stock_control_unit"),
    fields=(
        text("order_code", 40, key="order_key"),
        text("stock_control_unit", 80, key="variant_key"),
        Field("quantity", "int", default="1"),
        Field("unit_price", MONEY, default="0", derived=True),
        text("customer_currency", 10, derived=True),
        Field("unit_price_customer", MONEY, default="0", derived=True),
        Field("tax_rate", "decimal(5,2)", nullable=True),
    ),
)
PAYMENTS = Table(
    "payments",
    id="payment_id",
    key=("order_code",),
    fields=(
        text("order_code", 40, key="order_key"),
        Field("amount", MONEY, derived=True),
        text("currency", 20, default="'USD'", derived=True),
        Field("refund_amount", MONEY, nullable=True, default="0"),
        text("method_type", 30),
        Field("created_at", TIME),
    ),
)
SHIPMENTS = Table(
    "shipments",
    id="shipment_id",
    key=("order_code",),
    fields=(
        text("order_code", 40, key="order_key"),
        text("carrier_name", 50, key="carrier_key"),
        Field("shipped_at", TIME, nullable=True),
        Field("delivered_at", TIME, nullable=True),
        text("tracking_number", 30, key="tracking_key"),
    ),
    also_unique=("tracking_number",),
)
REVIEWS = Table(
    "reviews",
    id="review_id",
    key=(),
    fields=(
        text("product_sku", 40, key="product_key"),
        text("user_email", 60, key="shopper_key"),
        Field("rating", "int"),
        text("comment", nullable=True),
        Field("created_at", TIME),
    ),
)

# Reviews have no natural key, but the insert rules enforce uniqueness on these match keys.
REVIEW_PAIR = ["shopper_key", "product_key"]

# Composite foreign key from an order to its buyer.
BUYER_COLUMNS = ("user_email", "shipping_country_name")

# Parent tables are listed before their child tables.
TABLES: dict[str, Table] = {
    table.name: table
    for table in (
        COUNTRIES,
        FX_RATES,
        SHOPPERS,
        SELLERS,
        BRANDS,
        CATEGORIES,
        PRODUCTS,
        PRODUCT_VARIANTS,
        CARRIERS,
        SHOP_ORDERS,
        ORDER_ITEMS,
        PAYMENTS,
        SHIPMENTS,
        REVIEWS,
    )
}

# Exports store these four lookup tables in one file with a `kind` discriminator column.
LOOKUP_KINDS = ("countries", "brands", "categories", "carriers")
LOOKUPS = Table(
    "lookups",
    id="entry_id",
    key=(),
    fields=(
        text("kind"),
        *{f.name: f for kind in LOOKUP_KINDS for f in TABLES[kind].fields}.values(),
    ),
)

# The eleven tables in an export.
EXPORTED_TABLES = (
    LOOKUPS,
    *(table for name, table in TABLES.items() if name not in LOOKUP_KINDS),
)


class OnDelete(Enum):
    """The referential action applied to child rows when their parent row is deleted."""

    CASCADE = "cascade"
    RESTRICT = "restrict"
    SET_NULL = "set null"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key. `columns` maps `child` columns to `parent` columns. Key updates always cascade."""

    child: Table
    parent: Table
    columns: dict[str, str]
    on_delete: OnDelete

    @property
    def column(self) -> str:
        """The child column under which this foreign key is reported."""
        return next(iter(self.columns))

    @property
    def keys(self) -> dict[str, str]:
        """The child's match-key columns, mapped to the parent's."""
        return {
            self.child[fk_col].key: self.parent[ref_col].key
            for fk_col, ref_col in self.columns.items()
        }


FOREIGN_KEYS = (
    ForeignKey(SHOPPERS, COUNTRIES, {"country_name": "name"}, OnDelete.RESTRICT),
    ForeignKey(SELLERS, COUNTRIES, {"country_name": "name"}, OnDelete.RESTRICT),
    ForeignKey(CATEGORIES, CATEGORIES, {"parent_name": "name"}, OnDelete.SET_NULL),
    ForeignKey(PRODUCTS, SELLERS, {"vendor_name": "vendor_name"}, OnDelete.CASCADE),
    ForeignKey(PRODUCTS, CATEGORIES, {"category_name": "name"}, OnDelete.CASCADE),
    ForeignKey(PRODUCTS, BRANDS, {"brand_name": "name"}, OnDelete.SET_NULL),
    ForeignKey(
        PRODUCT_VARIANTS, PRODUCTS, {"product_sku": "product_sku"}, OnDelete.CASCADE
    ),
    ForeignKey(
        SHOP_ORDERS,
        SHOPPERS,
        {"user_email": "email", "shipping_country_name": "country_name"},
        OnDelete.RESTRICT,
    ),
    ForeignKey(
        ORDER_ITEMS, SHOP_ORDERS, {"order_code": "order_code"}, OnDelete.CASCADE
    ),
    ForeignKey(
        ORDER_ITEMS,
        PRODUCT_VARIANTS,
        {"stock_control_unit": "stock_control_unit"},
        OnDelete.RESTRICT,
    ),
    ForeignKey(PAYMENTS, SHOP_ORDERS, {"order_code": "order_code"}, OnDelete.CASCADE),
    ForeignKey(SHIPMENTS, SHOP_ORDERS, {"order_code": "order_code"}, OnDelete.CASCADE),
    ForeignKey(SHIPMENTS, CARRIERS, {"carrier_name": "name"}, OnDelete.RESTRICT),
    ForeignKey(REVIEWS, PRODUCTS, {"product_sku": "product_sku"}, OnDelete.CASCADE),
    ForeignKey(REVIEWS, SHOPPERS, {"user_email": "email"}, OnDelete.CASCADE),
)


def foreign_keys_of(
    child: Table, on_delete: OnDelete | None = None
) -> list[ForeignKey]:
    """Return the foreign keys defined on `child`, optionally filtered by delete action."""
    return [
        fk
        for fk in FOREIGN_KEYS
        if fk.child is child and on_delete in (None, fk.on_delete)
    ]


def foreign_keys_to(
    parent: Table, on_delete: OnDelete | None = None
) -> list[ForeignKey]:
    """Return the foreign keys that reference `parent`, optionally filtered by delete action."""
    return [
        fk
        for fk in FOREIGN_KEYS
        if fk.parent is parent and on_delete in (None, fk.on_delete)
    ]
