"""Declarative specs of the raw feeds and of the published warehouse tables.

One spec drives reading (columns bind by name, then cast), checking (keys,
foreign keys, accepted values, lengths, ranges) and writing.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeedSpec:
    """A raw feed: its declared columns by name, and how each is typed."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


LOAD_COLUMNS = (("row_seq", "bigint"), ("load_at", "timestamp"))

CUSTOMERS = FeedSpec(
    "customers",
    (("customer_id", "bigint"), ("customer_type", "string")) + LOAD_COLUMNS,
    ("customer_id",),
)
PRODUCTS = FeedSpec(
    "products",
    (("product_id", "bigint"), ("item", "string"), ("category", "string"), ("price", "double")) + LOAD_COLUMNS,
    ("product_id",),
)
PURCHASES = FeedSpec(
    "purchases",
    (
        ("invoice_id", "bigint"),
        ("date", "string"),
        ("customer_id", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "bigint"),
    )
    + LOAD_COLUMNS,
    ("invoice_id", "product_id"),
)
INVOICE_ITEMS = FeedSpec(
    "invoice_items",
    (("invoice_id", "bigint"), ("product_id", "bigint"), ("quantity", "bigint"), ("line_total", "double"))
    + LOAD_COLUMNS,
    ("invoice_id", "product_id"),
)

FEEDS = {s.name: s for s in (CUSTOMERS, PRODUCTS, PURCHASES, INVOICE_ITEMS)}


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A published warehouse table with the rules its rows must obey."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    accepted: dict[str, tuple[str, ...]] = field(default_factory=dict)
    max_length: dict[str, int] = field(default_factory=dict)
    int_columns: tuple[str, ...] = ()
    money_columns: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


# Accepted customer types and price flags of the warehouse enums.
CUSTOMER_TYPES = ("private", "wholesaler")
PRICE_FLAGS = ("valid", "invalid")

# Warehouse integer and money ranges: INT is 32-bit, NUMERIC(10,2) holds |x| < 10^8.
INT_MIN, INT_MAX = -2147483648, 2147483647
MONEY_LIMIT = 10**8

DIM_PRODUCTS = TableSpec(
    "dim_products",
    (("product_id", "int"), ("item", "string"), ("category", "string")),
    ("product_id",),
    max_length={"item": 200, "category": 100},
)
DIM_CUSTOMERS = TableSpec(
    "dim_customers",
    (("customer_id", "int"), ("customer_type", "string")),
    ("customer_id",),
    accepted={"customer_type": CUSTOMER_TYPES},
)
SRC_PURCHASES = TableSpec(
    "src_purchases",
    (
        ("invoice_id", "int"),
        ("product_id", "int"),
        ("invoice_date", "date"),
        ("customer_id", "int"),
        ("quantity", "int"),
    ),
    ("invoice_id", "product_id"),
    foreign_keys=(
        ForeignKey("product_id", "dim_products", "product_id"),
        ForeignKey("customer_id", "dim_customers", "customer_id"),
    ),
    int_columns=("invoice_id", "product_id", "customer_id", "quantity"),
)
SRC_INVOICES = TableSpec(
    "src_invoices",
    (
        ("invoice_id", "int"),
        ("product_id", "int"),
        ("quantity", "int"),
        ("line_total", "decimal(10,2)"),
        ("price", "decimal(10,2)"),
        ("price_flag", "string"),
    ),
    ("invoice_id", "product_id"),
    foreign_keys=(ForeignKey("product_id", "dim_products", "product_id"),),
    accepted={"price_flag": PRICE_FLAGS},
    int_columns=("invoice_id", "product_id", "quantity"),
    money_columns=("line_total", "price"),
)

WAREHOUSE = {s.name: s for s in (DIM_PRODUCTS, DIM_CUSTOMERS, SRC_PURCHASES, SRC_INVOICES)}
