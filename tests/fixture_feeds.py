"""A small dirty set of the four feeds, written as Parquet for the readers.

The rows are made up for the tests: split lines, a corrected purchase, an
unknown price, a zero-quantity line and a customer without a type.
"""

from __future__ import annotations

import datetime as dt

CUSTOMERS = [(1, "private"), (2, "private"), (2, "wholesaler"), (3, "wholesaler"), (4, "private"), (5, None)]
PRODUCTS = [
    (10, "Rye loaf", "Bakery & Snacks", 2.00),
    (11, 'Crackers, "salted"', "Bakery & Snacks", 5.00),
    (12, "Green tea", "Drinks", 9.00),
    (12, "Green tea", "Drinks", 10.00),
    (13, "Cocoa", "Drinks", None),
]
PURCHASES = [
    (100, "2014-12-05", 1, 10, 2),
    (100, "2014-12-05", 1, 10, 4),
    (101, "2014-12-20", 2, 11, 4),
    (102, "2015-01-10", 1, 12, 1),
    (103, "2015-12-02", 2, 11, 10),
    (103, "2015-12-01", 1, 11, 10),
    (104, "2015-12-31", 3, 12, 3),
    (104, "2015-12-31", 3, 13, 2),
    (105, "2015-12-15", None, 10, 1),
    (106, "2015-06-01", 3, 10, 0),
]
ITEMS = [
    (100, 10, 2, 4.00, "split line"),
    (100, 10, 4, 8.00, "split line"),
    (101, 11, 4, 18.00, "discount"),
    (102, 12, 1, 11.00, "above list"),
    (103, 11, 10, 45.00, "two purchase rows"),
    (104, 12, 3, 28.00, "repeating unit price"),
    (104, 13, 2, 10.05, "half cent"),
    (105, 10, 1, 2.00, "no customer"),
    (106, 10, 0, 0.00, "zero quantity"),
]

START = dt.datetime(2015, 1, 1, 6, 0, 0)


def _load(i: int) -> dt.datetime:
    return START + dt.timedelta(days=i)


def feed_frames(spark, customers=CUSTOMERS, products=PRODUCTS, purchases=PURCHASES, items=ITEMS):
    """The four feeds with load columns: row_seq in delivery order, one load day per row."""
    return {
        "customers": spark.createDataFrame(
            [(*r, 100 + i, _load(i)) for i, r in enumerate(customers)],
            "customer_id bigint, customer_type string, row_seq bigint, load_at timestamp",
        ),
        "products": spark.createDataFrame(
            [(*r, 200 + i, _load(i)) for i, r in enumerate(products)],
            "product_id bigint, item string, category string, price double, row_seq bigint, load_at timestamp",
        ),
        "purchases": spark.createDataFrame(
            [(*r, 300 + i, _load(i)) for i, r in enumerate(purchases)],
            "invoice_id bigint, date string, customer_id bigint, product_id bigint, quantity bigint, "
            "row_seq bigint, load_at timestamp",
        ),
        "invoice_items": spark.createDataFrame(
            [(*r, 400 + i, _load(i)) for i, r in enumerate(items)],
            "invoice_id bigint, product_id bigint, quantity bigint, line_total double, note string, "
            "row_seq bigint, load_at timestamp",
        ),
    }


def write_feeds(spark, folder: str, **overrides) -> str:
    """Write the fixture feeds (or overridden rows) as ``folder/<feed>.parquet``."""
    for name, df in feed_frames(spark, **overrides).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
