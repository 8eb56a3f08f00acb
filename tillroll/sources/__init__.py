"""Sources and sinks: raw feed readers, stage tables and delimited-text exports."""

from tillroll.sources.feeds import (
    SourceError,
    read_customers,
    read_invoice_items,
    read_products,
    read_purchases,
)

__all__ = ["SourceError", "read_customers", "read_invoice_items", "read_products", "read_purchases"]
