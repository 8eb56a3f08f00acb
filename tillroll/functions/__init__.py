"""Column expressions shared by the readers, operators and analyses."""

from tillroll.functions.columns import (
    cents,
    exact_unit_price_valid,
    month_start,
    nan_to_null,
    parse_invoice_date,
    round_half_up,
    rounded_unit_price,
    safe_ratio,
    utc_date,
)

__all__ = [
    "cents",
    "exact_unit_price_valid",
    "month_start",
    "nan_to_null",
    "parse_invoice_date",
    "round_half_up",
    "rounded_unit_price",
    "safe_ratio",
    "utc_date",
]
