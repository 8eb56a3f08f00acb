"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work under ANSI mode without changing the session.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money columns of the feeds: amounts in currency units with two decimals.
MONEY = "decimal(18,2)"
# Realised unit prices as the warehouse stores them.
UNIT_PRICE = "decimal(10,2)"

# A date written YYYY-MM-DD, alone or followed by one space and HH:MM:SS, with any surrounding white space.
_DATE_TEXT = r"^\s*(\d{4}-\d{2}-\d{2})(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NULL for NaN, the value otherwise (Spark orders NaN above every number)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def cents(c: Column | str) -> Column:
    """A double amount as an exact two-decimal value, rounded half away from zero.

    NaN and NULL give NULL.
    """
    return nan_to_null(c).cast(MONEY)


def whole_number(text: Column | str) -> Column:
    """A whole number from text such as 7 or 7.0; text that is anything else fails the query."""
    text = _col(text)
    number = text.try_cast("decimal(38,10)")
    whole = F.floor(number).try_cast("bigint")
    wrong = F.raise_error(F.concat(F.lit("not a whole number: "), text)).cast("bigint")
    return F.when(text.isNull() | (whole == number), whole).otherwise(wrong)


def parse_invoice_date(c: Column | str) -> Column:
    """Invoice date text to a date.

    Surrounding white space is ignored; ``YYYY-MM-DD``, optionally followed by
    one space and a time of day, gives that date.  Everything else, including
    impossible days such as 2015-02-30, gives NULL instead of a rolled-over date.
    """
    day = F.regexp_extract(_col(c), _DATE_TEXT, 1)
    # The text is already exactly YYYY-MM-DD; the cast rejects impossible days with NULL.
    return day.try_cast("date")


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round a decimal half away from zero (``round``, not banker's ``bround``)."""
    return F.round(_col(c), scale)


def rounded_unit_price(line_total: Column | str, quantity: Column | str) -> Column:
    """line_total / quantity rounded to cents, half away from zero; NULL for zero quantity.

    The division is exact decimal arithmetic, so a half-cent price rounds the
    same way on every engine.  A price that does not fit the warehouse type
    becomes NULL here and is reported by the money range check.
    """
    q = _col(quantity)
    price = F.round(_col(line_total) / F.when(q != 0, q).cast("decimal(20,0)"), 2)
    return price.try_cast(UNIT_PRICE)


def exact_unit_price_valid(line_total: Column | str, quantity: Column | str, list_price: Column | str) -> Column:
    """True when 0 < line_total / quantity <= list_price, compared exactly.

    Cross-multiplying instead of dividing keeps the comparison exact; the sign
    of the quantity decides the direction of the inequality.  Any NULL input,
    and a zero quantity, give false.
    """
    lt, q, lp = _col(line_total), _col(quantity), _col(list_price)
    bound = lp * q.cast("decimal(20,0)")
    positive = (q > 0) & (lt > 0) & (lt <= bound)
    negative = (q < 0) & (lt < 0) & (lt >= bound)
    return F.coalesce(positive | negative, F.lit(False))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    d = _col(den).cast("double")
    return _col(num).cast("double") / F.when(d != 0, d)


def fraction_digits(num: Column | str, den: Column | str) -> Column:
    """num / den, a fraction from 0 to 1, as an array that sorts and compares like the exact fraction.

    The array holds the first 54 decimal places, 18 to a number.  Different fractions whose denominators stay below
    10^20 differ within 40 places, where doubles may round them to the same value.
    """
    unit, rest, den = F.lit(Decimal(10**18)), _col(num).cast("decimal(20,0)"), _col(den).cast("decimal(20,0)")
    digits = []
    for _ in range(3):
        scaled = rest * unit
        digits.append(F.call_function("div", scaled, den))
        rest = (scaled % den).cast("decimal(20,0)")
    return F.array(*digits)


def decimal_lit(value: float | str | Decimal) -> Column:
    """An exact decimal literal from a float parameter such as 0.7."""
    return F.lit(Decimal(str(value)))
