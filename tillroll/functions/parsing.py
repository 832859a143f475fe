"""Parsing of timestamps, IDs and prices. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnan,
    lit,
    regexp_extract,
    rint,
    to_timestamp_ntz,
    try_to_timestamp,
    when,
)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_PADDED_NUMBER_PATTERN = r"\A[ \t\r\n]*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)[ \t\r\n]*+\z"
_ID_BOUND = 2.0**63
_PRICE_BOUND = 1e14


def parse_timestamp(text: Column, date_format: str = TIMESTAMP_FORMAT) -> Column:
    """Parse ``text`` as ``timestamp_ntz``, returning null unless it is valid and matches ``date_format`` exactly."""
    if date_format == TIMESTAMP_FORMAT:
        # A cast is much faster than a formatter but accepts many formats, so validate with a regex first.
        return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    # Use the time-zone-aware parse for validation only, since DST could shift its value.
    pattern = lit(date_format)
    return to_timestamp_ntz(
        when(try_to_timestamp(text, pattern).isNotNull(), text), pattern
    )


def is_valid_customer_id(value: Column) -> Column:
    """Check that a value is a number in the ``bigint`` range. NaN fails because Spark orders it above all numbers."""
    number = value.try_cast("double")
    return (number >= -_ID_BOUND) & (number < _ID_BOUND)


def to_customer_id(value: Column) -> Column:
    """Cast a valid customer ID to ``bigint``, truncating toward zero. Integers keep their full precision."""
    customer_id = coalesce(
        value.try_cast("bigint"), value.try_cast("double").try_cast("bigint")
    )
    return when(is_valid_customer_id(value), customer_id)


def parse_customer_id(text: Column) -> Column:
    """Parse a customer ID from a numeric string such as ``' 417.0 '`` or ``'4170e-1'``."""
    return to_customer_id(
        regexp_extract(text, _PADDED_NUMBER_PATTERN, 1).try_cast("double")
    )


def is_positive_price(price: Column) -> Column:
    """Check that a price is positive and fits in ``decimal(18,4)``. NaN fails the check."""
    return (price > 0) & (price < _PRICE_BOUND)


def to_money(price: Column) -> Column:
    """Cast a price to an exact decimal, rounding half up, so that sums don't depend on row order."""
    return price.try_cast("decimal(18,4)")


def line_total(quantity: Column, price: Column) -> Column:
    """Return the exact product of ``quantity`` and ``to_money(price)``."""
    # Casting double to decimal goes through a string, which is slow. Use integer arithmetic where it is exact.
    scaled_price = rint(price * 1e4)
    can_use_fast_path = (scaled_price / 1e4 == price) & (
        F.abs(scaled_price * quantity) < 1e15
    )
    fast_path_total = (scaled_price * quantity).cast("bigint").cast(
        "decimal(33,0)"
    ) * expr("0.0001BD")
    return when(can_use_fast_path, fast_path_total).otherwise(
        quantity.cast("decimal(19,0)") * to_money(price)
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return when(~isnan(value), value)
