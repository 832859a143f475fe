"""Date and time arithmetic on ``timestamp_ntz`` columns.

These helpers avoid ``date_trunc`` and ``timestamp_diff``, which convert through the session time zone and
return incorrect results in daylight saving time (DST) gaps.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    expr,
    hour,
    last_day,
    lit,
    make_dt_interval,
    trunc,
)

# Fallback for the latest timestamp of a table with no dates. Nothing is measured from it in that case.
PLACEHOLDER_TIMESTAMP = datetime(2000, 1, 1)


def timestamp_ntz_lit(value: datetime | date | str) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def day_interval(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour periods."""
    return expr(f"INTERVAL '{num_days}' DAY")


def whole_days_between(start: Column, end: Column) -> Column:
    """Count elapsed 24-hour periods rather than calendar days, rounding down (minus one hour gives -1)."""
    truncated = (end - start).cast("interval day")
    return truncated.cast("bigint") - (end - start < truncated).cast("bigint")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month, as a date."""
    return trunc(timestamp.cast("date"), "month")


def next_month_start(timestamp: Column) -> Column:
    """Return midnight on the first day of the following month."""
    return date_add(last_day(timestamp.cast("date")), 1).cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )
