"""Column expressions for dates and TIMESTAMP_NTZ values, all independent of the session time zone."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_sub,
    expr,
    lit,
    substring,
    trunc,
    weekday,
)

ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
UNKNOWN = "unknown"


def coerce_date(value: dt.date | str) -> dt.date:
    """Convert a date or yyyy-MM-dd string to a date, raising ``ValueError`` if it is invalid."""
    try:
        if not re.fullmatch(ISO_DATE_PATTERN, str(value)):
            raise ValueError("it is written differently")
        return dt.date.fromisoformat(str(value))
    except ValueError as error:
        raise ValueError(
            f"{value!r} is not a day written as yyyy-MM-dd: {error}"
        ) from None


def parse_iso_date(column: str) -> Column:
    """Parse a string column strictly as yyyy-MM-dd, returning null for invalid dates, including year 0.

    A plain cast would also accept short fields, padding and a time component. The length and position
    checks reject those and are much cheaper than a regular expression.
    """
    format_check = (
        f"octet_length({column}) = 10 AND substr({column}, 5, 1) = '-' AND substr({column}, 8, 1) = '-' "
        f"AND substr({column}, 10) >= '0' AND substr({column}, 10) <= '9' AND {column} >= '0001'"
    )
    return expr(f"IF({format_check}, try_cast({column} AS DATE), NULL)")


def month_label(date: Column | str) -> Column:
    """Format ``date`` as yyyy-MM, or return 'unknown' for null."""
    return coalesce(substring(trunc(date, "month").cast("string"), 1, 7), lit(UNKNOWN))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return date_sub(date, weekday(date))


def subtract_one_year(date: Column | str) -> Column:
    """Return the same date in the previous year; 29 February becomes the 28th."""
    return add_months(date, -12)


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since 1970-01-01 00:00, without time zone conversion."""
    seconds = (timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("long")
