"""UTC timestamp and date helpers.

All conversions use arithmetic on epoch milliseconds. Spark's built-in formatting and truncation
functions convert TIMESTAMP_NTZ values through the session time zone, which shifts values that fall
in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgebook.functions.columns import as_column
from pledgebook.functions.numbers import floor_div

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_ms(dt: datetime) -> int:
    """Convert ``dt`` to epoch milliseconds, rounding up. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return -((datetime.fromtimestamp(0, UTC) - aware_dt) // timedelta(milliseconds=1))


def millis_to_utc_timestamp(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MILLISECOND", millis, F.expr(_EPOCH_SQL))


def to_epoch_millis(timestamp: Column | str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to decimal epoch milliseconds with microsecond precision."""
    seconds = (as_column(timestamp) - F.expr(_EPOCH_SQL)).cast("decimal(19,6)")
    return seconds * SECOND_MS


def calendar_day(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(millis, DAY_MS).try_cast("int"))


def nearest_day(millis: Column | str) -> Column:
    """Return the date of the nearest UTC midnight. Noon and later round up to the next day."""
    return calendar_day(as_column(millis) + DAY_MS // 2)


def week_start(millis: Column | str) -> Column:
    """Truncate epoch milliseconds to the Monday of their UTC week."""
    return F.trunc(calendar_day(millis), "week")


def format_iso_midnight(day: Column | str) -> Column:
    """Format a date as an ISO datetime at midnight, such as ``2025-03-02T00:00:00``."""
    return F.concat(as_column(day).cast("string"), F.lit("T00:00:00"))
