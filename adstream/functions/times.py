"""Time parameters and time-text parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listing time text: year-month-day hour:minute:second, "-", one space and ":"
# as separators, one- or two-digit fields after the year.
LISTING_TIME = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"

DEFAULT_LOOKBACK = dt.timedelta(hours=48)


def to_utc(value: str | dt.datetime | None) -> dt.datetime:
    """A point in time as a naive UTC datetime; None means now."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def to_delta(value: str | dt.timedelta | int | float) -> dt.timedelta:
    """A duration: timedelta, seconds, or text such as '48 hours', '30 minutes'."""
    if isinstance(value, dt.timedelta):
        return value
    if isinstance(value, (int, float)):
        return dt.timedelta(seconds=value)
    amount, unit = value.split()
    unit = unit.rstrip("s")
    return dt.timedelta(**{unit + "s": float(amount)})


def cutoff(as_of: str | dt.datetime | None,
           lookback: str | dt.timedelta = DEFAULT_LOOKBACK) -> dt.datetime:
    """as_of minus lookback, truncated down to whole seconds.

    Resolved once in the driver so that every table of a report uses the same
    value and the comparison reaches the Parquet scan as a pushed filter.
    """
    return (to_utc(as_of) - to_delta(lookback)).replace(microsecond=0)


def ts_lit(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for a naive UTC datetime (session zone is UTC)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def listing_time(text: Column) -> Column:
    """Listing time text as a UTC timestamp, NULL for any other form."""
    return F.when(text.rlike(LISTING_TIME),
                  F.try_to_timestamp(text, F.lit("yyyy-M-d H:m:s")))
