"""Date and time expressions. All timestamps are timezone-naive, and nothing depends on the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    minute,
    month,
    second,
    try_make_timestamp_ntz,
    when,
    year,
)

from cardmart.schema import TIMESTAMP

EPOCH = datetime(1970, 1, 1)


def timestamp(value: datetime | None) -> Column:
    """Return a timezone-naive timestamp literal. `lit` alone would apply the local time zone."""
    return lit(value and value.isoformat(sep=" ")).cast(TIMESTAMP)


def clamp_timestamp(ts_column: str, min_ts: datetime | None) -> Column:
    """Clamp a timestamp column to the lower bound `min_ts`, if given. Nulls are preserved."""
    value = col(ts_column)
    return (
        when(value < timestamp(min_ts), timestamp(min_ts)).otherwise(value)
        if min_ts
        else value
    )


def interval(duration: timedelta) -> Column:
    """Return an interval literal for timestamp arithmetic and comparisons."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def day_of(ts_column: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(ts_column).cast("date")


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of `day`."""
    return datetime.combine(day, time.min)


def is_within_interval(
    start_column: str, end_column: str, duration: timedelta
) -> Column:
    """Return whether end minus start is strictly less than `duration`, or null if either is null."""
    return col(end_column) - col(start_column) < interval(duration)


def seconds_between(start_column: str, end_column: str) -> Column:
    """Return the elapsed time from start to end, truncated to whole seconds."""
    return (col(end_column) - col(start_column)).cast("bigint")


def time_bucket(ts_column: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the epoch."""
    elapsed = (col(ts_column) - timestamp(EPOCH)).cast("decimal(24,6)")
    return floor(elapsed / int(width.total_seconds()))


def swap_day_month(ts_column: str) -> Column:
    """Swap the day and month of a timestamp and drop fractional seconds. Return null if the day exceeds 12."""
    return try_make_timestamp_ntz(
        year(ts_column),
        dayofmonth(ts_column),
        month(ts_column),
        hour(ts_column),
        minute(ts_column),
        second(ts_column),
    )
