"""Arithmetic on ``timestamp_ntz`` columns that does not depend on the session time zone.

Everything is built from dates and interval subtraction. ``timestamp_diff`` and ``unix_millis`` go
through the session zone and are an hour off around its daylight-saving changes.

A *grid* is a run of equal steps that starts at the Unix epoch; a *bucket* is one step.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, unix_date

from flowslice.functions.columns import ColumnOrName, as_column, int_div

TICK = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``F.lit`` would apply the local time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    return duration_seconds(timestamp_ntz_lit(EPOCH), timestamp)


def duration_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("long")


def duration_ms(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    duration = as_column(end) - as_column(start)
    seconds = duration.cast("long")
    # Scaling the whole interval by 1000 would overflow beyond 292 years, e.g. for a mistyped year.
    return seconds * 1000 + ((duration - seconds.cast("interval second")) * 1000).cast(
        "long"
    )


def shift_time(
    timestamp: ColumnOrName, steps: Column | int, width: timedelta
) -> Column:
    """Shift ``timestamp`` by ``steps`` intervals of length ``width``."""
    return as_column(timestamp) + lit(width) * steps


def bucket_number(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the bucket containing ``timestamp``; bucket 0 starts at the epoch."""
    if width == DAY:
        # Fast path: one calendar conversion instead of the two needed to subtract timestamps.
        return unix_date(date_of(timestamp)).cast("long")
    return _bucket_number(timestamp, width, timedelta(0))


def last_bucket_number(end: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the last bucket a period overlaps, given its exclusive ``end``."""
    return _bucket_number(end, width, -TICK)


def bucket_start(bucket_index: ColumnOrName, width: timedelta) -> Column:
    return shift_time(timestamp_ntz_lit(EPOCH), as_column(bucket_index), width)


def floor_to_grid(timestamp: ColumnOrName, width: timedelta = HALF_HOUR) -> Column:
    return bucket_start(bucket_number(timestamp, width), width)


def date_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def _bucket_number(
    timestamp: ColumnOrName, width: timedelta, offset: timedelta
) -> Column:
    if width < SECOND or width % SECOND:
        raise ValueError(
            f"a grid width must be a positive whole number of seconds, not {width}"
        )
    # Count from a bucket boundary before year 1 so truncation also floors pre-1970 timestamps.
    buckets_before_epoch = (EPOCH - datetime.min) // width + 2
    micros_before_epoch = (buckets_before_epoch * width + offset) // TICK
    origin = expr(
        f"TIMESTAMP_NTZ '{EPOCH}' - INTERVAL {micros_before_epoch} MICROSECONDS"
    )
    return (
        int_div(duration_seconds(origin, timestamp), width // SECOND)
        - buckets_before_epoch
    )
