"""Date and time arithmetic on timezone-naive UTC timestamps.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` use the session time zone and shift timestamps
that fall in a daylight saving gap. These expressions are independent of the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
SECOND = timedelta(seconds=1)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive datetimes are returned unchanged."""
    return (
        timestamp
        if timestamp.tzinfo is None
        else timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC."""
    return F.lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def is_unexpired(expires_at: Column, now: datetime) -> Column:
    """Check whether ``expires_at`` is null (no expiry) or later than ``now``."""
    return expires_at.isNull() | (expires_at > timestamp_literal(now))


def day_of(timestamp: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return timestamp.cast("date")


def month_of(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def quarter_of(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar quarter."""
    return F.trunc(day_of(timestamp), "quarter")


def whole_seconds(duration: Column) -> Column:
    """Convert an interval to seconds, truncating the fractional part."""
    return duration.cast("bigint")


def exact_seconds(duration: Column) -> Column:
    """Convert an interval to seconds, keeping the fractional part."""
    return duration.cast("decimal(19,6)").cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch, rounded down even for timestamps before 1970."""
    day = day_of(timestamp)
    return F.unix_date(day).cast("bigint") * 86_400 + whole_seconds(
        timestamp - day.cast("timestamp_ntz")
    )


def from_epoch(offset: Column, unit: timedelta = SECOND) -> Column:
    """Return the timestamp ``offset`` units after the Unix epoch."""
    return timestamp_literal(EPOCH) + F.lit(unit) * offset


def floor_div(dividend: Column, divisor: Column) -> Column:
    """Divide by a positive divisor, rounding toward negative infinity."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the timestamp's bucket index, counted from the Unix epoch. ``bucket_size`` must be in whole seconds."""
    if bucket_size < SECOND or bucket_size % SECOND:
        raise ValueError(
            f"a slot must last a positive number of whole seconds, not {bucket_size}"
        )
    return floor_div(epoch_seconds(timestamp), F.lit(bucket_size // SECOND))
