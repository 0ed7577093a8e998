"""Time arithmetic in integer microseconds and UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlake.functions.columns import ColumnLike

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Partition column for large Silver and Gold tables: the UTC date of the event time.
EVENT_DAY = "event_day"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit(to_micros(aware_dt - _EPOCH)))


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    return micros_between(start, end) / to_micros(SECOND)


def hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    return micros_between(start, end) / to_micros(HOUR)


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def time_bucket(at: ColumnLike, interval: timedelta) -> Column:
    """Return the timestamp's bucket index: the number of whole intervals since the epoch."""
    return floor_divide(F.unix_micros(at), to_micros(interval))


def utc_day(at: ColumnLike) -> Column:
    return F.date_from_unix_date(time_bucket(at, DAY).cast("int"))


def utc_midnight(day: ColumnLike) -> Column:
    return F.timestamp_micros(F.unix_date(day) * F.lit(to_micros(DAY)))
