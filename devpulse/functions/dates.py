"""UTC date arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

from devpulse.functions.columns import ColumnOrName

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
SECONDS_PER_DAY = SECONDS_PER_HOUR * HOURS_PER_DAY


def time_slot(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of a timestamp's `seconds`-wide time bucket, counted from the epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_slot(timestamp, SECONDS_PER_HOUR), lit(HOURS_PER_DAY)).cast("int")


def day_start(day: ColumnOrName) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def is_weekend(day: ColumnOrName) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(day) >= 5


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from `start_date` to `end_date`, inclusive."""
    validate_date_range(start_date, end_date)
    return explode(sequence(lit(start_date), lit(end_date)))


def utc_midnight(day: date) -> datetime:
    """Convert a date to a datetime at midnight UTC."""
    return datetime.combine(day, time.min, UTC)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from `start_date` to `end_date`, inclusive."""
    validate_date_range(start_date, end_date)
    return [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]


def validate_date_range(start_date: date, end_date: date) -> None:
    """Refuse a range of days that ends before it starts."""
    if end_date < start_date:
        raise ValueError(
            f"The range ends on {end_date}, before it starts on {start_date}"
        )
