"""UTC date and arrival delay expressions. All are independent of the session time zone."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
)

# A row is late if it arrives more than this long after its event time.
LATENESS_THRESHOLD = timedelta(hours=24)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


DAY_MICROS = to_micros(timedelta(days=1))


def utc_date(moment: Column, day_start: time = time.min) -> Column:
    """Return the UTC date of a timestamp, with days beginning at `day_start`."""
    shifted_micros = unix_micros(moment) - _micros_since_midnight(day_start)
    epoch_days = (shifted_micros - pmod(shifted_micros, lit(DAY_MICROS))) / DAY_MICROS
    return date_from_unix_date(epoch_days.cast("int"))


def make_utc_timestamp(day: Column, time_of_day: time = time.min) -> Column:
    """Combine `day` and a UTC `time_of_day` into a timestamp."""
    return timestamp_micros(
        unix_date(day).cast("long") * DAY_MICROS + _micros_since_midnight(time_of_day)
    )


def next_run_date(moment: Column, run_hour: time) -> Column:
    """Return the date of the first daily run at or after `moment`."""
    previous_microsecond = timestamp_micros(unix_micros(moment) - 1)
    return date_add(utc_date(previous_microsecond, run_hour), 1)


def delay_micros(event_time: Column, arrival_time: Column) -> Column:
    """Return the arrival delay in microseconds. It can be negative if the sender's clock is ahead."""
    return unix_micros(arrival_time) - unix_micros(event_time)


def is_late(event_time: Column, arrival_time: Column) -> Column:
    """Check whether a row arrived more than `LATENESS_THRESHOLD` after its event time."""
    return delay_micros(event_time, arrival_time) > to_micros(LATENESS_THRESHOLD)


def shard_suffix(day: Column) -> Column:
    """Format a date as the YYYYMMDD suffix of its daily shard."""
    return date_format(day, "yyyyMMdd")


def format_iso_timestamp(day: Column, time_of_day: time) -> Column:
    """Format a UTC time on `day` as the ISO 8601 string the news API expects, e.g. 2024-01-28T08:00:00Z."""
    return concat(day.cast("string"), lit(f"T{_validate_utc(time_of_day):%H:%M:%S}Z"))


def _micros_since_midnight(time_of_day: time) -> int:
    return to_micros(
        datetime.combine(datetime.min, _validate_utc(time_of_day), tzinfo=None)
        - datetime.min
    )


def _validate_utc(time_of_day: time) -> time:
    if time_of_day.utcoffset():
        raise ValueError(f"give the time of day in UTC, not as {time_of_day}")
    return time_of_day
