"""UTC timestamp arithmetic.

Spark's ``date_trunc``, ``to_date`` and ``date_format`` depend on the session time zone. These functions use
epoch values instead, so a job gives the same results in any session and on any machine.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    replace,
    substring,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from spreadloom.functions.numbers import ColumnOrName, to_column, floor_div

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Offsets from the Unix epoch to the start of years 1 and 10000; timestamps outside this range are not representable.
_EARLIEST = timedelta(days=-719_162)
_TOO_LATE = timedelta(days=2_932_897)

# yyyy-MM-dd, a space or T, HH:mm:ss, optional fractional seconds and an optional UTC offset.
_ISO_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?\z"
)
# The store's format, yyyy.MM.dd HH:mm:ss.
_STORE_TIME_PATTERN = r"\A(?!0000)\d{4}\.\d\d\.\d\d \d\d:\d\d:\d\d\z"


def epoch_limits(unit: timedelta) -> tuple[int, int]:
    """Return the minimum and maximum valid epoch values, measured in ``unit``."""
    return _EARLIEST // unit, _TOO_LATE // unit - 1


def period_start(index: ColumnOrName, period: timedelta) -> Column:
    """Return the timestamp ``index`` periods after the Unix epoch."""
    return timestamp_micros(to_column(index).cast("long") * (period // MICROSECOND))


def period_index(time: ColumnOrName, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and ``time``."""
    return floor_div(unix_micros(time), period // MICROSECOND)


def time_from_epoch(epoch_value: ColumnOrName, unit: timedelta) -> Column:
    """Convert a feed's epoch value to a timestamp; return null if it is out of range."""
    epoch_value = to_column(epoch_value)
    return when(
        epoch_value.between(*epoch_limits(unit)), period_start(epoch_value, unit)
    )


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset; return null if it is malformed or invalid."""
    text = to_column(text)
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    with_offset = when(has_offset, text).otherwise(concat(text, lit("Z")))
    return when(text.rlike(_ISO_TIME_PATTERN), with_offset.try_cast("timestamp"))


def parse_store_time(text: ColumnOrName) -> Column:
    """Parse the output of :func:`format_time`; return null if the string is malformed or invalid."""
    text = to_column(text)
    iso = concat(replace(text, lit("."), lit("-")), lit("Z"))
    return when(text.rlike(_STORE_TIME_PATTERN), iso.try_cast("timestamp"))


def format_time(time: ColumnOrName, zone: str | None = None) -> Column:
    """Format a timestamp in UTC as yyyy.MM.dd HH:mm:ss, which sorts chronologically.

    Use ``zone`` for display only: local time is not a unique key, since an hour repeats when daylight saving ends.
    """
    if zone:
        time = from_utc_timestamp(time, zone)
    seconds = pmod(unix_seconds(time), 86_400)
    time_parts = [
        lpad(part.cast("int").cast("string"), 2, "0")
        for part in (seconds / 3600, seconds % 3600 / 60, seconds % 60)
    ]
    date = replace(utc_date(time).cast("string"), lit("-"), lit("."))
    return concat(date, lit(" "), concat_ws(":", *time_parts))


def floor_time(time: ColumnOrName, period: timedelta) -> Column:
    """Round ``time`` down to the start of its period, with periods aligned to the Unix epoch."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, period // MICROSECOND))


def floor_minute(time: ColumnOrName) -> Column:
    return floor_time(time, MINUTE)


def shift(time: ColumnOrName, step: timedelta, steps: Column | int = 1) -> Column:
    """Shift ``time`` by a fixed duration, so a day is 24 hours even across daylight saving transitions."""
    steps = steps.cast("long") if isinstance(steps, Column) else steps
    return timestamp_micros(unix_micros(time) + steps * (step // MICROSECOND))


def utc_date(time: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / 86_400).cast("int"))


def utc_month(time: ColumnOrName) -> Column:
    """Return the UTC month as yyyy-MM."""
    return substring(utc_date(time).cast("string"), 1, 7)


def utc_hour(time: ColumnOrName) -> Column:
    return (pmod(unix_seconds(time), 86_400) / 3600).cast("int")
