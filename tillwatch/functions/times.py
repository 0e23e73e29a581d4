"""Time array conversions and UTC date/time helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    date_add,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    try_make_timestamp_ntz,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from tillwatch.functions.amounts import integer_divide

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def decode_time_array(parts: Column | str, time_zone: str = "UTC") -> Column:
    """Decode ``[year, month, day, hour, minute, second, nanosecond]`` in the given time zone.

    The nanosecond is optional and is rounded half-up to microseconds; second 60 rolls over to the
    next minute. An array that is too short or is not a valid timestamp in years 0 to 9999 yields
    null instead of raising. Local times in a DST gap shift forward, and ambiguous ones resolve to
    the earlier timestamp.
    """
    year, *month_to_minute, second, nanosecond = (
        get(parts, index) for index in range(7)
    )
    year_to_minute = [when(year.between(0, 9999), year), *month_to_minute]
    nanos = second.cast("bigint") * 1_000_000_000 + coalesce(nanosecond, lit(0))
    micros = integer_divide(nanos + 500, 1000)
    within_minute = (nanos > -500) & (micros <= MINUTE * MICROS_PER_SECOND)
    base_sec = (try_make_timestamp_ntz(*year_to_minute, lit(0)) - expr(_EPOCH)).cast(
        "bigint"
    )
    timestamp = when(
        within_minute, timestamp_micros(base_sec * MICROS_PER_SECOND + micros)
    )
    return timestamp if time_zone == "UTC" else to_utc_timestamp(timestamp, time_zone)


def encode_time_array(timestamp: Column | str) -> Column:
    """Encode a timestamp as a seven-element UTC time array, preserving nulls."""
    date = utc_date(timestamp)
    micros = pmod(unix_micros(timestamp), lit(DAY * MICROS_PER_SECOND))
    seconds = integer_divide(micros, MICROS_PER_SECOND)
    time = (
        integer_divide(seconds, HOUR),
        integer_divide(seconds % HOUR, MINUTE),
        seconds % MINUTE,
        micros % MICROS_PER_SECOND * 1000,
    )
    parts = [
        F.year(date),
        month(date),
        dayofmonth(date),
        *(part.cast("int") for part in time),
    ]
    return when(isnotnull(timestamp), array(*parts))


def ntz_to_utc_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` value to a timestamp, interpreting it as UTC."""
    return timestamp_seconds((timestamp_ntz - expr(_EPOCH)).cast("decimal(20,6)"))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the period containing a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def truncate_to_period(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its period, such as a second, minute or hour."""
    return timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def date_sequence(start_date: Column | str, num_days: int) -> Column:
    """Return an array of ``num_days`` consecutive dates beginning with ``start_date``."""
    return array(*(date_add(start_date, offset) for offset in range(num_days)))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    micros = lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return timestamp_micros(unix_micros(timestamp) + micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
