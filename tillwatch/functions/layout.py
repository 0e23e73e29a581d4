"""History storage layout: JSON Lines files at ``PREFIX/year=YYYY/month=MM/day=DD/NAME``."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    dayofmonth,
    left,
    lit,
    lpad,
    month,
    regexp_extract,
    replace,
    struct,
    substring_index,
    to_json,
    year,
)

from tillwatch.events import EventKind

DAY_PARTITION_COLUMNS = ("year", "month", "day")
CHUNK_SIZE = 5000
JSON_READ_OPTIONS = {"timeZone": "UTC"}
JSON_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreNullFields": "false",
}

_DAY_PARTITION_PATTERN = r"year=(\d{4}/month=\d{1,2}/day=\d{1,2})/"


def day_partition_columns(date: Column | str) -> list[Column]:
    """Return a date's partition columns as strings, so directory names stay zero-padded."""
    parts = ((year(date), 4), (month(date), 2), (dayofmonth(date), 2))
    padded = (lpad(part.cast("string"), width, "0") for part, width in parts)
    return [part.alias(name) for name, part in zip(DAY_PARTITION_COLUMNS, padded)]


def day_partition_path(date: Column | str) -> Column:
    levels = zip(DAY_PARTITION_COLUMNS, day_partition_columns(date))
    return concat_ws("/", *(concat(lit(f"{name}="), value) for name, value in levels))


def format_day_partition(date: datetime.date) -> str:
    return f"year={date.year:04}/month={date.month:02}/day={date.day:02}"


def date_of_path(path: Column | str) -> Column:
    """Extract the partition date from a file path, or return null if there is none."""
    date_str = regexp_extract(path, _DAY_PARTITION_PATTERN, 1)
    for separator in ("/month=", "/day="):
        date_str = replace(date_str, lit(separator), lit("-"))
    return date_str.try_cast("date")


def prefix_of_path(path: Column | str) -> Column:
    return substring_index(path, "/", 1)


def is_hidden(path: Column | str) -> Column:
    """Check for hidden files that readers skip, such as markers and incomplete uploads."""
    return left(substring_index(path, "/", -1), lit(1)).isin("_", ".")


def to_json_line(kind: EventKind) -> Column:
    """Serialize an event row as a JSON line in the storage format."""
    return to_json(struct(*kind.stored_fields()), JSON_WRITE_OPTIONS)
