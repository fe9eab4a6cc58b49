"""Block timestamp functions. All of them use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    date_from_unix_date,
    floor,
    isnotnull,
    lit,
    regexp_extract,
    timestamp_seconds,
    to_json,
    unix_seconds,
    when,
)

# "2024-01-01 00:00:00 UTC", or ISO 8601 with Z or an offset; fractional seconds are optional.
_CLOCK = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_READABLE = rf"^\d{{4}}-\d\d-\d\d(?: {_CLOCK} UTC|T{_CLOCK}(?:Z|[+-]\d\d(?::?\d\d)?))\z"


def parse_timestamp(text: Column | str) -> Column:
    """Parse a timestamp string, returning null if it is invalid or has no explicit time zone."""
    return regexp_extract(text, _READABLE, 0).try_cast("timestamp_ltz")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3600) * 3600)


def format_utc(
    timestamp: Column | str, pattern: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
) -> Column:
    """Format a timestamp in UTC, unlike ``date_format``, which uses the session time zone."""
    json_array = to_json(
        array(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"}
    )
    return when(isnotnull(timestamp), btrim(json_array, lit('["]')))
