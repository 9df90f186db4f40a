"""Date and timestamp helpers that always use UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    try_to_date,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)

# The site's game date format, e.g. "Fri Nov 7, 2025".
_WEEKDAY_PATTERN = r"(?U)^[A-Za-z]{3}\s+"
_DATE_FORMAT = "MMM d, yyyy"
_DATE_PATTERN = r"\A[A-Za-z]{3} \d\d?, (?!0000)\d{4}\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, returning null if it is invalid or has no UTC offset."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).try_cast("timestamp")


def parse_game_date(text: Column) -> Column:
    """The date of "Fri Nov 7, 2025". The first word is dropped unseen, so it must be there."""
    date_text = regexp_replace(text, _WEEKDAY_PATTERN, "")
    return try_to_date(when(date_text.rlike(_DATE_PATTERN), date_text), _DATE_FORMAT)


def _floor_micros(timestamp: Column, interval_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(interval_micros))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    days = _floor_micros(timestamp, _MICROS_PER_DAY) / _MICROS_PER_DAY
    return date_from_unix_date(days.cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(timestamp, _MICROS_PER_HOUR))
