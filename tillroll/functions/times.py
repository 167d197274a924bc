"""Parsing and formatting helpers for dates, times and timestamps.

Spark's casts accept many strings that are not valid on a receipt ("2024", "2024-1-5 x"), so each parser validates
the format first and relies on the cast to reject invalid calendar dates.
"""

import zoneinfo
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

SHEET_DATE_FORMAT = "MM/dd/yyyy"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d\z"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
_SHEET_DATE_PATTERN = rf"\A\d\d/\d\d/{_YEAR_PATTERN}\z"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"


def iso_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def sheet_day(text: Column) -> Column:
    """Parse an ``MM/dd/yyyy`` date, returning null if it is invalid."""
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return F.when(text.rlike(_SHEET_DATE_PATTERN), iso_text.try_cast("date"))


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds, an optional fraction, and ``Z`` or a UTC offset."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def first_valid_timestamp(texts: Column) -> Column:
    """Return the first valid timestamp in an array of strings."""
    return F.get(F.array_compact(F.transform(texts, iso_instant)), 0)


def is_hour_minute(text: Column) -> Column:
    return text.rlike(rf"\A{_HOUR_MINUTE_PATTERN}\z")


def hour_minute(text: Column) -> Column:
    """Extract ``HH:mm`` from a valid ``HH:mm`` or ``HH:mm:ss`` string."""
    return F.when(
        text.rlike(rf"\A{_HOUR_MINUTE_PATTERN}(?::[0-5]\d)?\z"), text.substr(1, 5)
    )


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def to_utc_date(timestamp: Column) -> Column:
    return to_utc_timestamp_ntz(timestamp).cast("date")


def make_utc_timestamp(day: Column, time: Column) -> Column:
    """Combine a date and an ``HH:mm`` string, interpreted as UTC, into a timestamp."""
    minutes = time.substr(1, 2).cast("int") * 60 + time.substr(4, 2).cast("int")
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 + minutes * 60)


def format_sheet_date(day: Column) -> Column:
    return F.date_format(day, SHEET_DATE_FORMAT)


def format_hour_minute(timestamp_ntz: Column) -> Column:
    """Format a ``TIMESTAMP_NTZ`` as ``HH:mm``. ``date_format`` would shift times in a session time zone DST gap."""
    return F.substring_index(timestamp_ntz.cast("string"), " ", -1).substr(1, 5)


def month_text(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(day.cast("string"), "-", 2)


@cache
def _get_timezone_names() -> str:
    return ",".join(sorted(zoneinfo.available_timezones()))


def iana_zone(name: Column) -> Column:
    """Return ``name`` if it is an exact IANA time zone ID the JVM supports. Offsets and abbreviations give null."""
    is_iana_zone = F.array_contains(F.split(F.lit(_get_timezone_names()), ","), name)
    is_jvm_supported = F.try_make_timestamp(
        *map(F.lit, (2000, 1, 1, 0, 0, 0)), name
    ).isNotNull()
    return F.when(is_iana_zone & is_jvm_supported, name)
