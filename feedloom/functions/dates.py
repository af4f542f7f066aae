"""Publication timestamps and cursor dates. Invalid input parses to null; all days are in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    replace,
    struct,
    substr,
    timestamp_seconds,
    to_csv,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_RSS_TIME = (
    r"(?i)\A(?:mon|tue|wed|thu|fri|sat|sun), \d{1,2} [a-z]{3} (?!0000)\d{4} "
    r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d (?:gmt|[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00))\z"
)
_ATOM_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))\z"
)
_ISO_DATE = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d:?\d\d)\z"


def publication_time(text: Column) -> Column:
    """The instant named by text such as ``Mon, 03 Jun 2024 07:30:00 +0800``.

    Letter case and a wrong weekday are forgiven. The zone is ``GMT``, ``+HHMM`` or ``+HH:MM``.
    """
    without_weekday = substr(text, lit(len("Mon, ") + 1))
    normalized = regexp_replace(replace(without_weekday, lit(":")), "(?i)gmt", "+0000")
    return when(
        text.rlike(_RSS_TIME), try_to_timestamp(normalized, lit("d MMM yyyy HHmmss Z"))
    )


def publication_day(text: Column) -> Column:
    return utc_day(publication_time(text))


def item_day(text: Column) -> Column:
    """Like :func:`publication_day`, but also for text such as ``2024-03-04T07:30:00+08:00``."""
    without_fraction = regexp_replace(text, r"\.\d+", "")
    iso_time = when(text.rlike(_ATOM_TIME), without_fraction.try_cast("timestamp"))
    return utc_day(coalesce(publication_time(text), iso_time))


def time_slot(instant: Column, seconds: int) -> Column:
    """Return the index of the timestamp's epoch-aligned time bucket of length ``seconds``."""
    return floor(unix_seconds(instant) / seconds)


def utc_day(instant: Column) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return date_from_unix_date(time_slot(instant, DAY_SECONDS).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return timestamp_seconds(time_slot(instant, HOUR_SECONDS) * HOUR_SECONDS)


def gap_exceeds(start: Column, end: Column, seconds: int) -> Column:
    """Check if ``end`` is strictly more than ``seconds`` after ``start``, to the microsecond."""
    return unix_micros(end) - unix_micros(start) > seconds * 1_000_000


def parse_iso_date(text: Column) -> Column:
    """Parse a year-month-day string with optional zero padding and no surrounding characters."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def shift_date_text(text: Column, days: int) -> Column:
    """Add ``days`` to a year-month-day string and format the result as ``YYYY-MM-DD``."""
    return date_add(parse_iso_date(text), days).cast("string")


def iso_to_rss_time(text: Column) -> Column:
    """Convert an ISO 8601 timestamp or date to the format that :func:`publication_time` parses.

    A date without a time is treated as midnight UTC. Any other text is returned unchanged.
    """
    iso_text = when(text.rlike(_ISO_DATE), concat(text, lit("T00:00Z"))).otherwise(text)
    with_seconds = regexp_replace(iso_text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    instant = when(iso_text.rlike(_ISO_TIME), with_seconds.try_cast("timestamp"))
    # date_format always uses the session time zone, whereas to_csv accepts an explicit one.
    options = {
        "timestampFormat": "EEE, dd MMM yyyy HH:mm:ss 'GMT'",
        "timeZone": "UTC",
        "sep": "|",
    }
    return when(instant.isNull(), text).otherwise(to_csv(struct(instant), options))
