"""Date and time helpers. Timestamps are UTC ``timestamp_ntz``, regardless of session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
UNKNOWN_DAY = "unknown"

# Accepted format: YYYY-MM-DD, optionally with a time, which may have a fraction and a UTC offset.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS_MINUTES_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}(?:\z|[T ]{_HOURS_MINUTES_PATTERN}:[0-5][0-9](?:\.[0-9]+)?))(?:Z|[+-]{_HOURS_MINUTES_PATTERN})?\z"


def _normalize_to_utc(moment: date | datetime) -> date | datetime:
    if isinstance(moment, datetime) and moment.tzinfo:
        return moment.astimezone(timezone.utc).replace(tzinfo=None)
    return moment


def utc_literal(moment: date | datetime) -> Column:
    """Convert a date or datetime to a timestamp literal. Naive datetimes are assumed to be UTC."""
    return F.lit(_normalize_to_utc(moment).isoformat()).cast("timestamp_ntz")


def to_utc_date(moment: date | datetime) -> date:
    """Return the UTC date of a Python date or datetime."""
    return _normalize_to_utc(moment).date() if isinstance(moment, datetime) else moment


def to_epoch_micros(moment: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch, suitable for file names."""
    return (_normalize_to_utc(moment) - EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_epoch_micros`."""
    return F.timestamp_add("MICROSECOND", epoch_micros, utc_literal(EPOCH))


def _parse_timestamp_ntz(text: Column) -> Column:
    return F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_utc(text: Column) -> Column:
    """Parse an ISO date or timestamp to UTC, truncated to microseconds; null if malformed."""
    sign = F.substring(text, -6, 1)
    hours = F.substring(text, -5, 2).try_cast("int")
    minutes = 60 * hours + F.substring(text, -2, 2).try_cast("int")
    offset = (
        F.when(F.substring(text, -3, 1) != ":", 0)
        .when(sign == "+", minutes)
        .when(sign == "-", -minutes)
        .otherwise(0)
    )
    return _parse_timestamp_ntz(text) - F.make_dt_interval(mins=offset)


def lake_day(text: Column) -> Column:
    """Extract the date from an ISO string without time zone conversion; 'unknown' if malformed."""
    return F.when(
        _parse_timestamp_ntz(text).isNotNull(), F.substring(text, 1, 10)
    ).otherwise(UNKNOWN_DAY)


def format_iso_timestamp(moment: Column) -> Column:
    """A time as ``2026-03-20T08:15:00+00:00``, with six fraction digits unless they are zero."""
    text = F.replace(moment.cast("string"), F.lit(" "), F.lit("T"))
    padded = F.when(
        text.contains("."), F.rpad(text, len("2026-03-20T08:15:00.000000"), "0")
    )
    return F.concat(padded.otherwise(text), F.lit("+00:00"))


def to_calendar_date(moment: Column) -> Column:
    """Cast a timestamp to a date."""
    return moment.cast("date")


def week_start(moment: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(to_calendar_date(moment), "week")


def format_year_month(moment: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return F.date_format(to_calendar_date(moment), "yyyy-MM")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20, 6)")
