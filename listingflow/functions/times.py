"""Helpers for dates and wall-clock timestamps, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_COMPACT_DATE_PATTERN = r"\A(?!0000)(\d{4})(\d\d)(\d\d)\z"


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, allowing ``T`` and fractional seconds; null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day_stamp(text: Column) -> Column:
    """Parse ``yyyyMMdd``, returning null unless the text is a valid eight-digit date."""
    iso_date = F.regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3")
    return F.when(text.rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def periods_between(start: Column, end: Column, period: timedelta) -> Column:
    """Count the periods from ``start`` to ``end``, rounded down; negative if ``end`` is earlier."""
    elapsed_micros = ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")
    period_micros = F.lit(period // timedelta(microseconds=1))
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, period_micros), period_micros
    )


def format_day_stamp(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyyMMdd``."""
    return F.substring(format_second_stamp(timestamp), 1, 8)


def format_hour_stamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HH``."""
    return F.substring(format_second_stamp(timestamp), 1, 11)


def format_second_stamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``."""
    return F.substring(F.translate(timestamp.cast("string"), " -:", "_"), 1, 15)


def trailing_week_end_dates(day: Column) -> Column:
    """Return the end dates of all trailing seven-day windows that contain ``day``."""
    return F.sequence(day, F.date_add(day, 6))
