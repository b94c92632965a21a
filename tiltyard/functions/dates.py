"""Date and time expressions. Periods are computed in UTC regardless of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiltyard.functions.text import WHITESPACE_CHARS

# Default reference date: the day after the archive ends. Fixed so that runs are reproducible.
DEFAULT_AS_OF = date(2025, 7, 1)
# By default, models are trained on matches before this date and evaluated on the rest.
DEFAULT_HOLDOUT_START = date(2025, 1, 1)

SECONDS_PER_DAY = 86_400

# English month names, as in calendar headings; event dates use their first three letters.
MONTHS = "January February March April May June July August September October November December".split()


def utc_midnight(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of the given day."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def utc_instant(value: date | datetime) -> Column:
    """Convert a date or datetime to a timestamp. Naive datetimes are treated as UTC, and dates as midnight UTC."""
    if not isinstance(value, datetime):
        return utc_midnight(value)
    return F.lit(value.replace(tzinfo=value.tzinfo or UTC).isoformat()).cast(
        "timestamp"
    )


def epoch_period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Truncate the timestamp to the first day of its UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_quarter(timestamp: Column) -> Column:
    """Return the UTC quarter of the timestamp, formatted like ``2024-Q3``."""
    day = utc_date(timestamp)
    return F.concat(
        F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string")
    )


def contains_month_name(text: Column) -> Column:
    """Check whether the text contains a full English month name, ignoring case."""
    return text.rlike("(?i)" + "|".join(MONTHS))


def event_date(dates: Column) -> Column:
    """Parse a range such as ``Mar 7-9, 2025`` into a date from its first month, last day and year; null if invalid.

    A range spanning two months therefore keeps the first month: ``May 30-Jun 1, 2025`` parses as 1 May.
    """
    month_day = F.substring_index(dates, ",", 1)
    month_abbr = F.regexp_extract(
        month_day, rf"\A[{WHITESPACE_CHARS}]*+([^{WHITESPACE_CHARS}]*+)", 1
    )
    month = F.coalesce(
        *[
            F.when(month_abbr.rlike(rf"(?i)\A{name[:3]}\z"), n)
            for n, name in enumerate(MONTHS, 1)
        ]
    )
    day = F.regexp_extract(
        month_day, rf"[-{WHITESPACE_CHARS}]0*+([0-9]{{1,2}})[{WHITESPACE_CHARS}]*+\z", 1
    ).try_cast("int")
    year = F.regexp_extract(
        dates, rf",[{WHITESPACE_CHARS}]*+0*+([0-9]{{1,4}})[{WHITESPACE_CHARS}]*+\z", 1
    ).try_cast("int")
    return F.format_string("%04d-%02d-%02d", year, month, day).try_cast("date")


def event_status(day: Column, as_of: date) -> Column:
    """Return ``past`` for dates before ``as_of`` and ``upcoming`` otherwise, including for null dates."""
    return F.when(day < F.lit(as_of.isoformat()).cast("date"), "past").otherwise(
        "upcoming"
    )
