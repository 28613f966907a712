"""Time-zone-independent time expressions.

Spark converts between timestamps and dates in the session time zone.  Reports
here are defined on UTC days and hours, so these helpers work on epoch
microseconds and give the same answer whatever the session setting is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_midnight(day: dt.date | str) -> dt.datetime:
    """A date as the aware datetime of its UTC midnight, for literal bounds."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds elapsed from one timestamp to another (floor of the difference)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return ((diff - F.pmod(diff, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


# Text form of archive timestamps, e.g. '2022-04-05 13:45:00+00:00'.
ARCHIVE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"
ARCHIVE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"

# Valid archives hold times in UTC only; other offsets are parsed but reported.
UTC_ARCHIVE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00$"


def parse_archive_time(s: str | Column) -> Column:
    """Parse an archive time string; NULL for NULL or impossible values."""
    c = _col(s)
    return F.when(c.rlike(ARCHIVE_TIME_PATTERN), F.try_to_timestamp(c, F.lit(ARCHIVE_TIME_FORMAT)))
