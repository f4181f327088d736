"""Date and time expressions that do not depend on the session time zone.

Stored times are UTC instants. Calendar dates are taken in UTC by arithmetic on epoch
seconds, so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def as_date(value) -> dt.date:
    """Accept a ``date`` or ISO text ``yyyy-MM-dd``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def epoch_of(day: dt.date, hour: int = 0, minute: int = 0, second: int = 0) -> int:
    """Seconds since 1970-01-01 of a UTC wall-clock time."""
    return calendar.timegm((day.year, day.month, day.day, hour, minute, second, 0, 0, 0))


def utc_instant(day: dt.date, hour: int = 0, minute: int = 0, second: int = 0) -> Column:
    """A timestamp literal for a UTC wall-clock time."""
    return F.timestamp_seconds(F.lit(epoch_of(day, hour, minute, second)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 UTC; sub-second parts are dropped."""
    return F.unix_seconds(ts)


def dates_between(spark: SparkSession, start, end, name: str) -> DataFrame:
    """One row per date from ``start`` to ``end``, both included, in the column ``name``."""
    start, end = as_date(start), as_date(end)
    return spark.range(0, (end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def is_month_end(d: Column) -> Column:
    return d == F.last_day(d)


def ddmmyyyy(day: dt.date) -> str:
    return day.strftime("%d%m%Y")


def ddmmyy(day: dt.date) -> str:
    return day.strftime("%d%m%y")


def yyyymmdd(day: dt.date) -> str:
    return day.strftime("%Y%m%d")


_MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def dd_mon_yyyy_upper(day: dt.date) -> str:
    """``14-NOV-2025``: the date line of both reports."""
    return f"{day.day:02d}-{_MONTHS[day.month - 1]}-{day.year:04d}"


def dd_mon_yyyy(day: dt.date) -> str:
    """``14 Nov 2025``: the dispatch date of both reports."""
    return f"{day.day:02d} {_MONTHS[day.month - 1].title()} {day.year:04d}"


def dd_mon_yy_upper(d: Column) -> Column:
    """``14-NOV-25`` from a date column, as the fraud report prints download dates."""
    return F.upper(F.date_format(d, "dd-MMM-yy"))
