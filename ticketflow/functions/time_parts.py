"""Time parts of the show time and the refresh clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def booking_date_only(ts: str | Column = "booking_date") -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def booking_hour(ts: str | Column = "booking_date") -> Column:
    """Hour of the day, 0 to 23, as a long."""
    return F.hour(_col(ts)).cast("bigint")


def day_of_week(ts: str | Column = "booking_date") -> Column:
    """Weekday number, Sunday 0 to Saturday 6, as a long."""
    return (F.dayofweek(_col(ts)) - 1).cast("bigint")


def timestamp_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal, built from text so that no time zone shifts it."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    """A ``date`` literal, built from text."""
    day = value if isinstance(value, dt.date) and not isinstance(value, dt.datetime) else as_datetime(value).date()
    return F.lit(day.isoformat()).cast("date")


def refresh_clock(as_of: dt.datetime | str | None = None) -> Column:
    """The clock of one refresh as a ``timestamp_ntz`` column.

    A fixed value makes results reproducible; ``None`` takes the local time of the
    statement, which Spark holds constant within one query or micro-batch.
    """
    if as_of is None:
        return F.localtimestamp()
    return timestamp_literal(as_of)


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Parse a clock or bound given as text, date or datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)
