"""Dates and times: dates as written, UTC dates and ISO text of commit times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def written_date(text: Column) -> Column:
    """The calendar date in the first ten characters, as written (no zone
    conversion); NULL when they are not a valid YYYY-MM-DD date."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def utc_wall_clock(ts: Column) -> Column:
    """Shift a timestamp so that rendering it in the session zone shows its UTC time."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.to_date(utc_wall_clock(ts))


def utc_iso(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` text of a timestamp in UTC; NULL stays NULL."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def trim_fraction(text: Column) -> Column:
    """Drop a fraction of seconds, but only when a ``Z`` or an offset follows it."""
    return F.regexp_replace(text, r"\.[0-9]+(Z|[+-][0-9]{2}:?[0-9]{2})$", "$1")
