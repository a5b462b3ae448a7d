"""UTC calendar days and hours of instants, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _column(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def utc_day(ts: Column | str) -> Column:
    """The UTC date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_column(ts)) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The start of the UTC hour of an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_column(ts)) / 3600).cast("long") * 3600)
