"""Extract UTC date parts from timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(column) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(column: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(column), "month")


def month_label(date: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return F.date_format(date, "yyyy-MM")
