"""Epoch-second conversions that do not depend on the session time zone.

Ratings carry epoch seconds.  These expressions give UTC calendar values
whatever ``spark.sql.session.timeZone`` is, using integer arithmetic and
zone-less timestamps only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def utc_date(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-second value."""
    return F.date_from_unix_date(F.floor(epoch_seconds / _SECONDS_PER_DAY).cast("int"))


def utc_month(epoch_seconds: Column) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(utc_date(epoch_seconds), "month")


def utc_year(epoch_seconds: Column) -> Column:
    return F.year(utc_date(epoch_seconds))


def utc_wall_clock(epoch_seconds: Column) -> Column:
    """UTC wall-clock time as ``timestamp_ntz``, to the second."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=epoch_seconds.cast("decimal(38,6)")
    )
