"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def seconds_since_utc_midnight(timestamp: Column, date: Column) -> Column:
    """Return the number of whole seconds from 00:00 UTC on ``date`` to ``timestamp``."""
    return (
        F.unix_seconds(timestamp) - F.unix_date(date).cast("bigint") * SECONDS_PER_DAY
    )
