"""UTC calendar arithmetic on epoch seconds and timestamps, independent of the session's
time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def epoch_seconds(c: Column) -> Column:
    """Seconds since the epoch of a timestamp column."""
    return F.unix_seconds(c)


def utc_date_of_epoch(seconds: Column) -> Column:
    """UTC calendar date of an epoch in seconds."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date_of_epoch(F.unix_seconds(ts))


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(SECONDS_PER_HOUR)))
