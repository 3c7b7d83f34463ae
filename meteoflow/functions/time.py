"""Time expressions.

Hour, weekday and grid floors are computed from Unix seconds by integer
arithmetic, so they are UTC whatever the session zone. Text rendering and
parsing use the session zone, which jobs set to UTC (see ``session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READABLE_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Unix seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the times that the calendar covers.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def in_calendar(epoch: Column) -> Column:
    """Unix seconds, or NULL outside the years 1 to 9999 (for example milliseconds taken for seconds)."""
    return F.when(epoch.between(FIRST_SECOND, LAST_SECOND), epoch)


def event_time(epoch_seconds: Column | str = "timestamp") -> Column:
    """Unix seconds as a timestamp (an instant, independent of zone); NULL outside the calendar."""
    return F.timestamp_seconds(in_calendar(F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds))


def readable_time(epoch_seconds: Column | str = "timestamp") -> Column:
    """Unix seconds as ``yyyy-MM-dd HH:mm:ss`` text."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.from_unixtime(in_calendar(c), READABLE_FORMAT)


def parse_time(text: Column | str, fmt: str = READABLE_FORMAT) -> Column:
    """Text in ``fmt`` as a timestamp. Text that does not match fails the job
    (a corrupt export should not turn into gaps); NULL stays NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.to_timestamp(c, fmt)


def epoch_seconds(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


def hour_of_day(epoch: Column) -> Column:
    """UTC hour 0-23 of Unix seconds."""
    return F.pmod(F.floor(epoch / 3600), F.lit(24)).cast("int")


def weekday_monday0(epoch: Column) -> Column:
    """UTC weekday of Unix seconds, Monday = 0 ... Sunday = 6 (1970-01-01 was a Thursday)."""
    return F.pmod(F.floor(epoch / 86400) + 3, F.lit(7)).cast("int")


def floor_epoch(epoch: Column, minutes: int) -> Column:
    """Unix seconds floored to a ``minutes`` boundary of UTC time."""
    step = minutes * 60
    return (F.floor(epoch / step) * step).cast("long")


def floor_time(ts: Column | str, minutes: int) -> Column:
    """A timestamp floored to a ``minutes`` boundary of UTC time."""
    return F.timestamp_seconds(floor_epoch(epoch_seconds(ts), minutes))


def utc_date(epoch: Column) -> Column:
    """UTC calendar date of Unix seconds."""
    return F.date_from_unix_date(F.floor(in_calendar(epoch) / 86400).cast("int"))
