"""Time expressions on zone-free (TIMESTAMP_NTZ) wall-clock times.

All arithmetic stays in TIMESTAMP_NTZ, so results never depend on the session
time zone or its daylight-saving gaps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def to_day(ts: Column) -> Column:
    """The calendar day of a time: the time of day is dropped."""
    return ts.cast("date")


def as_date(value: str | dt.date | None) -> Column:
    """A DATE literal; None means today's date."""
    if value is None:
        return F.current_date()
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)))


def recency_cutoff(as_of: str | dt.date | None, days: int) -> Column:
    """Midnight ``days`` days before ``as_of``, as TIMESTAMP_NTZ; inclusive lower bound of "recent"."""
    return F.date_sub(as_date(as_of), days).cast("timestamp_ntz")


def truncate_to_second(ts: Column) -> Column:
    """Drop the fraction of a second."""
    micros = (F.date_part(F.lit("SECOND"), ts) * 1_000_000 % 1_000_000).cast("bigint")
    return F.timestamp_add("MICROSECOND", -micros, ts)


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock time, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-free time, from its calendar fields."""
    days = F.datediff(ts.cast("date"), F.lit(EPOCH[:10]).cast("date")).cast("bigint")
    seconds_micros = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    hours, minutes = F.hour(ts).cast("bigint"), F.minute(ts).cast("bigint")
    return days * 86_400_000_000 + hours * 3_600_000_000 + minutes * 60_000_000 + seconds_micros


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-free time."""
    return F.floor(epoch_micros(ts) / 1_000_000).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero; negative when ``end`` is earlier)."""
    micros = epoch_micros(end) - epoch_micros(start)
    return (F.signum(micros) * F.floor(F.abs(micros) / 1_000_000)).cast("bigint")


def shift_days(ts: Column, days: Column) -> Column:
    """Move a time back by whole days, keeping the time of day."""
    return F.timestamp_add("DAY", -days, ts)


def parse_wall_clock(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text to TIMESTAMP_NTZ; null when it does not match exactly."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(ok & parsed.isNotNull(), F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def truncate_to_hour(ts: Column) -> Column:
    """The start of the hour of a zone-free time."""
    into_hour = F.minute(ts) * 60 + F.second(ts)
    return F.timestamp_add("SECOND", -into_hour, truncate_to_second(ts))
