"""UTC calendar fields computed from epoch microseconds.

These do not depend on ``spark.sql.session.timeZone``: days and hours are
always UTC, as the jobs define them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def floor_to(ts: Column, micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``micros`` microseconds holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return floor_to(ts, MICROS_PER_HOUR)


def window_start_ms(ts: Column, size_ms: int) -> Column:
    """Start, in epoch ms, of the tumbling epoch-aligned window of ``size_ms`` holding ``ts``.

    Computed in integer microseconds (subtract the remainder, then divide a
    multiple of 1000 exactly), so a time just before a boundary never rounds
    up into the next window.
    """
    us = F.unix_micros(ts)
    start_us = us - F.pmod(us, F.lit(size_ms * MICROS_PER_MS))
    return (start_us / F.lit(MICROS_PER_MS)).cast("long")


def hour_from_epoch_ms(ms: Column) -> Column:
    """Start of the UTC hour holding an epoch-millisecond instant."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000)))


def format_12h_utc(ts: Column) -> Column:
    """``yyyyMMdd hh:mm:ss`` in UTC on a 12-hour clock without an AM/PM marker.

    15:04:05 prints as ``03:04:05`` and 00:04:05 as ``12:04:05``.
    """
    us = F.unix_micros(ts)
    in_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    secs = F.floor(in_day / 1_000_000).cast("long")
    hour24 = F.floor(secs / 3600).cast("int")
    hour12 = F.pmod(hour24 + 11, F.lit(12)) + 1
    minute = F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int")
    second = F.pmod(secs, F.lit(60)).cast("int")
    return F.format_string("%s %02d:%02d:%02d",
                           F.date_format(utc_day(ts), "yyyyMMdd"), hour12, minute, second)
