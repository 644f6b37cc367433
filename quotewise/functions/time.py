"""UTC calendar parts of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_micros_of_day(ts: Column) -> Column:
    """Microseconds since UTC midnight of an instant."""
    return F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))


def next_run_date(ts: Column, hour: int) -> Column:
    """Date of the first daily run, at ``hour`` UTC, that starts after an instant."""
    return F.date_add(utc_date(F.timestamp_micros(F.unix_micros(ts) - hour * 3_600_000_000)), 1)


def utc_instant(date: Column, hour: int, minute: int = 0) -> Column:
    """Microseconds since the epoch of ``hour:minute`` UTC on ``date``."""
    return (F.unix_date(date).cast("bigint") * MICROS_PER_DAY
            + F.lit((hour * 3600 + minute * 60) * 1_000_000))
