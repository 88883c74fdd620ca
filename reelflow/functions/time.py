"""Event-time window arithmetic.

Windows are aligned to the Unix epoch and half-open, exactly as Spark's
``window`` function lays them out, so batch and streaming jobs agree on every
boundary. All arithmetic is on epoch seconds and days, never on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Length of a rollup window: 30 days, not a calendar month.
ROLLUP_WINDOW_DAYS = 30
ROLLUP_WINDOW_SECONDS = ROLLUP_WINDOW_DAYS * SECONDS_PER_DAY


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def window_start_seconds(ts: Column, seconds: int = ROLLUP_WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned window holding ``ts``, in epoch seconds.

    Integer arithmetic: ``s - pmod(s, w)`` is ``floor(s / w) * w`` without a
    round trip through floating point, also before 1970.
    """
    s = epoch_seconds(ts)
    return s - F.pmod(s, F.lit(seconds))


def epoch_day(ts: Column) -> Column:
    """Day number since 1970-01-01 of a timestamp (UTC)."""
    s = epoch_seconds(ts)
    return ((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("long")


def day_start(day: Column) -> Column:
    """Midnight UTC of a day number, as a timestamp."""
    return F.timestamp_seconds(day.cast("long") * SECONDS_PER_DAY)


def utc_date_of_seconds(seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds (not milliseconds)."""
    s = seconds.cast("long")
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int"))
