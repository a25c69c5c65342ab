"""Clock times written as hhmm integers (e.g. 1755 for 17:55)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def hhmm_minutes(hhmm: Column) -> Column:
    """Minutes after midnight: hh * 60 + mm."""
    return F.floor(hhmm / 100).cast("int") * 60 + F.pmod(hhmm, F.lit(100))


def clock_delay(actual: Column, scheduled: Column) -> Column:
    """Minutes from the scheduled to the actual clock time, shifted by whole days into
    [-720, 720) so that a departure just after midnight counts as a short delay; null when
    either time is null."""
    raw = hhmm_minutes(actual) - hhmm_minutes(scheduled)
    half = MINUTES_PER_DAY // 2
    return F.pmod(raw + half, F.lit(MINUTES_PER_DAY)) - half
