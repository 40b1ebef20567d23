"""Time truncation that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS


def _truncated(ts: Column | str, unit: int) -> Column:
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit)))


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its hour in UTC (``date_trunc`` would use the
    session time zone, which for zones with a fractional offset moves the hour boundaries)."""
    return _truncated(ts, HOUR_MICROS)


def utc_minute(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its minute in UTC."""
    return _truncated(ts, MINUTE_MICROS)


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Seconds from ``earlier`` to ``later``, with the fraction; negative if ``later`` comes first."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def minutes_between(earlier: Column | str, later: Column | str) -> Column:
    """Minutes from ``earlier`` to ``later``, with the fraction; negative if ``later`` comes first."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MINUTE_MICROS))
