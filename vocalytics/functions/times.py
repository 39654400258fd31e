"""Arithmetic on timestamps without a time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``ts`` by the clock on the wall.

    The difference of two zone-free timestamps is an interval, so the session's
    time zone and its clock changes have no part in it.
    """
    since = (F.col(ts) if isinstance(ts, str) else ts) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    part = lambda unit: F.extract(F.lit(unit), since)
    minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")


def utc_now() -> dt.datetime:
    """The present time in UTC, without a zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
