"""Cutoffs and clocks as zone-less timestamp literals (UTC by convention)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

Instant = str | _dt.datetime | _dt.date


def ts(value: Instant) -> Column:
    """A ``timestamp_ntz`` literal from text or a datetime (aware ones go to UTC)."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def iso_utc_millis(c: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` text of a UTC timestamp, truncated to milliseconds."""
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
