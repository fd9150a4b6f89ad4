"""Times stored without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_utc(col: str) -> Column:
    """Microseconds since 1970 of a zone-less time read as UTC, whatever the session's zone."""
    time = F.col(col).cast("timestamp_ntz")
    seconds = F.unix_date(time.cast("date")) * F.lit(86400).cast("long") + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")


def as_utc(col: str) -> Column:
    """A zone-less time as the instant it names in UTC."""
    return F.timestamp_micros(micros_utc(col))


def without_zone(instant: Column | str) -> Column:
    """An instant as the zone-less time it has in UTC; the inverse of `as_utc`."""
    seconds = (F.unix_micros(F.col(instant) if isinstance(instant, str) else instant) / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
