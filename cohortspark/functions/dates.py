"""Day arithmetic of the three follow-up rules.

``days_elapsed`` counts whole 24-hour periods (time of day kept, truncated toward zero), while
``calendar_days`` counts calendar dates. From 2018-07-04 11:15 to 2018-09-21 the first gives 78
and the second 79.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def at_midnight(col) -> Column:
    """A DATE as a TIMESTAMP_NTZ at midnight (no time-zone shift)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("timestamp_ntz")


def days_elapsed(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (both TIMESTAMP_NTZ), truncated toward zero."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.extract(F.lit("DAY"), e - s).cast("int")


def calendar_days(start, end) -> Column:
    """Calendar days from date ``start`` to date ``end``."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(e, s)


def hours_between(start: str, end: str) -> Column:
    """Hours, with fraction, from ``start`` to ``end`` (both TIMESTAMP_NTZ), whatever the time zone."""
    elapsed = F.col(end) - F.col(start)
    days, hours, minutes, seconds = (F.extract(F.lit(unit), elapsed).cast("double") for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return (((days * 24 + hours) * 60 + minutes) * 60 + seconds) / 3600
