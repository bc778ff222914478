"""Zone-free arithmetic on wall-clock timestamps (``TIMESTAMP_NTZ``).

Casting a wall-clock timestamp to an instant depends on the session time
zone (and daylight saving jumps); these helpers read the wall clock as UTC
instead, so differences and day boundaries never depend on the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def wall_micros(c: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to the wall-clock value ``c``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, c)


def wall_instant(c: Column) -> Column:
    """The instant at which a UTC clock shows the wall-clock value ``c``."""
    return F.timestamp_micros(wall_micros(c))


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int"))
