"""Time-zone name validation without leaving the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_zone(zone: Column) -> Column:
    """True when ``zone`` is a region id the JVM's zone database knows.

    Case and surrounding spaces are not corrected, so ``'america/chicago '``
    and ``'Central Time'`` are invalid, as are null and the empty string.
    """
    resolved = F.call_function("try_reflect", F.lit("java.time.ZoneId"), F.lit("of"), zone)
    return F.coalesce(resolved.isNotNull() & (F.length(zone) > 0), F.lit(False))
