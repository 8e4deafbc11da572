"""Calendar expressions: week codes and local time.

All date arithmetic runs on ``date`` and ``timestamp_ntz`` values so that
results never depend on the session time zone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_end(dt: Column) -> Column:
    """The first Monday on or after ``dt``: the last day of its week."""
    return F.next_day(F.date_sub(dt, 1), "Mon")


def weekcode(dt: Column) -> Column:
    """Week label ``yyMMdd(start) || yyMMdd(end)`` for a Tuesday-to-Monday week.

    ``end`` is :func:`week_end` and ``start = end - 7``, so the week holds
    the dates ``start < d <= end``; 2016-03-01 gives ``160229160307``.
    """
    end = week_end(dt)
    return F.concat(F.date_format(F.date_sub(end, 7), "yyMMdd"), F.date_format(end, "yyMMdd"))


def week_days(code: str) -> tuple[str, str]:
    """First and last date of the week that a :func:`weekcode` names."""
    start, end = (datetime.datetime.strptime(part, "%y%m%d").date() for part in (code[:6], code[6:]))
    return str(start + datetime.timedelta(days=1)), str(end)


def weeks_earlier(code: str, weeks: int) -> str:
    """The week code ``weeks`` before ``code``."""
    days = (datetime.datetime.strptime(part, "%y%m%d") - datetime.timedelta(weeks=weeks) for part in (code[:6], code[6:]))
    return "".join(day.strftime("%y%m%d") for day in days)


def utc_slice_instant(dt: Column, hour: Column) -> Column:
    """The UTC instant ``dt 00:00 + hour hours`` as a zone-free timestamp."""
    return F.timestamp_add("HOUR", hour, dt.cast("timestamp_ntz"))


def to_local(utc_ntz: Column, zone: Column) -> Column:
    """Wall-clock time in ``zone`` (daylight saving applied) of a UTC instant."""
    return F.convert_timezone(F.lit("UTC"), zone, utc_ntz)
