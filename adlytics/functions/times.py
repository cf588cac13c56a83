"""Times of log rows: text such as ``2026-11-03 08:15:00``, read without a time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _date(c: Column) -> Column:
    return F.substring(c, 1, 10).try_cast("date")


def log_day(c: Column) -> Column:
    """``yyyyMMdd`` of a text whose first ten characters are a real date, else NULL."""
    day = F.substring(c, 1, 10)
    return F.when(day.rlike(_DAY) & _date(c).isNotNull(), F.translate(day, "-", ""))


def log_seconds(c: Column) -> Column:
    """Seconds since 1970 of a text that is exactly a real date and time, else NULL."""
    part = lambda first: F.substring(c, first, 2).cast("long")
    clock = part(12) * 3600 + part(15) * 60 + part(18)
    return F.when(c.rlike(_TIME), F.unix_date(_date(c)).cast("long") * 86400 + clock)
