"""Calendar keys and elapsed days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.text import _col

def month_key(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp; null stays null."""
    return F.date_format(_col(ts), "yyyy-MM")


def date_key(ts: Column | str) -> Column:
    """Integer ``yyyyMMdd`` of a timestamp or date."""
    return F.date_format(_col(ts), "yyyyMMdd").cast("int")


def month_start(month: str) -> Column:
    """Midnight of the first day of a ``yyyy-MM`` month, as a literal timestamp."""
    return F.lit(f"{month}-01 00:00:00").cast("timestamp_ntz")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed days from start to end, rounded down.

    Two hours across midnight is 0 days and minus one hour is -1, unlike
    ``datediff`` (calendar days) or ``timestampdiff(DAY)`` (truncation).
    """
    start, end = _col(start), _col(end)
    earlier_in_day = _time_of_day(end) < _time_of_day(start)
    return F.datediff(end, start) - earlier_in_day.cast("int")


def _time_of_day(ts: Column) -> Column:
    """Time since midnight on the wall clock, whatever zone the session is in."""
    return ts - ts.cast("date").cast("timestamp_ntz")
