"""Calendar expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_number(date: Column | str, week_start: str = "sunday") -> Column:
    """Return the day of the week (1 to 7) for weeks starting on "sunday" or "monday"."""
    if week_start == "sunday":
        return F.dayofweek(date)
    if week_start == "monday":
        return F.weekday(date) + 1
    raise ValueError(f"week_start must be 'sunday' or 'monday', not {week_start!r}")


def week_number(date: Column | str, week_start: str = "sunday") -> Column:
    """Return the week of the year (1 to 54).

    Week 1 contains 1 January, and a new week begins on each `week_start`. Unlike ISO weeks, these
    never cross a year boundary, so (year, week) uniquely identifies a period.
    """
    first_week_offset = weekday_number(F.trunc(date, "year"), week_start) - 1
    return F.ceil((F.dayofyear(date) + first_week_offset) / 7).cast("int")


def calendar_parts(date: Column | str, week_start: str = "sunday") -> dict[str, Column]:
    """Return the date dimension's attribute columns, derived from `date`."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "month_name": F.date_format(date, "MMMM"),
        "quarter": F.quarter(date),
        "week": week_number(date, week_start),
        "day": F.dayofmonth(date),
    }


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ value to the hour.

    `date_trunc` would convert through the session time zone and shift hours that fall in a
    daylight saving gap.
    """
    date_parts = (F.year(timestamp), F.month(timestamp), F.dayofmonth(timestamp))
    return F.make_timestamp_ntz(*date_parts, F.hour(timestamp), F.lit(0), F.lit(0))
