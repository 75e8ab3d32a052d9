"""Column expressions for entry dates, calendar months and the fiscal calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 7


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(day, F.weekday(day))


def is_calendar_month(month_num: Column) -> Column:
    """Check whether a period number is a calendar month; ledgers also use period 13 for closing entries."""
    return month_num.between(1, 12)


def month_index(year: Column, month_num: Column) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return year.cast("bigint") * 12 + month_num - 1


def year_from_index(index: Column) -> Column:
    """Extract the year from a :func:`month_index`."""
    return F.floor(index / 12).cast("int")


def month_from_index(index: Column) -> Column:
    """Extract the month number from a :func:`month_index`."""
    return (F.pmod(index, F.lit(12)) + 1).cast("int")


def fiscal_month_index(year: Column, month_num: Column) -> Column:
    """Convert a calendar month to a fiscal :func:`month_index`. A fiscal year is named for the year it ends in."""
    return month_index(year, month_num) + (13 - FISCAL_START_MONTH)
