"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_add,
    date_format,
    date_from_unix_date,
    lit,
    make_date,
    month,
    pmod,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    year,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def midnight_utc(date_col: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date_col).cast("long") * SECONDS_PER_DAY)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_divide(unix_micros(timestamp_col), MICROS_PER_DAY).cast("int")
    )


def year_month(date_col: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return date_format(date_col, "yyyy-MM")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month. Cheaper to group by than `year_month`."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a date's sequential month index, where consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def day_in_month(month_index: Column | str, day: Column | int = 1) -> Column:
    """Build a date from a `month_number` index and a day of the month."""
    return add_months(make_date(lit(0), lit(1), lit(day)), month_index)


def month_label(month_index: Column | str) -> Column:
    """Format a `month_number` index as `yyyy-MM`."""
    return year_month(day_in_month(month_index))


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def iso_year(date_col: Column | str) -> Column:
    """Return the ISO 8601 week-based year, which is the calendar year of the week's Thursday."""
    return year(date_add(week_start(date_col), 3))
