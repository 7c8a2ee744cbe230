"""Date arithmetic that is independent of time zone and locale."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    dayofmonth,
    last_day,
    lit,
    quarter,
    trunc,
    weekday,
)

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return (F.year(day) * 10000 + F.month(day) * 100 + dayofmonth(day)).cast("bigint")


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """Return the attribute columns of the date dimension."""
    return {
        "year": F.year(day),
        "quarter": quarter(day),
        "monthofyear": F.month(day),
        "monthname": lit(list(MONTH_NAMES))[F.month(day) - 1],
        "dayofweek": lit(list(DAY_NAMES))[weekday(day)],
        "isweekend": weekday(day) >= DAY_NAMES.index("Saturday"),
    }


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(day, "month")


def quarter_end(day: Column | str) -> Column:
    """Return the last day of the date's calendar quarter."""
    return last_day(add_months(trunc(day, "quarter"), 2))


def calendar_months_between(later: Column | str, earlier: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def shift_months(day: date, months: int) -> date:
    """Shift a Python date by whole months, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))
