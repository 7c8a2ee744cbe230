"""Strict parsers for the extract's dates and amounts. Values are never trimmed or repaired."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, substring_index, try_to_date, when

from tillhouse.schemas import AMOUNT, DATE

_YEAR = "(?:19|20)[0-9]{2}"
_LEAP_YEAR = "(?:(?:19|20)(?:0[48]|[2468][048]|[13579][26])|2000)"
_VALID_DATE_PATTERNS = (
    f"(?:0?[1-9]|1[0-9]|2[0-8])/(?:0?[1-9]|1[0-2])/{_YEAR}",
    f"(?:29|30)/(?:0?[13-9]|1[0-2])/{_YEAR}",
    f"31/(?:0?[13578]|1[02])/{_YEAR}",
    f"29/0?2/{_LEAP_YEAR}",
)
# Anchor with \A and \z, because Java's $ also matches before a trailing line break.
_DAY_FIRST_DATE = rf"\A(?:{'|'.join(_VALID_DATE_PATTERNS)})\z"
_DECIMAL_PATTERN = r"\A-?[0-9]{1,12}(?:[.][0-9]{1,18})?\z"


def is_readable_date(text: Column) -> Column:
    """Check whether the text is a valid day-first date from 1900 to 2099, such as ``7/3/2020``."""
    return text.isNotNull() & text.rlike(_DAY_FIRST_DATE)


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid day-first date string.

    The parts are cast in ISO order, so the session's time zone and parser policy have no effect.
    """
    day = substring_index(text, "/", 1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring_index(text, "/", -1)
    return concat_ws("-", year, month, day).try_cast(DATE)


def reformat_as_day_first(text: Column, pattern: str) -> Column:
    """Reformat a date string from ``pattern`` to day-first. Unparseable text becomes empty."""
    parsed = try_to_date(text, pattern)
    return when(
        text.isNotNull(), concat_ws("/", F.day(parsed), F.month(parsed), F.year(parsed))
    )


def is_readable_amount(text: Column) -> Column:
    """Check whether an amount is valid to load: either null or a plain decimal number."""
    return text.isNull() | text.rlike(_DECIMAL_PATTERN)


def to_cents(text: Column) -> Column:
    """Parse a valid amount and round it to cents, half away from zero."""
    return text.try_cast(AMOUNT)
