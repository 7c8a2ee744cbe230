"""Display labels for reports and charts."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, format_string, lit


def period_label(year: Column | str, month: Column | str) -> Column:
    """Format a year and month as ``2018-03``."""
    return format_string("%04d-%02d", year, month)


def currency_label(amount: Column | str) -> Column:
    """Format an amount in whole dollars, as ``$12,346`` or ``$-1,200``, rounding half to even."""
    return concat(lit("$"), format_number(amount, 0))


def orders_label(count: Column | str) -> Column:
    """Format a count as ``4,321 orders``."""
    return concat(format_number(count, 0), lit(" orders"))
