"""Exact arithmetic on monetary amounts, which stay decimal until a report needs floats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

from tillhouse.schemas import TOTAL


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def zero_if_null(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def to_zero_filled_floats(*measures: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that casts measures to double for charts, with null as 0."""
    return {name: coalesce(name, lit(0)).cast("double") for name in measures}


def share_pct(part: Column, whole: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``, or null if ``whole`` is 0."""
    return try_divide(part.cast("double"), whole.cast("double")) * 100


def growth_pct_sql(current: str, previous: str) -> str:
    """Build the SQL expression for :func:`growth_pct`, for use in views.

    Decimal division rounds its result, and rounding that again to two places can be off by one
    in the last place. Subtracting the remainder first makes the division exact.
    """
    change = f"({current} - {previous})"
    dividend = f"(abs({change}) * 20000 + abs({previous}))"
    divisor = f"(abs({previous}) * 2)"
    basis_points = (
        f"CAST(({dividend} - {dividend} % {divisor}) / {divisor} AS DECIMAL(30, 0))"
    )
    signed_scale = f"IF(({change} < 0) = ({previous} < 0), 0.01, -0.01)"
    return f"IF({previous} <> 0, CAST({basis_points} * {signed_scale} AS DECIMAL(28, 2)), NULL)"


def growth_pct(current: str, previous: str) -> Column:
    """Return the percentage change from the ``previous`` amount column to ``current``.

    The result is rounded once to two decimal places, half away from zero. It is null if either
    value is null or ``previous`` is 0.
    """
    return expr(growth_pct_sql(current, previous))
