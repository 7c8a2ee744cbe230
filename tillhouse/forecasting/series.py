"""Regular revenue series: one row per group and period, with no gaps."""

from collections.abc import Sequence
from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    first,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    trunc,
    when,
)

from tillhouse.functions.dates import calendar_months_between
from tillhouse.functions.money import zero_if_null, sum_or_zero
from tillhouse.sources.scratch import materialise


class Grain(Enum):
    """The time granularity of a series. Weeks start on Monday."""

    DAY = "day"
    WEEK = "week"
    MONTH = "month"

    def start_of(self, day: Column) -> Column:
        """Truncate a date to the first day of its period."""
        return day if self is Grain.DAY else trunc(day, self.value)

    def shift(self, start: Column, periods: Column) -> Column:
        """Shift a period start forward by the given number of periods."""
        if self is Grain.MONTH:
            return add_months(start, periods)
        return date_add(start, periods * self._days)

    def apart(self, later: Column, earlier: Column) -> Column:
        """Return the number of periods between two period starts."""
        if self is Grain.MONTH:
            return calendar_months_between(later, earlier)
        return (datediff(later, earlier) / self._days).cast("int")

    @property
    def _days(self) -> int:
        return 7 if self is Grain.WEEK else 1


def aggregate_by_period(
    sales: DataFrame, by: Sequence[str], grain: Grain, until: date | None = None
) -> DataFrame:
    """Aggregate revenue and line counts per group and period with sales. Null amounts count as 0.

    Args:
        sales: fact rows with ``fulldate``, ``totalsales`` and the ``by`` columns.
        until: exclusive end date, which can be used to drop a partial last period.
    """
    if until is not None:
        sales = sales.filter(col("fulldate") < until)
    period = grain.start_of(col("fulldate")).alias("period_start")
    return sales.groupBy(*by, period).agg(
        sum_or_zero("totalsales").alias("revenue"), count("*").alias("line_count")
    )


def prepare_series(
    sales: DataFrame,
    by: Sequence[str] = (),
    grain: Grain = Grain.MONTH,
    until: date | None = None,
) -> DataFrame:
    """Build each group's revenue series, from its first period to the last period of any group.

    Returns the ``by`` columns, ``period_start``, a 0-based ``t``, ``revenue`` and ``line_count``.
    """
    totals = materialise(aggregate_by_period(sales, by, grain, until))
    return fill_gaps(totals, by, grain, totals.agg(F.max("period_start")).scalar())


def fill_gaps(
    totals: DataFrame, by: Sequence[str], grain: Grain, last_period: Column
) -> DataFrame:
    """Add zero-revenue rows between a group's periods, and after them up to ``last_period``.

    Each row is exploded to cover the missing periods after it, which avoids a calendar join.
    """
    period, gap = col("period_start"), col("gap")
    window = Window.partitionBy(*by).orderBy(period)
    next_period = coalesce(lead(period).over(window), grain.shift(last_period, lit(1)))
    gap_offsets = sequence(lit(0), grain.apart(col("following"), period) - 1)
    return (
        totals.withColumns(
            {"first": first(period).over(window), "following": next_period}
        )
        .withColumn("gap", explode(gap_offsets))
        .select(
            *by,
            grain.shift(period, gap).alias("period_start"),
            (grain.apart(period, col("first")) + gap).alias("t"),
            zero_if_null(when(gap == 0, col("revenue"))).alias("revenue"),
            when(gap == 0, col("line_count")).otherwise(0).alias("line_count"),
        )
    )


def flag_spikes(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a 28-day moving average and flag days with revenue above twice the weekday baseline.

    The baseline, ``usual_revenue``, is the median for that weekday over the previous seven weeks.
    Both it and ``mean_28d`` are null until the series has enough history.
    """
    t = col("t")
    revenue = col("revenue")
    baseline = col("usual_revenue")
    window = Window.partitionBy(*by).orderBy(t)
    sum_28d = F.sum(revenue).over(window.rowsBetween(-27, 0))
    weekly_lags = array(
        *(lag(revenue, 7 * weeks).over(window) for weeks in range(1, 8))
    )
    return daily.select(
        *by,
        col("period_start").alias("fulldate"),
        revenue,
        when(t >= 27, sum_28d.cast("double") / 28).alias("mean_28d"),
        when(t >= 49, sort_array(weekly_lags)[3]).alias("usual_revenue"),
    ).withColumn(
        "is_spike", coalesce((baseline > 0) & (revenue > 2 * baseline), lit(False))
    )
