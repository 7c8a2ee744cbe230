"""Top-down forecasts that allocate a share of the overall business forecast to each series.

Each model is fitted only on data before its cutoff and returns the ``actual`` revenue alongside
the forecast, so a cutoff in the past gives a backtest on held-out data.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    coalesce,
    col,
    date_sub,
    expr,
    greatest,
    hypot,
    last_day,
    least,
    lit,
    percentile,
    posexplode,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tillhouse.forecasting.market import Market
from tillhouse.forecasting.series import Grain, fill_gaps, aggregate_by_period
from tillhouse.functions.dates import shift_months
from tillhouse.schemas import TOTAL
from tillhouse.sources.scratch import materialise

# Percentile weights must be integers; this is the weight of a day in the most recent year.
_WEIGHT_SCALE = 2**20


def monthly_forecast(
    series: DataFrame, by: Sequence[str], pool: str, cutoff: date, horizon: int = 12
) -> DataFrame:
    """Forecast ``horizon`` months from the cutoff for each monthly series that starts before it.

    Args:
        pool: the column in ``by`` that groups series with shared seasonality.
    """
    market = Market.fit(series, pool, cutoff, horizon)
    offset = col("offset")
    months_ahead = col("ahead")
    monthly = series.withColumn("offset", market.offset("period_start"))
    fitted = monthly.groupBy(*by).agg(
        F.min(offset).alias("began"),
        market.share_of(F.sum(market.weighted(col("revenue"), offset))).alias("share"),
        collect_actuals(horizon).alias("actuals"),
    )
    return (
        market.with_tilt(fitted.filter(col("began") < 0))
        .select("*", posexplode("actuals").alias("ahead", "actual"))
        .select(
            *by,
            add_months(lit(cutoff), months_ahead).alias("period_start"),
            (months_ahead + 1).alias("step"),
            "actual",
            F.round(col("share") * market.size(months_ahead), 2).alias("forecast"),
        )
    )


def collect_actuals(horizon: int) -> Column:
    """Aggregate ``revenue`` by ``offset`` into an array of monthly actuals from the cutoff on."""
    monthly_sums = (
        expr(f"sum(IF(offset = {offset}, revenue, 0))") for offset in range(horizon)
    )
    return array(*monthly_sums).cast(ArrayType(TOTAL))


def forecast_daily_quantiles(
    sales: DataFrame, group: str, cutoff: date, months: int = 3
) -> DataFrame:
    """Forecast each group's daily revenue from the cutoff as a median and 80% prediction interval.

    Expected daily revenue is derived from the group's share, its seasonality and the weekday. The
    quantiles come from historical actual-to-expected ratios, weighted towards recent years.
    """
    end = shift_months(cutoff, months)
    totals = materialise(aggregate_by_period(sales, [group], Grain.DAY, until=end))
    market = Market.fit(totals, group, cutoff, months)
    day = col("period_start")
    revenue = col("revenue")
    offset = market.offset("period_start")
    window = Window.partitionBy(group)

    share = market.share_of(F.sum(market.weighted(revenue, offset)).over(window))
    month_fraction = _weekday_factors(totals, market)[F.weekday(day)] / F.day(
        last_day(day)
    )
    weight = zeroifnull(ceil(market.weighted(lit(_WEIGHT_SCALE), offset)))
    ratio_quantiles = percentile(
        try_divide(revenue, "expected"), [0.1, 0.5, 0.9], weight
    )
    quantiles = coalesce(ratio_quantiles.over(window), lit([0.0] * 3))
    forecast_columns = (
        F.round(factor * col("expected"), 2).alias(name)
        for name, factor in _widen_intervals(
            col("quantiles"), market.outlook_error
        ).items()
    )
    return (
        market.with_tilt(
            fill_gaps(totals, [group], Grain.DAY, lit(end - timedelta(days=1)))
        )
        .withColumn("expected", share * market.size(offset) * month_fraction)
        .withColumn("quantiles", quantiles)
        .filter((day >= cutoff) & (date_sub(day, "t") < cutoff))
        .select(
            group, day.alias("fulldate"), revenue.alias("actual"), *forecast_columns
        )
    )


def _widen_intervals(quantiles: Column, forecast_error: float) -> dict[str, Column]:
    """Widen the interval by the monthly total's uncertainty, which the daily quantiles omit."""
    low, median, high = (quantiles[i] for i in range(3))
    margin = median * forecast_error * NormalDist().inv_cdf(0.9)
    return {
        "low": greatest(median - hypot(median - low, margin), least(low, lit(0.0))),
        "forecast": median,
        "high": median + hypot(high - median, margin),
    }


def _weekday_factors(totals: DataFrame, market: Market) -> Column:
    """Return each weekday's weighted line count relative to the mean, starting with Monday."""
    day = col("period_start")
    weighted_count = F.sum(market.weighted(col("line_count"), market.offset(day)))
    history = totals.filter(day < market.cutoff)
    counts_by_weekday = dict(
        history.groupBy(F.weekday(day)).agg(weighted_count).collect()
    )
    line_counts = np.array([counts_by_weekday.get(weekday, 0) for weekday in range(7)])
    return lit((line_counts / (line_counts.mean() or 1)).tolist())
