"""Business-wide growth and seasonality, which individual series are too noisy to estimate.

Growth and overall seasonality are estimated from total revenue. Each pool of series, such as a
category, then gets its own seasonal adjustment factors (``tilt``), shrunk towards 1 when it has
few order lines. The full history is used, with weights that halve for each year of age.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    when,
    zip_with,
)

from tillhouse.functions.dates import calendar_months_between
from tillhouse.functions.money import zero_if_null
from tillhouse.operators.lookup import join_lookups

# A pool averaging this many order lines per calendar month has its adjustment shrunk by half.
_SHRINKAGE_PRIOR_LINES = 100


@dataclass(frozen=True)
class Market:
    """Historical and forecast total revenue, with seasonal adjustments for each pool.

    Months are indexed by offset from the cutoff: -1 is the last observed, 0 the first forecast.

    Attributes:
        past: monthly total revenue before the cutoff, left-padded with zeros to whole years.
        ahead: forecast monthly total revenue from the cutoff onwards.
        outlook_error: relative error of the forecast when backtested on the last year.
        tilts: twelve seasonal adjustment factors per ``pool`` value, indexed by offset modulo 12.
    """

    cutoff: date
    past: np.ndarray
    ahead: np.ndarray
    outlook_error: float
    pool: str
    tilts: DataFrame

    @classmethod
    def fit(cls, totals: DataFrame, pool: str, cutoff: date, horizon: int) -> "Market":
        """Fit on daily or monthly ``aggregate_by_period`` output, using rows before the cutoff."""
        if cutoff.day != 1:
            raise ValueError(f"The cutoff must be the first day of a month: {cutoff}")
        periods = totals.withColumn(
            "offset", calendar_months_between("period_start", lit(cutoff))
        )
        train_df = periods.filter(col("offset") < 0)
        # Safe to collect: only one row per month.
        revenue_by_offset = dict(
            train_df.groupBy("offset").agg(F.sum("revenue")).collect()
        )
        min_offset = min(revenue_by_offset, default=-1)
        history = np.array(
            [
                max(revenue_by_offset.get(i, 0), 0)
                for i in range(min_offset // 12 * 12, 0)
            ],
            float,
        )
        unpadded = history[min_offset:]
        forecast = forecast_market(unpadded, horizon)
        error = compute_market_forecast_error(unpadded)
        return cls(
            cutoff,
            history,
            forecast,
            error,
            pool,
            _compute_seasonal_adjustments(train_df, pool, history),
        )

    def offset(self, date_col: Column | str) -> Column:
        """Return the date's offset from the cutoff in calendar months."""
        return calendar_months_between(date_col, lit(self.cutoff))

    def with_tilt(self, df: DataFrame) -> DataFrame:
        """Join each pool's seasonal adjustment factors as ``tilt``, required by :meth:`size`."""
        return join_lookups(df, {self.pool: self.tilts}, nulls_match=True)

    def size(self, offset: Column) -> Column:
        """Return total revenue at the month offset, scaled by the pool's seasonal adjustment."""
        totals = lit([*self.past.tolist(), *self.ahead.tolist()])
        adjustment = coalesce(get("tilt", pmod(offset, 12)), lit(1.0))
        return get(totals, offset + len(self.past)) * adjustment

    def share_of(self, weighted_revenue: Column) -> Column:
        """Return a series' share of total revenue, given its summed :meth:`weighted` revenue."""
        weighted_total = float(self.past @ 0.5 ** _years_back(self.past))
        return greatest(try_divide(weighted_revenue, lit(weighted_total)), lit(0.0))

    def weighted(self, revenue: Column, offset: Column) -> Column:
        """Weight revenue by recency, halving for each year of age. Null from the cutoff onwards."""
        return when(offset < 0, revenue * F.pow(2, floor(offset / 12) + 1))


def forecast_market(
    history: np.ndarray, horizon: int, max_growth: float = 1.5
) -> np.ndarray:
    """Scale the mean seasonal profile to last year's level and extrapolate with damped growth.

    Args:
        max_growth: soft cap on the projected annual growth factor; its reciprocal limits decline.
            Moderate growth is carried forward almost undamped.
    """
    if len(history) < 12:
        return np.full(horizon, history.mean())
    age = _years_back(history)
    weights = 0.5**age
    # Year-over-year growth only uses months that had sales a year earlier.
    yoy_weights = weights[12:] * (history[:-12] > 0)
    growth = (
        yoy_weights @ history[12:] / (yoy_weights @ history[:-12])
        if yoy_weights @ history[12:]
        else 1.0
    )

    month = np.arange(-len(history), 0) % 12
    baseline = np.bincount(month, weights * history) / np.bincount(
        month, (0.5 / growth) ** age
    )
    damped_growth = max_growth ** np.tanh(np.log(growth) / np.log(max_growth))
    offsets = np.arange(horizon)
    return baseline[offsets % 12] * damped_growth ** (1 + offsets // 12)


def _years_back(history: np.ndarray) -> np.ndarray:
    """Return each month's age in years: 0 for the last year, 1 for the year before, and so on."""
    return np.arange(len(history))[::-1] // 12


def compute_market_forecast_error(history: np.ndarray) -> float:
    """Return the relative L2 forecast error, using the last year as a holdout.

    Returns 0 if there is less than a year of training data or the holdout has no revenue.
    """
    train, holdout = history[:-12], history[-12:]
    if len(train) < 12 or not holdout.any():
        return 0.0
    return float(
        np.linalg.norm(forecast_market(train, 12) - holdout) / np.linalg.norm(holdout)
    )


def _compute_seasonal_adjustments(
    train_df: DataFrame, pool: str, history: np.ndarray
) -> DataFrame:
    seasonal_shares = history.reshape(-1, 12).sum(axis=0) / (history.sum() or 1)
    by_month = (
        when(pmod("offset", 12) == month, col("revenue")) for month in range(12)
    )
    pool_totals = train_df.groupBy(pool).agg(
        array(*map(F.sum, by_month)).alias("by_month"),
        F.sum("revenue").alias("revenue"),
        (F.sum("line_count") / 12).alias("lines"),
    )

    def compute_factor(month_revenue: Column, seasonal_share: Column) -> Column:
        ratio = try_divide(zero_if_null(month_revenue), col("revenue") * seasonal_share)
        clipped = least(greatest(coalesce(ratio, lit(1.0)), lit(0.0)), lit(12.0))
        return 1 + (clipped - 1) * col("lines") / (
            col("lines") + _SHRINKAGE_PRIOR_LINES
        )

    return pool_totals.select(
        pool,
        zip_with("by_month", lit(seasonal_shares.tolist()), compute_factor).alias(
            "tilt"
        ),
    )
