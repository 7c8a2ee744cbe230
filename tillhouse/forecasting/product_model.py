"""A global regression model for forecasting product revenue.

Most products have too few sales for a per-product model. Normalising revenue by market size
removes growth and seasonality and makes products comparable. The model is trained on earlier
forecast origins to predict a product's future share from its recent and long-run shares.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    posexplode,
    try_divide,
    when,
)

from tillhouse.forecasting.market import Market
from tillhouse.forecasting.series import Grain, aggregate_by_period
from tillhouse.forecasting.top_down import collect_actuals
from tillhouse.functions.dates import shift_months
from tillhouse.operators.regression import fit_linear
from tillhouse.sources.scratch import materialise
from tillhouse.warehouse.star import Warehouse

# Each feature is a product's mean share over a lookback window of this many months.
_FEATURE_WINDOW_MONTHS = {
    "month_share": 1,
    "quarter_share": 3,
    "half_year_share": 6,
    "year_share": 12,
    "two_year_share": 24,
}
_TRAINING_ORIGINS = 4


def product_forecast(warehouse: Warehouse, cutoff: date, horizon: int = 3) -> DataFrame:
    """Return monthly forecasts and actuals from the cutoff on, for each product sold before it."""
    subcategories = warehouse.table("dimproduct").select("productkey", "subcategory")
    sales = warehouse.facts_with("fulldate")
    totals = aggregate_by_period(
        sales, ["productkey"], Grain.MONTH, shift_months(cutoff, horizon)
    )
    monthly_totals = materialise(totals.join(subcategories, "productkey"))
    subcategory_totals = monthly_totals.groupBy("subcategory", "period_start").agg(
        F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count")
    )
    market = Market.fit(materialise(subcategory_totals), "subcategory", cutoff, horizon)
    features = materialise(_build_share_features(monthly_totals, market, horizon))

    offset = col("ahead")
    share = greatest(_fit_share_model(features.filter(col("origin") < 0)), lit(0.0))
    return (
        market.with_tilt(features.filter(col("origin") == 0))
        .select("*", posexplode("actuals").alias("ahead", "actual"))
        .select(
            "productkey",
            add_months(lit(cutoff), offset).alias("period_start"),
            "actual",
            F.round(share * market.size(offset), 2).alias("forecast"),
        )
    )


def _build_share_features(
    monthly_totals: DataFrame, market: Market, horizon: int
) -> DataFrame:
    """Build each product's mean-share features and target at the cutoff and earlier origins."""
    offset, origin = col("offset"), col("origin")
    origins = [-horizon * i for i in range(_TRAINING_ORIGINS + 1)]

    def mean_share(start: Column, end: Column) -> Column:
        share_sum = F.sum(when((offset >= start) & (offset < end), col("share")))
        months_on_sale = end - greatest(start, F.min(offset))
        return coalesce(share_sum / months_on_sale, lit(0.0))

    return (
        market.with_tilt(monthly_totals)
        .withColumn("offset", market.offset("period_start"))
        .withColumn("share", try_divide("revenue", market.size(offset)))
        .repartition("productkey")
        .withColumn("origin", explode(lit(origins)))
        .groupBy("productkey", "subcategory", "origin")
        .agg(
            F.min(offset).alias("began"),
            *(
                mean_share(origin - lookback, origin).alias(name)
                for name, lookback in _FEATURE_WINDOW_MONTHS.items()
            ),
            mean_share(origin, origin + horizon).alias("next_share"),
            collect_actuals(horizon).alias("actuals"),
        )
        .filter(col("began") < origin)
    )


def _fit_share_model(train_df: DataFrame) -> Column:
    """Fit a weighted linear regression and return an expression that predicts ``next_share``.

    Falls back to the long-run share when there is no training data.
    """
    long_run_share = col("two_year_share")
    row_count = train_df.count()
    if not row_count:
        return long_run_share
    avg_share = _TRAINING_ORIGINS / row_count
    # Revenue variance grows with a product's share, so down-weight high-share products.
    weight = 1 / (1 + F.abs(long_run_share) / avg_share)
    features = [col(name) / avg_share for name in _FEATURE_WINDOW_MONTHS]
    return (
        fit_linear(train_df, features, col("next_share") / avg_share, weight)
        * avg_share
    )
