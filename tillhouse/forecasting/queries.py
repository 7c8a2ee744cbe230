"""Named time series and forecasting queries over the star schema in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.forecasting.intermittent import intermittent_forecast
from tillhouse.forecasting.methods import backtest, forecast_series
from tillhouse.forecasting.product_model import product_forecast
from tillhouse.forecasting.series import (
    Grain,
    flag_spikes,
    aggregate_by_period,
    prepare_series,
)
from tillhouse.forecasting.top_down import forecast_daily_quantiles
from tillhouse.periods import LAST_QUARTER_START, PARTIAL_WEEK_START, WAREHOUSE_CLOSE
from tillhouse.warehouse.star import Warehouse

_MARKET_KEYS = ("state", "subcategory")
_PRODUCT_KEYS = ("productkey",)


def monthly_sales_series(
    spark: SparkSession, data_dir: str, until: date = WAREHOUSE_CLOSE
) -> DataFrame:
    """Return gap-filled monthly revenue per state and subcategory."""
    sales = Warehouse.read(spark, data_dir).facts_with("fulldate", *_MARKET_KEYS)
    return prepare_series(sales, _MARKET_KEYS, Grain.MONTH, until).drop("line_count")


def weekly_product_series(
    spark: SparkSession, data_dir: str, until: date = PARTIAL_WEEK_START
) -> DataFrame:
    """Return gap-filled weekly revenue per product."""
    sales = _read_product_sales(spark, data_dir)
    return prepare_series(sales, _PRODUCT_KEYS, Grain.WEEK, until).drop("line_count")


def daily_revenue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per subcategory, flagging outliers that would distort a forecast."""
    sales = Warehouse.read(spark, data_dir).facts_with("fulldate", "subcategory")
    return flag_spikes(
        prepare_series(sales, ["subcategory"], Grain.DAY), ["subcategory"]
    )


def forecast_trend_seasonal(
    spark: SparkSession, data_dir: str, until: date = WAREHOUSE_CLOSE
) -> DataFrame:
    """Forecast 12 months per state and subcategory from a linear trend and monthly seasonality."""
    return forecast_series(
        monthly_sales_series(spark, data_dir, until), _MARKET_KEYS, "trend_seasonal"
    )


def forecast_holt_winters(
    spark: SparkSession, data_dir: str, until: date = WAREHOUSE_CLOSE
) -> DataFrame:
    """Forecast 12 months per state and subcategory with additive Holt-Winters smoothing."""
    return forecast_series(
        monthly_sales_series(spark, data_dir, until), _MARKET_KEYS, "holt_winters"
    )


def forecast_seasonal_naive(
    spark: SparkSession, data_dir: str, until: date = WAREHOUSE_CLOSE
) -> DataFrame:
    """Forecast 12 months per product by repeating the last year (the seasonal naive baseline)."""
    series = prepare_series(
        _read_product_sales(spark, data_dir), _PRODUCT_KEYS, Grain.MONTH, until
    )
    return forecast_series(series, _PRODUCT_KEYS, "seasonal_naive")


def forecast_backtest(
    spark: SparkSession, data_dir: str, until: date = WAREHOUSE_CLOSE
) -> DataFrame:
    """Backtest the trend-seasonal and seasonal naive methods on the last four quarters."""
    return backtest(monthly_sales_series(spark, data_dir, until), _MARKET_KEYS)


def forecast_sparse_products(
    spark: SparkSession, data_dir: str, until: date = PARTIAL_WEEK_START
) -> DataFrame:
    """Forecast weekly revenue per product with Croston's method for intermittent demand."""
    weekly_totals = aggregate_by_period(
        _read_product_sales(spark, data_dir), _PRODUCT_KEYS, Grain.WEEK, until
    )
    return intermittent_forecast(weekly_totals, _PRODUCT_KEYS)


def forecast_product_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Return global model forecasts and actuals per product for the quarter after the cutoff."""
    return product_forecast(Warehouse.read(spark, data_dir), cutoff)


def forecast_daily_intervals(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Forecast daily revenue per category for the quarter after the cutoff.

    Includes 80% prediction intervals and actuals.
    """
    sales = Warehouse.read(spark, data_dir).facts_with("fulldate", "category")
    return forecast_daily_quantiles(sales, "category", cutoff)


def _read_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = Warehouse.read(spark, data_dir).facts_with("fulldate")
    return sales.filter(col("productkey").isNotNull())
