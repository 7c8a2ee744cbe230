"""Revenue reports exposed as named queries over the star schema in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.periods import GROWTH_START_YEAR
from tillhouse.reports import baskets, charts, estimates, orders, revenue, trends
from tillhouse.warehouse.star import Warehouse


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and line count per product category, by descending revenue."""
    return revenue.revenue_by_category(Warehouse.read(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order line count per customer region, by descending revenue."""
    return revenue.revenue_by_region(Warehouse.read(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    return revenue.top_customers(Warehouse.read(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return revenue.top_products(Warehouse.read(spark, data_dir))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each region and year."""
    return revenue.top_products_by_region(Warehouse.read(spark, data_dir))


def category_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-category's share of revenue."""
    return revenue.category_contribution(Warehouse.read(spark, data_dir))


def region_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's revenue share and rank."""
    return revenue.region_contribution(Warehouse.read(spark, data_dir))


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an ABC analysis of revenue concentration across products."""
    return revenue.product_concentration(Warehouse.read(spark, data_dir))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer segment and day of week."""
    return revenue.weekday_revenue(Warehouse.read(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with period labels for charting."""
    return trends.monthly_trend(Warehouse.read(spark, data_dir))


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact month-over-month revenue growth for the full sales history."""
    return trends.mom_growth(Warehouse.read(spark, data_dir))


def mom_report(
    spark: SparkSession, data_dir: str, start_year: int = GROWTH_START_YEAR
) -> DataFrame:
    """Return the growth export from ``start_year`` onwards, with null revenue and growth as 0."""
    return trends.mom_report(
        trends.mom_growth(Warehouse.read(spark, data_dir), start_year)
    )


def seasonality(
    spark: SparkSession, data_dir: str, start_year: int = GROWTH_START_YEAR
) -> DataFrame:
    """Return mean revenue and median growth per calendar month."""
    return trends.seasonality(mom_report(spark, data_dir, start_year))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and its running total."""
    return trends.cumulative_revenue(Warehouse.read(spark, data_dir))


def product_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth per product."""
    return trends.product_mom_growth(Warehouse.read(spark, data_dir))


def state_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth in quarterly revenue per state."""
    return trends.state_yoy_growth(Warehouse.read(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, lines and orders by year, region, segment and category, with all subtotals."""
    return orders.revenue_cube(Warehouse.read(spark, data_dir))


def order_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and order value statistics per month and customer segment."""
    return orders.order_value_summary(Warehouse.read(spark, data_dir))


def chart_bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled bars of the category and region charts."""
    return charts.bar_labels(Warehouse.read(spark, data_dir))


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs frequently bought together, with confidence and lift."""
    return baskets.product_pairs(Warehouse.read(spark, data_dir), min_orders)


def chart_data(
    spark: SparkSession, data_dir: str, start_year: int = GROWTH_START_YEAR
) -> DataFrame:
    """Return the data for all six standard charts in one table."""
    return charts.chart_points(Warehouse.read(spark, data_dir), start_year)


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and estimated distinct buyers and orders per month and category."""
    return estimates.monthly_buyers(Warehouse.read(spark, data_dir))


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over the trailing 30, 90 and 365 days for each trading day."""
    return estimates.rolling_active_customers(Warehouse.read(spark, data_dir))


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile line amounts per sub-category."""
    return estimates.line_value_quantiles(Warehouse.read(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with at least 0.5% of a year's lines, with estimated counts."""
    return estimates.frequent_products(Warehouse.read(spark, data_dir))
