"""Revenue time series and growth reports.

The calendar is sparse and periods without facts have no row, so "previous" means the previous row
unless a report states otherwise. Windows run over daily or monthly aggregates, so their size is
bounded by the calendar regardless of the number of fact rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, median

from tillhouse.functions.dates import month_start
from tillhouse.functions.labels import period_label
from tillhouse.functions.money import to_zero_filled_floats, growth_pct, total
from tillhouse.schemas import TOTAL
from tillhouse.warehouse.star import Warehouse

MONTH = ("year", "monthofyear", "monthname")


def monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Return exact revenue per month, in chronological order."""
    monthly_totals = warehouse.totals_by(*MONTH)
    return monthly_totals.select(
        *MONTH, col("revenue").alias("monthly_revenue")
    ).orderBy(*MONTH)


def monthly_trend(warehouse: Warehouse) -> DataFrame:
    """Return monthly revenue as floats for charting, with nulls as 0 and a ``period`` label."""
    return (
        monthly_revenue(warehouse)
        .withColumns(to_zero_filled_floats("monthly_revenue"))
        .withColumn("period", period_label("year", "monthofyear"))
    )


def mom_growth(warehouse: Warehouse, start_year: int | None = None) -> DataFrame:
    """Compute month-over-month growth after filtering out years before ``start_year``."""
    monthly_totals = warehouse.totals_by(*MONTH).select(*MONTH, "revenue")
    if start_year is not None:
        monthly_totals = monthly_totals.filter(col("year") >= start_year)
    return (
        monthly_totals.withColumn(
            "prev_month_revenue", lag("revenue").over(Window.orderBy(*MONTH))
        )
        .withColumn("mom_growth_pct", growth_pct("revenue", "prev_month_revenue"))
        .orderBy(*MONTH)
    )


def mom_report(growth: DataFrame) -> DataFrame:
    """Cast growth measures to floats for export, filling null revenue and growth with 0."""
    return (
        growth.withColumns(to_zero_filled_floats("revenue", "mom_growth_pct"))
        .withColumn("prev_month_revenue", col("prev_month_revenue").cast("double"))
        .orderBy(*MONTH)
    )


def seasonality(report: DataFrame) -> DataFrame:
    """Return mean revenue and median growth per calendar month from a :func:`mom_report`.

    The median includes null growth values that the report filled with 0.
    """
    return (
        report.groupBy("monthofyear", "monthname")
        .agg(
            avg("revenue").alias("revenue"),
            median("mom_growth_pct").alias("mom_growth_pct"),
        )
        .orderBy("monthofyear", "monthname")
    )


def with_cumulative_revenue(daily_totals: DataFrame) -> DataFrame:
    """Add the running total of ``daily_revenue``, which is null until the first non-null value."""
    running_total = F.sum("daily_revenue").over(Window.orderBy("fulldate"))
    return daily_totals.withColumn("cumulative_revenue", running_total.cast(TOTAL))


def cumulative_revenue(warehouse: Warehouse) -> DataFrame:
    """Return daily revenue and its running total over the full history."""
    daily_totals = warehouse.totals_by("fulldate").selectExpr(
        "fulldate", "revenue AS daily_revenue"
    )
    return with_cumulative_revenue(daily_totals).orderBy("fulldate")


def product_mom_growth(warehouse: Warehouse) -> DataFrame:
    """Compute each product's revenue growth relative to its previous month with sales."""
    product_window = Window.partitionBy("productkey").orderBy("period_start")
    return (
        warehouse.facts_with("fulldate")
        .filter(col("productkey").isNotNull())
        .groupBy("productkey", month_start("fulldate").alias("period_start"))
        .agg(total("totalsales").alias("revenue"))
        .withColumn("prev_period_start", lag("period_start").over(product_window))
        .withColumn("prev_revenue", lag("revenue").over(product_window))
        .withColumn("growth_pct", growth_pct("revenue", "prev_revenue"))
    )


def state_yoy_growth(warehouse: Warehouse) -> DataFrame:
    """Compare each state's quarterly revenue with the same quarter of the prior calendar year."""
    prior_year_window = (
        Window.partitionBy("region", "state", "quarter")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return (
        warehouse.facts_with("region", "state", "year", "quarter")
        .groupBy("region", "state", "year", "quarter")
        .agg(total("totalsales").alias("revenue"))
        .withColumn("prior_revenue", F.max("revenue").over(prior_year_window))
        .withColumn("yoy_growth_pct", growth_pct("revenue", "prior_revenue"))
    )
