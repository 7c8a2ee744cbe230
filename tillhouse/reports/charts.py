"""Data for the six standard charts, as tidy tables for any plotting or BI tool.

Each chart has only one point per category, region, segment, month or day, so an unpartitioned
window is sufficient to number the points.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, coalesce, col, inline, lit, row_number, struct

from tillhouse.customers import rfm
from tillhouse.execution import run_concurrently
from tillhouse.functions.labels import currency_label, orders_label
from tillhouse.functions.money import zero_if_null
from tillhouse.functions.ordering import order_by_measure_desc, position_in_list
from tillhouse.reports import trends
from tillhouse.warehouse.star import Warehouse

CHARTS = ("category", "monthly", "region", "seasonal_growth", "cumulative", "segments")


def bar_labels(warehouse: Warehouse) -> DataFrame:
    """Return the labelled bars of the category and region charts, by descending revenue."""
    region_bars = _build_bars(warehouse, "region").withColumn("count_label", lit(None))
    return (
        _build_bars(warehouse, "category")
        .unionByName(region_bars)
        .orderBy("chart", "position")
    )


def chart_points(warehouse: Warehouse, start_year: int | None = None) -> DataFrame:
    """Return the points of all charts in display order: ``chart, series, position, x, y, label``.

    ``label`` is the text displayed on a bar, or null for unlabelled charts. The seasonal chart
    covers ``start_year`` onwards.
    """
    scans = warehouse.with_stored_totals, partial(
        rfm.rfm_scores, rfm.rfm_metrics(warehouse)
    )
    warehouse, scores = run_concurrently(warehouse.facts.sparkSession, scans)
    growth = trends.mom_report(trends.mom_growth(warehouse, start_year))
    segments = rfm.assign_rfm_segments(scores)
    revenue_series = _series_struct(
        "revenue", "revenue", currency_label(zero_if_null("revenue"))
    )
    charts = [
        _build_points(
            warehouse.totals_by("category"),
            x="category",
            order=order_by_measure_desc("revenue", "category"),
            series=[
                revenue_series,
                _series_struct("orders", "line_count", orders_label("line_count")),
            ],
        ),
        _build_points(
            trends.monthly_trend(warehouse),
            x="period",
            order=list(trends.MONTH),
            series=[_series_struct("revenue", "monthly_revenue")],
        ),
        _build_points(
            warehouse.totals_by("region"),
            x="region",
            order=order_by_measure_desc("revenue", "region"),
            series=[revenue_series],
        ),
        _build_points(
            trends.seasonality(growth),
            x="monthname",
            order=["monthofyear", "monthname"],
            series=[
                _series_struct("mean_revenue", "revenue"),
                _series_struct("median_growth_pct", "mom_growth_pct"),
            ],
        ),
        _build_points(
            trends.cumulative_revenue(warehouse),
            x="fulldate",
            order=["fulldate"],
            series=[_series_struct("cumulative_revenue", "cumulative_revenue")],
        ),
        _build_points(
            rfm.count_customers_by_segment(segments),
            x="segment",
            order=["position"],
            series=[
                _series_struct("customers", "customer_count", col("customer_count"))
            ],
        ),
    ]
    named_charts = (
        points.select(lit(name).alias("chart"), "*")
        for name, points in zip(CHARTS, charts)
    )
    display_order = position_in_list(CHARTS, "chart"), "position", "series"
    return reduce(DataFrame.unionByName, named_charts).orderBy(*display_order)


def _build_bars(warehouse: Warehouse, attribute: str) -> DataFrame:
    return warehouse.totals_by(attribute).select(
        lit(attribute).alias("chart"),
        row_number()
        .over(Window.orderBy(order_by_measure_desc("revenue", attribute)))
        .alias("position"),
        col(attribute).alias("name"),
        zero_if_null("revenue").cast("double").alias("revenue"),
        currency_label(zero_if_null("revenue")).alias("revenue_label"),
        orders_label("line_count").alias("count_label"),
    )


def _series_struct(name: str, measure: str, label: Column | None = None) -> Column:
    return struct(
        lit(name).alias("series"),
        coalesce(col(measure).cast("double"), lit(0.0)).alias("y"),
        lit(label).cast("string").alias("label"),
    )


def _build_points(
    df: DataFrame, x: str, order: list, series: list[Column]
) -> DataFrame:
    return (
        df.withColumn("position", row_number().over(Window.orderBy(*order)))
        .select("position", col(x).cast("string").alias("x"), inline(array(*series)))
        .select("series", "position", "x", "y", "label")
    )
