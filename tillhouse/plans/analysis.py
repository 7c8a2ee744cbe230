"""Analysis job: build six reports and chart data from the warehouse and its published views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.customers import rfm
from tillhouse.functions.money import to_zero_filled_floats
from tillhouse.reports import charts, revenue, trends
from tillhouse.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, TOTAL, make_schema
from tillhouse.sources.csv_reports import export_reports, read_csv
from tillhouse.sources.files import list_replaceable_names
from tillhouse.sources.scratch import scratch_scope
from tillhouse.warehouse import views
from tillhouse.warehouse.saved import SavedWarehouse
from tillhouse.warehouse.star import Warehouse

CHART_FOLDER = "chart_data"
_CHART_POINTS_SCHEMA = make_schema(
    chart=TEXT, series=TEXT, position=INT, x=TEXT, y=DOUBLE, label=TEXT
)
_MONTH_SCHEMA = make_schema(year=INT, monthofyear=INT, monthname=TEXT)
REPORT_SCHEMAS = {
    "report_revenue_by_category": make_schema(
        category=TEXT, total_revenue=DOUBLE, total_orders=DOUBLE
    ),
    "report_by_region": make_schema(region=TEXT, total_revenue=DOUBLE),
    "report_monthly_trend": make_schema(
        _MONTH_SCHEMA, monthly_revenue=DOUBLE, period=TEXT
    ),
    "report_mom_revenue": make_schema(
        _MONTH_SCHEMA, revenue=DOUBLE, prev_month_revenue=DOUBLE, mom_growth_pct=DOUBLE
    ),
    "report_cumulative_revenue": make_schema(
        fulldate=DATE, daily_revenue=DOUBLE, cumulative_revenue=DOUBLE
    ),
    "report_rfm_segments": make_schema(
        customerkey=BIGINT,
        last_purchase=DATE,
        frequency=BIGINT,
        monetary=TOTAL,
        recency_days=INT,
        **dict.fromkeys(rfm.SCORE_SORT_KEYS, INT),
        rfm_segment=TEXT,
        segment_label=TEXT,
    ),
}


def analysis_reports(
    warehouse: Warehouse, database: str, as_of: date
) -> dict[str, DataFrame]:
    """Return the analysis reports keyed by file name, with charted measures as zero-filled floats.

    Growth, cumulative revenue and RFM scores come from the views published in ``database``.
    Recency is measured from ``as_of``, which shifts all customers equally and so affects no scores.
    """
    spark = warehouse.facts.sparkSession
    warehouse = warehouse.with_stored_totals()
    growth_df = views.read_view(spark, database, views.MOM_REVENUE)
    cumulative_df = views.read_view(spark, database, views.CUMULATIVE_REVENUE)
    rfm_df = rfm.with_recency(
        views.read_view(spark, database, views.RFM_SEGMENTS), as_of
    )
    categories_df = revenue.revenue_by_category(warehouse).drop("total_profit")
    regions_df = revenue.revenue_by_region(warehouse).drop("total_orders")
    return {
        "report_revenue_by_category": categories_df.withColumns(
            to_zero_filled_floats("total_revenue", "total_orders")
        ),
        "report_by_region": regions_df.withColumns(
            to_zero_filled_floats("total_revenue")
        ),
        "report_monthly_trend": trends.monthly_trend(warehouse),
        "report_mom_revenue": trends.mom_report(growth_df),
        "report_cumulative_revenue": cumulative_df.withColumns(
            to_zero_filled_floats("daily_revenue", "cumulative_revenue")
        ).orderBy("fulldate"),
        "report_rfm_segments": rfm.sort_by_spend(rfm.assign_rfm_segments(rfm_df)),
    }


def run_analysis(
    warehouse: Warehouse, database: str, out_dir: str, as_of: date | None = None
) -> dict[str, int]:
    """Export the six analysis reports as CSV for an as-of date and return their row counts."""
    return export_reports(
        analysis_reports(warehouse, database, as_of or date.today()), out_dir
    )


def analyse_saved_warehouse(
    store: SavedWarehouse,
    database: str,
    out_dir: str,
    start_year: int | None = None,
    as_of: date | None = None,
) -> dict[str, int]:
    """Run the post-load steps: publish the views, then export six reports and data for six charts.

    Chart points are written in display order as JSON Lines, which unlike CSV distinguishes a null
    name from an empty string. Returns the reports' row counts.
    """
    views.publish_views(store.spark, database, store.paths, start_year)
    with scratch_scope(store.spark):
        warehouse = store.read().with_stored_totals()
        chart_dir = f"{out_dir}/{CHART_FOLDER}"
        list_replaceable_names(store.spark, chart_dir, ("part-",))
        points_df = charts.chart_points(warehouse, start_year)
        points_df.write.json(chart_dir, mode="overwrite", ignoreNullFields=False)
        return run_analysis(warehouse, database, out_dir, as_of)


def read_charts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the exported chart points from JSON."""
    return spark.read.json(
        f"{out_dir}/{CHART_FOLDER}", _CHART_POINTS_SCHEMA, mode="FAILFAST"
    )


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read an exported analysis report from CSV."""
    return read_csv(spark, f"{out_dir}/{name}", REPORT_SCHEMAS[name])
