"""End-to-end jobs exposed as named queries over a data directory.

Each query runs its job in a scratch directory and returns a DataFrame describing the result.
"""

from datetime import date
from functools import reduce
from itertools import pairwise
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import total, sum_or_zero
from tillhouse.periods import (
    EXTRACT_CLOSE,
    GROWTH_START_YEAR,
    STRICT_LOADS_START,
    WAREHOUSE_CLOSE,
)
from tillhouse.plans import analysis, load
from tillhouse.plans.flat_export import export_flat_sales, read_flat_sales
from tillhouse.plans.forecast import run_forecast
from tillhouse.plans.refresh import RefreshSettings, run_refresh
from tillhouse.plans.replay import QuarantineGate
from tillhouse.quality.validation import screen
from tillhouse.schemas import TOTAL
from tillhouse.sources.inputs import (
    input_paths,
    read_extract,
    read_input,
    split_into_yearly_batches,
)
from tillhouse.sources.scratch import materialise, create_scratch_folder
from tillhouse.warehouse.saved import SavedWarehouse, table_summary
from tillhouse.warehouse.star import Warehouse
from tillhouse.warehouse.views import publish_views


def extract_load_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract, export the five load reports and return them as one DataFrame."""
    scratch_dir = create_scratch_folder(spark)
    store = SavedWarehouse(spark, f"{scratch_dir}/warehouse")
    reports = load.run_load(
        screen(read_extract(spark, data_dir)), store, f"{scratch_dir}/reports"
    )
    return load.build_report_overview(reports)


def warehouse_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully reload the warehouse from the extract and return row counts before and after."""
    store = _copy_warehouse(spark, data_dir)
    extract = screen(read_extract(spark, data_dir))
    counts_before = table_summary(store.read()).select("table_name", "row_count")
    counts_before = materialise(counts_before.toDF("table_name", "rows_before"))
    load.full_load(extract, store, allow_empty=True)
    return counts_before.join(load.audit_load(extract, store), "table_name", "right")


def incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the extract to the existing warehouse in yearly batches and return monthly totals."""
    store = _copy_warehouse(spark, data_dir)
    for batch, batch_df in split_into_yearly_batches(
        read_extract(spark, data_dir)
    ).items():
        load.incremental_load(screen(batch_df), store, batch)
    return (
        store.read()
        .facts_with("fulldate")
        .groupBy(month_start("fulldate").alias("period_start"))
        .agg(
            count("*").alias("line_count"),
            total("totalsales").alias("revenue"),
            count_distinct("customerkey").alias("customers"),
            count_distinct("productkey").alias("products"),
        )
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, strict_from: date = STRICT_LOADS_START
) -> DataFrame:
    """Append the extract to the existing warehouse, then replay its repairs in three batches.

    Returns daily fact counts before and after the replay. Quarantined rows are counted under a
    null date.
    """
    store = _copy_warehouse(spark, data_dir)
    gate = QuarantineGate(store, strict_from)

    def get_daily_totals(is_after: bool) -> DataFrame:
        facts = store.read().facts_with("fulldate")
        loaded = facts.groupBy("fulldate").agg(
            count("*"), total("totalsales"), lit(is_after)
        )
        quarantined = gate.held().agg(lit(None), count("*"), lit(None), lit(is_after))
        return loaded.union(quarantined).toDF("fulldate", "lines", "sum", "after")

    gate.load(read_extract(spark, data_dir), "extract")
    totals_before = materialise(get_daily_totals(is_after=False))
    repairs = read_input(spark, data_dir, "sales_repairs")
    repair_id = col("repair_id")
    bounds = [-inf, *repairs.approxQuantile("repair_id", [1 / 3, 2 / 3], 0.01), inf]
    for batch_id, (low, high) in enumerate(pairwise(bounds)):
        gate.replay(
            repairs.filter((repair_id > low) & (repair_id <= high)),
            f"repairs-{batch_id}",
        )
    return (
        totals_before.union(get_daily_totals(is_after=True))
        .groupBy("fulldate")
        .agg(
            expr("sum(if(after, 0, lines))").alias("lines_before"),
            expr("sum(if(after, lines, 0))").alias("lines_after"),
            total(when(col("after"), col("sum"))).alias("revenue"),
        )
    )


def load_and_chart_export(
    spark: SparkSession, data_dir: str, database: str = "tillhouse_scratch_charts"
) -> DataFrame:
    """Load the extract, analyse the saved tables and return each exported chart's main series."""
    scratch_dir = create_scratch_folder(spark)
    warehouse_dir = f"{scratch_dir}/warehouse"
    out_dir = f"{scratch_dir}/analysis"
    load.full_load(
        screen(read_extract(spark, data_dir)), SavedWarehouse(spark, warehouse_dir)
    )
    store = SavedWarehouse.existing(spark, warehouse_dir)
    analysis.analyse_saved_warehouse(
        store, database, out_dir, GROWTH_START_YEAR, EXTRACT_CLOSE
    )

    chart_name_mapping = {
        "seasonal_growth": "mom_growth",
        "cumulative": "cumulative_revenue",
        "segments": "rfm_segments",
    }
    points = analysis.read_charts(spark, out_dir).replace(
        chart_name_mapping, subset="chart"
    )
    return points.filter("series NOT IN ('orders', 'median_growth_pct')").select(
        "chart", "x", "y"
    )


def analysis_export(
    spark: SparkSession,
    data_dir: str,
    as_of: date = WAREHOUSE_CLOSE,
    database: str = "tillhouse_scratch_analysis",
) -> DataFrame:
    """Export the six analysis reports and return the row count and revenue read back from each."""
    out_dir = create_scratch_folder(spark)
    publish_views(spark, database, input_paths(data_dir), GROWTH_START_YEAR)
    analysis.run_analysis(Warehouse.read(spark, data_dir), database, out_dir, as_of)

    revenue_columns = {
        "report_revenue_by_category": "total_revenue",
        "report_by_region": "total_revenue",
        "report_monthly_trend": "monthly_revenue",
        "report_mom_revenue": "revenue",
        "report_cumulative_revenue": "daily_revenue",
        "report_rfm_segments": "monetary",
    }
    report_totals = (
        analysis.read_report(spark, out_dir, report).agg(
            lit(report).alias("report"),
            count("*").alias("row_count"),
            sum_or_zero(col(revenue_column).cast(TOTAL))
            .cast("double")
            .alias("total_revenue"),
        )
        for report, revenue_column in revenue_columns.items()
    )
    return reduce(DataFrame.unionByName, report_totals)


def flat_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the denormalised sales facts as CSV and return the rows read back from the export."""
    out_dir = create_scratch_folder(spark)
    export_flat_sales(Warehouse.read(spark, data_dir), out_dir)
    return read_flat_sales(spark, out_dir)


def forecast_workflow(
    spark: SparkSession, data_dir: str, cutoff: date = WAREHOUSE_CLOSE
) -> DataFrame:
    """Export next year's forecast by region and category and return it with a holdout backtest."""
    return run_forecast(
        Warehouse.read(spark, data_dir), create_scratch_folder(spark), cutoff
    )


def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = EXTRACT_CLOSE,
    database: str = "tillhouse_scratch_refresh",
) -> DataFrame:
    """Run the full refresh on the extract and summarise the exported RFM report by segment."""
    settings = RefreshSettings(
        create_scratch_folder(spark), database, as_of, GROWTH_START_YEAR
    )
    run_refresh(
        spark,
        lambda: screen(read_extract(spark, data_dir)),
        settings,
        as_of.isoformat(),
    )
    return (
        analysis.read_report(spark, settings.analysis_reports, "report_rfm_segments")
        .groupBy("segment_label")
        .agg(
            count("*").alias("customer_count"),
            F.sum("frequency").alias("line_count"),
            total("monetary").alias("revenue"),
        )
    )


def _copy_warehouse(spark: SparkSession, data_dir: str) -> SavedWarehouse:
    store = SavedWarehouse(spark, create_scratch_folder(spark))
    store.replace(Warehouse.read(spark, data_dir))
    return store
