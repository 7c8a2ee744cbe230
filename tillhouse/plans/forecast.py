"""Forecast job: prepare the series, backtest on a holdout year and export next year's forecast."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.forecasting.series import prepare_series
from tillhouse.forecasting.top_down import monthly_forecast
from tillhouse.functions.dates import shift_months
from tillhouse.sources.csv_reports import write_csv
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.tables import Table
from tillhouse.warehouse.star import Warehouse

SERIES_KEY = ("region", "category")
FORECAST_FILE = "forecast_output"


def run_forecast(
    warehouse: Warehouse, out_dir: str, cutoff: date | None = None, horizon: int = 12
) -> DataFrame:
    """Forecast monthly revenue per region and category, and export it as CSV.

    Returns two runs, identified by ``cutoff``: the exported forecast, and a backtest that starts
    one horizon earlier and includes the ``actual`` revenue.

    Args:
        out_dir: output directory for the ``monthly_series`` and ``forecast_runs`` tables and CSV.
        cutoff: the first month to forecast; defaults to the one after the last completed month with
            sales. Training excludes sales on or after the cutoff, including mistyped future dates.
    """
    sales_df = warehouse.facts_with("fulldate", *SERIES_KEY)
    spark = sales_df.sparkSession
    with scratch_scope(spark):
        prepared_df = prepare_series(
            sales_df, SERIES_KEY, until=cutoff or date.today().replace(day=1)
        )
        series_df = _write_and_read_back(prepared_df, f"{out_dir}/monthly_series")
    cutoff = cutoff or _get_next_month(series_df)

    def forecast_from(start: date) -> DataFrame:
        forecast_df = monthly_forecast(
            series_df, SERIES_KEY, "category", start, horizon
        )
        return forecast_df.select(lit(start).alias("cutoff"), "*")

    backtest_df = forecast_from(shift_months(cutoff, -horizon))
    future_df = forecast_from(cutoff).drop("actual")
    runs_df = _write_and_read_back(
        backtest_df.unionByName(future_df, allowMissingColumns=True),
        f"{out_dir}/forecast_runs",
    )
    export_df = runs_df.filter(col("cutoff") == cutoff).select(future_df.columns)
    write_csv(export_df.orderBy(*SERIES_KEY, "step"), f"{out_dir}/{FORECAST_FILE}")
    return runs_df


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def _get_next_month(series_df: DataFrame) -> date:
    last_month = series_df.agg(F.max("period_start")).first()[0]
    return shift_months(last_month, 1) if last_month else date.today().replace(day=1)
