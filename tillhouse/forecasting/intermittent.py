"""Croston's method for products with intermittent demand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    date_sub,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.forecasting.methods import exponential_smoothing_step
from tillhouse.forecasting.series import Grain


def intermittent_forecast(
    weekly_totals: DataFrame, by: Sequence[str], alpha: float = 0.1
) -> DataFrame:
    """Forecast weekly revenue as smoothed demand size divided by smoothed demand interval.

    Only weeks with positive revenue count as demand, and groups without any are omitted. The
    method only needs the intervals between those weeks, so the series is never gap-filled.

    Args:
        weekly_totals: output of ``aggregate_by_period`` at weekly grain.
        alpha: smoothing factor for both the size and the interval estimates.
    """
    week = col("period_start")
    demand_size = col("revenue").cast("double")
    demand_week = when(demand_size > 0, struct(week, demand_size.alias("size")))
    histories = weekly_totals.groupBy(*by).agg(
        date_sub(F.min(week), 7).alias("week_before"),
        sort_array(collect_list(demand_week)).alias("sales"),
    )
    demand_dates = col("sales.period_start")

    def compute_interval(week_start: Column, index: Column) -> Column:
        previous = coalesce(get("sales", index - 1)["period_start"], "week_before")
        return Grain.WEEK.apart(week_start, previous).cast("double")

    def smooth(values: Column) -> Column:
        return aggregate(
            values,
            lit(None).cast("double"),
            lambda estimate, value: coalesce(
                exponential_smoothing_step(estimate, value, alpha), value
            ),
        )

    return (
        histories.filter(size("sales") > 0)
        .select(
            *by,
            size("sales").alias("selling_weeks"),
            smooth(col("sales.size")).alias("sale_size"),
            smooth(transform(demand_dates, compute_interval)).alias("gap_weeks"),
        )
        .withColumn("weekly_forecast", col("sale_size") / col("gap_weeks"))
    )
