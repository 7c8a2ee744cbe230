"""Approximate reports using sketches, which shuffle a few KB per group, not every distinct value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_date,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import total
from tillhouse.functions.sketches import distinct_estimate, distinct_sketch
from tillhouse.warehouse.star import Warehouse

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# With this many counters, the error in a product's count is below 0.03% of all lines.
_TRACKED_PRODUCTS = 10_000


def monthly_buyers(warehouse: Warehouse) -> DataFrame:
    """Return exact lines and revenue, and estimated buyers and orders, per month and category."""
    return (
        warehouse.facts_with("fulldate", "category")
        .groupBy(month_start("fulldate").alias("period_start"), "category")
        .agg(
            count("*").alias("line_count"),
            total("totalsales").alias("revenue"),
            distinct_estimate("customerkey").alias("buyers"),
            distinct_estimate("orderid").alias("order_count"),
        )
    )


def rolling_active_customers(
    warehouse: Warehouse, spans: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Estimate distinct buyers per trading day over trailing windows of ``spans`` calendar days.

    Merging a year of daily sketches for each day would be quadratic. Instead, the calendar is
    partitioned into blocks of the window length. Each window is then a suffix of one block plus a
    prefix of the next, computed by backward and forward cumulative unions within each block.
    """
    daily_sketches = (
        warehouse.facts_with("fulldate")
        .groupBy("fulldate")
        .agg(distinct_sketch("customerkey").alias("sketch"))
    )
    scan_specs = array(
        *(
            struct(lit(span).alias("span"), lit(direction).alias("direction"))
            for span in spans
            for direction in (1, -1)
        )
    )
    day, span = unix_date("fulldate"), col("span")
    sketches = daily_sketches.select(inline(scan_specs), day.alias("day"), "sketch")
    # Probe the forward scan on each trailing window's last day and the backward scan on its first.
    probe_rows = (
        warehouse.table("dimdate")
        .select(inline(scan_specs), "fulldate")
        .withColumn("day", when(col("direction") == 1, day).otherwise(day - span + 1))
    )
    block_window = Window.partitionBy(
        span, "direction", floor(col("day") / span)
    ).orderBy(col("day") * col("direction"))

    def estimate_active_customers(span_days: int) -> Column:
        merged_sketch = hll_union_agg(when(span == span_days, col("half")))
        return hll_sketch_estimate(merged_sketch).alias(f"active_{span_days}d")

    # A union with no inputs returns an empty sketch of a different size, so use null instead.
    partial_sketch = when(
        count("sketch").over(block_window) > 0,
        hll_union_agg("sketch").over(block_window),
    )
    return (
        sketches.unionByName(probe_rows, allowMissingColumns=True)
        .withColumn("half", partial_sketch)
        .filter(col("fulldate").isNotNull())
        .groupBy("fulldate")
        .agg(*map(estimate_active_customers, spans))
    )


def line_value_quantiles(warehouse: Warehouse) -> DataFrame:
    """Return min, max and approximate quantiles of line amounts per category and sub-category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "totalsales", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        warehouse.facts_with("category", "subcategory")
        .filter(col("totalsales").isNotNull())
        .groupBy("category", "subcategory")
        .agg(
            count("*").alias("line_count"),
            F.min("totalsales").alias("min_value"),
            F.max("totalsales").alias("max_value"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def frequent_products(warehouse: Warehouse, min_share: float = 0.005) -> DataFrame:
    """Return products with at least ``min_share`` of a year's lines, with estimated counts.

    Estimates are compared against 90% of ``min_share`` to avoid false negatives.
    """
    threshold = 0.9 * min_share
    candidates = expr(
        f"approx_top_k(productkey, {int(1 / threshold) + 1}, {_TRACKED_PRODUCTS})"
    )
    return (
        warehouse.facts_with("year")
        .filter(col("productkey").isNotNull())
        .groupBy("year")
        .agg(count("*").alias("year_lines"), candidates.alias("candidates"))
        .select(
            "year",
            "year_lines",
            inline("candidates").alias("productkey", "line_estimate"),
        )
        .filter(col("line_estimate") >= threshold * col("year_lines"))
        .select("year", "productkey", "year_lines", "line_estimate")
    )
