"""Reports that count distinct orders rather than order lines."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    count,
    grouping_id,
    lit,
    struct,
    xxhash64,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import total, sum_or_zero
from tillhouse.operators.grouping import aggregate_by_key
from tillhouse.operators.lookup import join_lookups
from tillhouse.operators.running import with_running_totals
from tillhouse.sources.scratch import materialise
from tillhouse.warehouse.star import Warehouse

CUBE_DIMENSIONS = ("year", "region", "segment", "category")


def revenue_cube(warehouse: Warehouse) -> DataFrame:
    """Build a cube of revenue, lines and distinct orders by year, region, segment and category.

    ``level`` is a grouping ID bitmask that distinguishes subtotal nulls from null values: it adds
    8 if year is rolled up, 4 for region, 2 for segment and 1 for category.
    """
    sums = total("revenue").alias("revenue"), F.sum("line_count").alias("line_count")
    lines = warehouse.facts_with(*CUBE_DIMENSIONS).withColumns(
        {"revenue": col("totalsales"), "line_count": lit(1)}
    )
    order_cells = aggregate_by_key(
        lines, ["orderid"], sums, CUBE_DIMENSIONS, source=warehouse.facts
    )
    # Distinct order counts are not additive across cells, and computing them per grouping set would
    # shuffle every order sixteen times. Orders spanning the same cells contribute equally to every
    # subtotal's count, so build the cube from the few distinct cell sets (patterns) instead.
    pattern_totals = (
        order_cells.withColumn("pattern", _cell_set_fingerprint())
        .groupBy("pattern", *CUBE_DIMENSIONS)
        .agg(*sums, count("orderid").alias("orders"))
    )
    grouping_sets = (
        dims
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dims in combinations(CUBE_DIMENSIONS, size)
    )
    return (
        pattern_totals.groupingSets(
            [["pattern", *dims] for dims in grouping_sets], "pattern", *CUBE_DIMENSIONS
        )
        .agg(
            grouping_id().cast("int").alias("level"),
            *sums,
            F.max("orders").alias("orders")
        )
        .groupBy("level", *CUBE_DIMENSIONS)
        .agg(*sums, F.sum("orders").alias("order_count"))
    )


def _cell_set_fingerprint() -> Column:
    """Return a 128-bit hash of an order's set of cube cells. Expects one row per order and cell."""
    # Spark's hash skips nulls, so hash a null indicator for each dimension as well.
    hash_cols = [*CUBE_DIMENSIONS, *(col(dim).isNull() for dim in CUBE_DIMENSIONS)]
    xor_hashes = (bit_xor(xxhash64(lit(seed), *hash_cols)) for seed in (1, 2))
    order_window = Window.partitionBy(xxhash64("orderid"), "orderid")
    return struct(*(xor_hash.over(order_window) for xor_hash in xor_hashes))


def order_value_summary(warehouse: Warehouse) -> DataFrame:
    """Return order counts and mean, exact median and max value per month and customer segment.

    An order consists of the lines with the same order ID, customer and date.
    """
    has_order_id = col("orderid").isNotNull()
    lines = warehouse.facts_with("fulldate", "segment").filter(has_order_id)
    orders = aggregate_by_key(
        lines.withColumns({"value": col("totalsales"), "lines": lit(1)}),
        ["orderid"],
        sums=[sum_or_zero("value").alias("value"), F.sum("lines").alias("lines")],
        within=["customerkey", "fulldate", "segment"],
        source=warehouse.facts.filter(has_order_id),
    )
    group_key = struct(month_start("fulldate").alias("period_start"), "segment")
    histogram = materialise(
        orders.groupBy(group_key.alias("group"), "value").agg(
            count("*").alias("orders"),
            F.sum("lines").alias("lines"),
            total("value").alias("revenue"),
        )
    )
    summary = materialise(
        histogram.groupBy("group").agg(
            F.sum("orders").alias("order_count"),
            F.sum("lines").alias("line_count"),
            (F.sum("revenue").cast("double") / F.sum("orders")).alias("mean_value"),
            F.max("value").alias("max_value"),
        )
    )
    # Spark's median holds all of a group's values in memory. Avoid that by using the histogram's
    # cumulative counts to find the one or two middle values.
    cumulative_counts = with_running_totals(
        histogram,
        ["value"],
        col("value"),
        totals={"through": col("orders")},
        by="group",
    )
    is_median_bin = col("order_count").between(
        2 * (col("through") - col("orders")), 2 * col("through")
    )
    return (
        join_lookups(cumulative_counts, {"group": summary})
        .filter(is_median_bin)
        .groupBy(*summary.columns)
        .agg(avg("value").cast("double").alias("median_value"))
        .select(
            "group.*",
            "order_count",
            "line_count",
            "mean_value",
            "median_value",
            "max_value",
        )
    )
