"""RFM segment history, migration and category revenue reports, all scored with 4 as best."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    lead,
    lit,
    size,
    when,
)

from tillhouse.customers.rfm import (
    purchase_aggregates,
    rfm_scores,
    assign_rfm_segments,
    with_recency,
)
from tillhouse.functions.dates import quarter_end
from tillhouse.functions.money import zero_if_null, share_pct, total, sum_or_zero
from tillhouse.operators.lookup import join_lookups
from tillhouse.schemas import TOTAL
from tillhouse.sources.scratch import materialise
from tillhouse.warehouse.star import Warehouse


def segments_as_of(warehouse: Warehouse, as_of_dates: list[date]) -> DataFrame:
    """Return an end-of-day snapshot of customer segments for each date, identified by ``as_of``.

    The facts are scanned once and aggregated by customer and interval between snapshot dates.
    Running totals over those intervals then give each customer's metrics at every later snapshot.
    """
    date_array = lit(sorted(as_of_dates)).cast("array<date>")
    interval_idx = size(F.filter(date_array, lambda as_of: as_of < col("fulldate")))
    dates = warehouse.table("dimdate").select(
        "datekey", "fulldate", interval_idx.alias("stretch")
    )
    dates_in_range = dates.filter(col("stretch") < len(as_of_dates))
    purchases = (
        join_lookups(
            warehouse.facts, {"datekey": dates_in_range}, "inner", calendars=["datekey"]
        )
        .groupBy("customerkey", "stretch")
        .agg(*purchase_aggregates())
    )
    window = Window.partitionBy("customerkey").orderBy("stretch")
    running_totals = purchases.select(
        "customerkey",
        "last_purchase",
        F.sum("frequency").over(window).alias("frequency"),
        F.sum("monetary").over(window).cast(TOTAL).alias("monetary"),
        "stretch",
        (lead("stretch", default=len(as_of_dates)).over(window) - col("stretch")).alias(
            "lasts"
        ),
    )
    metrics = (
        running_totals.withColumn(
            "as_of", explode(F.slice(date_array, col("stretch") + 1, "lasts"))
        )
        .withColumn("recency_days", datediff("as_of", "last_purchase"))
        .drop("stretch", "lasts")
    )
    return assign_rfm_segments(rfm_scores(metrics, best_is_high=True, by=["as_of"]))


def segment_history(warehouse: Warehouse) -> DataFrame:
    """Return each segment's size and lifetime spend at the end of every quarter with sales."""
    quarters = (
        warehouse.totals_by("fulldate").select(quarter_end("fulldate")).distinct()
    )
    # Safe to collect: at most four rows per year.
    quarter_ends = [row[0] for row in quarters.collect()]
    return (
        segments_as_of(warehouse, quarter_ends)
        .groupBy(col("as_of").alias("quarter_end"), "segment_label")
        .agg(
            count("*").alias("customer_count"),
            sum_or_zero("monetary").alias("monetary"),
        )
    )


def segment_migration(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    """Count segment transitions between ``start`` (inclusive) and ``end`` (exclusive).

    ``revenue`` is what the customers in each transition spent during the period. Customers with
    no earlier purchases have ``New`` as their ``from_segment``.
    """
    before = start - timedelta(days=1)
    after = end - timedelta(days=1)

    def get_value_as_of(as_of: date, column: str) -> Column:
        return F.max(when(col("as_of") == as_of, col(column)))

    return (
        segments_as_of(warehouse, [before, after])
        .groupBy("customerkey")
        .agg(
            coalesce(get_value_as_of(before, "segment_label"), lit("New")).alias(
                "from_segment"
            ),
            get_value_as_of(after, "segment_label").alias("to_segment"),
            (
                get_value_as_of(after, "monetary")
                - zero_if_null(get_value_as_of(before, "monetary"))
            ).alias("spent"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customer_count"), sum_or_zero("spent").alias("revenue"))
    )


def segment_category_revenue(warehouse: Warehouse) -> DataFrame:
    """Return buyer count, revenue and share of segment revenue by segment and category."""
    # Facts with no matching product count towards a customer's scores, but belong to no category.
    categories = warehouse.table("dimproduct").selectExpr(
        "productkey", "category", "true AS known"
    )
    category_spend = materialise(
        join_lookups(warehouse.facts_with("fulldate"), {"productkey": categories})
        .groupBy("customerkey", "category", "known")
        .agg(*purchase_aggregates())
    )
    metrics = category_spend.groupBy("customerkey").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        total("monetary").alias("monetary"),
    )
    segments = assign_rfm_segments(
        rfm_scores(with_recency(metrics), best_is_high=True)
    ).select(col("customerkey").alias("member"), "segment_label")
    segment_revenue = F.sum("revenue").over(Window.partitionBy("segment_label"))
    return (
        category_spend.filter("known")
        .join(segments, col("customerkey").eqNullSafe(col("member")))
        .groupBy("segment_label", "category")
        .agg(count("*").alias("buyers"), sum_or_zero("monetary").alias("revenue"))
        .withColumn("share_pct", share_pct(col("revenue"), segment_revenue))
    )
