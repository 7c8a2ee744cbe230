"""Customer location history (SCD Type 2). The customer dimension keeps only the first location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, min_by, struct

from tillhouse.functions.money import total, sum_or_zero


def build_location_history(lines: DataFrame) -> DataFrame:
    """Return one row per customer and continuous period at one location, with its revenue.

    Each day uses the location of its first line. ``valid_to`` is the start of the next version,
    or null for the current one. Lines are aggregated by day first, so the number of dates bounds
    the size of each window partition.
    """
    daily_locations = (
        lines.filter(col("customer_id").isNotNull())
        .groupBy(col("customer_id").alias("customerid"), "order_date")
        .agg(
            min_by(struct("region", "state", "city"), "row_id").alias("location"),
            total("sales").alias("revenue"),
        )
    )
    customer_window = Window.partitionBy("customerid").orderBy("order_date")
    versions = (
        daily_locations.withColumn(
            "moved", ~col("location").eqNullSafe(lag("location").over(customer_window))
        )
        .withColumn("version", count_if("moved").over(customer_window).cast("int"))
        .groupBy("customerid", "version", "location")
        .agg(
            F.min("order_date").alias("valid_from"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("customerid").orderBy("version")
    )
    return versions.select(
        "customerid",
        "version",
        "location.*",
        "valid_from",
        valid_to.alias("valid_to"),
        "revenue",
    )
