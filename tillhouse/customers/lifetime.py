"""Customer lifetime metrics: cohort retention and cumulative spend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, unix_date

from tillhouse.functions.dates import month_start, calendar_months_between
from tillhouse.functions.money import share_pct, total, sum_or_zero
from tillhouse.operators.running import approx_sort_position, with_running_totals
from tillhouse.schemas import TOTAL
from tillhouse.warehouse.star import Warehouse


def get_purchases(warehouse: Warehouse) -> DataFrame:
    """Return fact rows with a date and a customer key, including returns and null amounts."""
    return warehouse.facts_with("fulldate").filter(col("customerkey").isNotNull())


def cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Compute retention and revenue by first-purchase month and months since first purchase."""
    customer_months_df = (
        get_purchases(warehouse)
        .groupBy("customerkey", month_start("fulldate").alias("month"))
        .agg(total("totalsales").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customerkey"))
        )
    )
    cohorts_df = customer_months_df.groupBy(
        "cohort_month",
        calendar_months_between("month", "cohort_month").alias("months_since"),
    ).agg(count("*").alias("active_customers"), sum_or_zero("revenue").alias("revenue"))
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts_df.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        share_pct(col("active_customers"), cohort_size).alias("retention_pct"),
        "revenue",
    )


def compute_cumulative_spend(warehouse: Warehouse) -> DataFrame:
    """Number each customer's purchases and add cumulative spend and days since the previous one."""
    running_totals_df = with_running_totals(
        get_purchases(warehouse).select(
            "saleskey", "customerkey", "fulldate", "totalsales"
        ),
        by="customerkey",
        order_by=["fulldate", "saleskey"],
        position=approx_sort_position(unix_date("fulldate"), col("saleskey")),
        totals={"line_number": lit(1), "spend": coalesce("totalsales", lit(0))},
        previous="previous_date",
    )
    return running_totals_df.select(
        "saleskey",
        "customerkey",
        "fulldate",
        "line_number",
        col("spend").cast(TOTAL).alias("cumulative_spend"),
        datediff("fulldate", "previous_date").alias("days_since_previous"),
    )
