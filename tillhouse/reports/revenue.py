"""Revenue breakdowns by customer and product attributes.

Strings are compared exactly and null keys form their own group. A group with only null amounts has
a null total, not 0, and sorts first. "Orders" in these reports are order lines; see ``orders`` for
distinct order counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, lit, when

from tillhouse.functions.money import share_pct, total, sum_or_zero
from tillhouse.functions.ordering import order_by_measure_desc
from tillhouse.operators.picking import top_k_per_group
from tillhouse.operators.running import approx_sort_position, with_running_totals
from tillhouse.schemas import TOTAL
from tillhouse.sources.scratch import materialise
from tillhouse.warehouse.star import Warehouse

CUSTOMER_LABELS = ("customername", "segment", "region")
PRODUCT_LABELS = ("productname", "category", "subcategory")


def revenue_by_category(
    warehouse: Warehouse, with_order_id_only: bool = False
) -> DataFrame:
    """Return revenue, profit and line count per category, by descending revenue.

    Args:
        with_order_id_only: exclude lines without an order ID from ``total_orders``.
    """
    count_col = "order_lines" if with_order_id_only else "line_count"
    return (
        warehouse.totals_by("category")
        .select("category", "revenue", "profit", count_col)
        .toDF("category", "total_revenue", "total_profit", "total_orders")
        .orderBy(order_by_measure_desc("total_revenue", "category"))
    )


def revenue_by_region(warehouse: Warehouse) -> DataFrame:
    """Return revenue and lines with an order ID per customer region, by descending revenue."""
    return (
        warehouse.totals_by("region")
        .select("region", "revenue", "order_lines")
        .toDF("region", "total_revenue", "total_orders")
        .orderBy(order_by_measure_desc("total_revenue", "region"))
    )


def top_customers(warehouse: Warehouse, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by spend, grouping accounts by name, segment and region."""
    spend = _revenue_by(warehouse, *CUSTOMER_LABELS, measure="total_spent")
    return spend.orderBy(order_by_measure_desc("total_spent", *CUSTOMER_LABELS)).limit(
        k
    )


def top_products(warehouse: Warehouse, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue, grouped by name, category and sub-category."""
    revenue = _revenue_by(warehouse, *PRODUCT_LABELS)
    return revenue.orderBy(
        order_by_measure_desc("total_revenue", *PRODUCT_LABELS)
    ).limit(k)


def top_products_by_region(warehouse: Warehouse, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue for each region and year."""
    revenue_by_key = (
        warehouse.facts_with("region", "year")
        .filter(col("totalsales").isNotNull())
        .groupBy("region", "year", "productkey")
        .agg(total("totalsales").alias("revenue"))
    )
    # Product names can be long, so join them after aggregating rather than to every fact row.
    revenue_by_product = (
        revenue_by_key.join(warehouse.table("dimproduct"), "productkey")
        .groupBy("region", "year", *PRODUCT_LABELS)
        .agg(total("revenue").alias("total_revenue"))
    )
    sort_order = order_by_measure_desc("total_revenue", *PRODUCT_LABELS)
    return top_k_per_group(
        revenue_by_product, ["region", "year"], sort_order, k
    ).select("region", "year", "position", *PRODUCT_LABELS, "total_revenue")


def category_contribution(warehouse: Warehouse) -> DataFrame:
    """Return the share of total revenue per category and sub-category."""
    return _with_revenue_share(_revenue_by(warehouse, "category", "subcategory"))


def region_contribution(warehouse: Warehouse) -> DataFrame:
    """Return each region's share of total revenue and its rank; ties share a rank."""
    rank = F.rank().over(Window.orderBy(desc_nulls_last("total_revenue")))
    return _with_revenue_share(_revenue_by(warehouse, "region")).withColumn(
        "revenue_rank", when(col("total_revenue").isNotNull(), rank)
    )


def product_concentration(warehouse: Warehouse) -> DataFrame:
    """Rank products with positive revenue, highest first, and add a running total and ABC tier.

    Tier A covers the first 80% of revenue and tier B the next 15%.
    """
    products = materialise(
        warehouse.key_totals("productkey")
        .filter(col("productkey").isNotNull() & (col("revenue") > 0))
        .select("productkey", "revenue")
    )
    ranked = with_running_totals(
        products.withColumn("descending", -col("revenue")),
        order_by=["descending", "productkey"],
        position=approx_sort_position(col("descending") * 100, col("productkey")),
        totals={"position": lit(1), "cumulative_revenue": col("revenue")},
    ).withColumns(
        {
            "cumulative_revenue": col("cumulative_revenue").cast(TOTAL),
            "overall": products.agg(total("revenue")).scalar(),
        }
    )
    running_total = col("cumulative_revenue")
    grand_total = col("overall")
    prior_total_x100 = (running_total - col("revenue")) * 100
    tier = (
        when(prior_total_x100 < grand_total * 80, "A")
        .when(prior_total_x100 < grand_total * 95, "B")
        .otherwise("C")
    )
    abc_columns = {
        "cumulative_share_pct": share_pct(running_total, grand_total),
        "tier": tier,
    }
    return ranked.withColumns(abc_columns).drop("descending", "overall")


def weekday_revenue(warehouse: Warehouse) -> DataFrame:
    """Return revenue per customer segment and day of week, with the average per trading day."""
    weekday_cols = ["dayofweek", "isweekend"]
    day_counts = (
        warehouse.table("dimdate")
        .groupBy(weekday_cols)
        .agg(count("*").alias("trading_days"))
    )
    return (
        warehouse.facts_with("segment", *weekday_cols)
        .groupBy("segment", *weekday_cols)
        .agg(count("*").alias("line_count"), sum_or_zero("totalsales").alias("revenue"))
        .join(day_counts, weekday_cols)
        .select("segment", *weekday_cols, "line_count", "revenue", "trading_days")
        .withColumn(
            "revenue_per_day", col("revenue").cast("double") / col("trading_days")
        )
    )


def _revenue_by(
    warehouse: Warehouse, *group_cols: str, measure: str = "total_revenue"
) -> DataFrame:
    return warehouse.totals_by(*group_cols).select(
        *group_cols, col("revenue").alias(measure)
    )


def _with_revenue_share(group_totals: DataFrame) -> DataFrame:
    grand_total = group_totals.agg(F.sum("total_revenue")).scalar()
    return group_totals.withColumn(
        "share_pct", share_pct(col("total_revenue"), grand_total)
    )
