"""Streaming revenue aggregations. Duplicate rows are counted, however late they arrive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    inline,
    min_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tillhouse.execution import (
    SHUFFLE_PARTITIONS_KEY,
    run_concurrently,
    get_shuffle_partitions,
)
from tillhouse.functions.dates import month_start, week_start
from tillhouse.functions.money import total, sum_or_zero
from tillhouse.functions.ordering import order_by_measure_desc
from tillhouse.operators.lookup import join_lookups
from tillhouse.operators.picking import top_k_per_group
from tillhouse.quality.validation import get_valid_lines
from tillhouse.reports.trends import with_cumulative_revenue
from tillhouse.schemas import (
    BIGINT,
    DATE,
    INT,
    SALES_LINES_SCHEMA,
    TEXT,
    TIMESTAMP,
    TOTAL,
    make_schema,
)
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.tables import Table
from tillhouse.streaming.job import RunningAggregate, StreamingJob
from tillhouse.warehouse.dimensions import CUSTOMERS, PRODUCTS, Dimension
from tillhouse.warehouse.star import Warehouse

_DAILY_REVENUE_SCHEMA = make_schema(
    fulldate=DATE, line_count=BIGINT, daily_revenue=TOTAL, cumulative_revenue=TOTAL
)
_REGION_CATEGORY_SCHEMA = make_schema(
    period_start=DATE,
    region=TEXT,
    category=TEXT,
    line_count=BIGINT,
    unknown_lines=BIGINT,
    revenue=TOTAL,
)
_PRODUCT_MONTHS_SCHEMA = make_schema(period_start=DATE, productid=TEXT, revenue=TOTAL)
_TOP_PRODUCTS_SCHEMA = make_schema(
    period_start=DATE,
    products=ArrayType(make_schema(position=INT, productid=TEXT, revenue=TOTAL)),
)
_WEEKLY_TOTALS_SCHEMA = make_schema(
    week_start=DATE,
    region=TEXT,
    on_time_lines=BIGINT,
    on_time_revenue=TOTAL,
    late_lines=BIGINT,
    late_revenue=TOTAL,
)
_LATE_LINES_SCHEMA = make_schema(
    SALES_LINES_SCHEMA, exported_at=TIMESTAMP, week_start=DATE
)


class CumulativeRevenue(RunningAggregate):
    """Daily revenue and its running total. A late row also updates all subsequent days."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, _DAILY_REVENUE_SCHEMA, key=["fulldate"])

    def settings(self) -> dict[str, object]:
        # Cap state partitions: each writes files in every batch, and there are few distinct dates.
        return {SHUFFLE_PARTITIONS_KEY: min(get_shuffle_partitions(self.spark), 4)}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        by_date = get_valid_lines(stream_df).groupBy(
            col("order_date").alias("fulldate")
        )
        return by_date.agg(
            count("*").alias("line_count"), total("sales").alias("daily_revenue")
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        super().apply(with_cumulative_revenue(batch_df), batch)

    def read(self) -> DataFrame:
        return self.table.read()


class RegionCategoryRevenue(StreamingJob):
    """Monthly revenue by region and category, both looked up in the warehouse dimensions.

    A line with an unmatched customer or product falls back to its own region or category.

    Args:
        open_standing: returns the current warehouse. Called for every batch so that a running
            job picks up new warehouse loads.
    """

    def __init__(
        self, spark: SparkSession, folder: str, open_standing: Callable[[], Warehouse]
    ):
        super().__init__(spark, folder)
        self.open_standing = open_standing
        self.totals = KeyedTable(
            spark,
            f"{folder}/totals",
            _REGION_CATEGORY_SCHEMA,
            key=["period_start", "region", "category"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        period = month_start("order_date").alias("period_start")
        columns = "customer_id", "product_id", "region", "category", "sales"
        return get_valid_lines(stream_df).select(period, *columns)

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        warehouse = self.open_standing()
        lookups = {
            "customer_id": _build_attribute_lookup(warehouse, CUSTOMERS, "region").toDF(
                "customer_id", "customer"
            ),
            "product_id": _build_attribute_lookup(warehouse, PRODUCTS, "category").toDF(
                "product_id", "product"
            ),
        }

        def resolve_attribute(lookup_column: str, attribute: str) -> Column:
            return coalesce(lookup_column, struct(attribute))[attribute].alias(
                attribute
            )

        is_unmatched = col("customer").isNull() | col("product").isNull()
        increments = (
            join_lookups(batch_df, lookups, nulls_match=True)
            .groupBy(
                "period_start",
                resolve_attribute("customer", "region"),
                resolve_attribute("product", "category"),
            )
            .agg(
                count("*").alias("line_count"),
                count_if(is_unmatched).alias("unknown_lines"),
                total("sales").alias("revenue"),
            )
        )
        self.totals.accumulate(increments, batch)

    def read(self) -> DataFrame:
        return self.totals.read()


def _build_attribute_lookup(
    warehouse: Warehouse, dimension: Dimension, attribute: str
) -> DataFrame:
    """Map each business ID to its attribute in a struct. Duplicate IDs use the lowest key's row."""
    by_business_id = warehouse.table(dimension.table).groupBy(dimension.business_id)
    return by_business_id.agg(min_by(struct(attribute), dimension.key))


class TopProducts(StreamingJob):
    """The top ``k`` products by revenue for each month.

    Returns can drop a product out of the top ``k`` and let another back in, so totals are stored
    for all products. Only the months affected by a batch are re-ranked.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        super().__init__(spark, folder)
        self.k = k
        key = ["period_start", "productid"]
        month = col("period_start")
        self.totals = KeyedTable(
            spark, f"{folder}/totals", _PRODUCT_MONTHS_SCHEMA, key, month
        )
        self.lists = KeyedTable(
            spark, f"{folder}/lists", _TOP_PRODUCTS_SCHEMA, key=["period_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lines = get_valid_lines(stream_df).select(
            month_start("order_date"), "product_id", "sales"
        )
        return lines.toDF("period_start", "productid", "sales").dropna()

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        increments = batch_df.groupBy("period_start", "productid").agg(
            total("sales").alias("revenue")
        )
        monthly_totals = self.totals.read(self.totals.accumulate(increments, batch))
        sort_order = order_by_measure_desc("revenue", "productid")
        top_products = top_k_per_group(
            monthly_totals, ["period_start"], sort_order, self.k
        )
        products = sort_array(collect_list(struct("position", "productid", "revenue")))
        self.lists.upsert(
            top_products.groupBy("period_start").agg(products.alias("products")), batch
        )

    def read(self) -> DataFrame:
        return self.lists.read().select("period_start", inline("products"))


class WeeklyClose(StreamingJob):
    """Weekly totals per region. Lines exported after their week closed are tracked separately.

    Lateness is based on each row's ``exported_at``, so it does not depend on batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str, closes_after_days: int = 14):
        super().__init__(spark, folder)
        self.closes_after_days = closes_after_days
        self.weeks = KeyedTable(
            spark,
            f"{folder}/weeks",
            _WEEKLY_TOTALS_SCHEMA,
            key=["week_start", "region"],
        )
        self.late_lines = Table(spark, f"{folder}/late_lines", _LATE_LINES_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        cutoff_date = date_add("week_start", self.closes_after_days)
        return (
            get_valid_lines(stream_df)
            .withColumn("week_start", week_start("order_date"))
            .select(*_LATE_LINES_SCHEMA.names)
            .withColumn("late", col("exported_at").cast(DATE) >= cutoff_date)
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        is_late, sales = col("late"), col("sales")
        increments = batch_df.groupBy("week_start", "region").agg(
            count_if(~is_late).alias("on_time_lines"),
            sum_or_zero(when(~is_late, sales)).alias("on_time_revenue"),
            count_if(is_late).alias("late_lines"),
            sum_or_zero(when(is_late, sales)).alias("late_revenue"),
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.late_lines.append(batch_df.filter(is_late), batch),
                lambda: self.weeks.accumulate(increments, batch),
            ],
        )

    def read(self) -> DataFrame:
        return self.weeks.read()
