"""A persisted product-by-month revenue summary that is updated incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import total
from tillhouse.schemas import BIGINT, DATE, TEXT, TOTAL, make_schema
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.tables import BASE_BATCH
from tillhouse.warehouse.star import Warehouse

_SUMMARY_SCHEMA = make_schema(
    productid=TEXT,
    period_start=DATE,
    revenue=TOTAL,
    line_count=BIGINT,
    added_lines=BIGINT,
)


class ProductMonthSummary:
    """Revenue and line counts per product ID and month. Late rows update their order month."""

    def __init__(self, spark: SparkSession, path: str):
        key = ["period_start", "productid"]
        month = col("period_start")
        self._table = KeyedTable(spark, path, _SUMMARY_SCHEMA, key, month)

    def read(self) -> DataFrame:
        """Read the current summary. ``added_lines`` counts lines added after the initial load."""
        return self._table.read()

    def start_from(self, warehouse: Warehouse) -> None:
        """Initialise the summary from the warehouse's facts. Call this before adding any batch."""
        totals_by_key = (
            warehouse.facts_with("fulldate")
            .groupBy("productkey", month_start("fulldate").alias("period_start"))
            .agg(total("totalsales").alias("revenue"), count("*").alias("line_count"))
        )
        totals_by_id = (
            totals_by_key.join(warehouse.table("dimproduct"), "productkey")
            .groupBy("productid", "period_start")
            .agg(
                total("revenue").alias("revenue"),
                F.sum("line_count").alias("line_count"),
            )
        )
        self._table.upsert(totals_by_id.withColumn("added_lines", lit(0)), BASE_BATCH)

    def add(self, lines: DataFrame, batch: str) -> None:
        """Add a batch of typed lines, unless a batch with this name was already applied."""
        increments = lines.groupBy(
            col("product_id").alias("productid"),
            month_start("order_date").alias("period_start"),
        ).agg(
            total("sales").alias("revenue"),
            count("*").alias("line_count"),
            count("*").alias("added_lines"),
        )
        self._table.accumulate(increments, batch)
