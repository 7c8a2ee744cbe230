"""Dimensional modelling steps exposed as named queries over a data directory.

The directory is never modified. Queries that change a table work on a copy in scratch space.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.money import total
from tillhouse.periods import GROWTH_START_YEAR, WAREHOUSE_CLOSE
from tillhouse.quality.validation import get_valid_lines
from tillhouse.sources.inputs import read_extract, read_input, split_into_yearly_batches
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import BASE_BATCH, Table
from tillhouse.warehouse import views
from tillhouse.warehouse.dimensions import (
    CUSTOMERS,
    PRODUCTS,
    build_date_dimension,
    build_dimension,
)
from tillhouse.warehouse.facts import look_up_keys
from tillhouse.warehouse.history import build_location_history
from tillhouse.warehouse.incremental import merge_members, upsert_members
from tillhouse.warehouse.saved import SavedWarehouse, build_warehouse
from tillhouse.warehouse.star import Warehouse
from tillhouse.warehouse.summaries import ProductMonthSummary


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the extract."""
    return build_date_dimension(_read_valid_lines(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the extract."""
    return build_dimension(_read_valid_lines(spark, data_dir), CUSTOMERS)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the extract."""
    return build_dimension(_read_valid_lines(spark, data_dir), PRODUCTS)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the extract, keyed to dimensions built from the same extract."""
    return build_warehouse(_read_valid_lines(spark, data_dir)).facts.drop("row_id")


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing warehouse's keys for each extract line; unmatched keys are null."""
    return look_up_keys(
        _read_valid_lines(spark, data_dir), Warehouse.read(spark, data_dir)
    )


def merge_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing customer dimension with the extract's new customers appended."""
    table = _copy_table(spark, data_dir, CUSTOMERS.table)
    merge_members(table, _read_valid_lines(spark, data_dir), CUSTOMERS, batch="extract")
    merged_df = table.read_batches(table.batches())
    return merged_df.withColumn("is_new", col("batch") != BASE_BATCH).drop("batch")


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after upserting the extract's latest product attributes."""
    table = _copy_table(spark, data_dir, PRODUCTS.table)
    return upsert_members(table, _read_valid_lines(spark, data_dir), PRODUCTS)


def monthly_revenue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's product-by-month summary after adding the extract in yearly batches."""
    summary = ProductMonthSummary(
        spark, f"{create_scratch_folder(spark)}/product_months"
    )
    summary.start_from(Warehouse.read(spark, data_dir))
    for batch, batch_df in split_into_yearly_batches(
        read_extract(spark, data_dir)
    ).items():
        summary.add(get_valid_lines(batch_df), batch)
    return summary.read()


def customer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location history of each customer in the extract."""
    return build_location_history(_read_valid_lines(spark, data_dir))


def publish_views(
    spark: SparkSession, data_dir: str, database: str = "tillhouse_scratch_views"
) -> DataFrame:
    """Publish views over empty tables, load the data and return row count and revenue per view."""
    warehouse = SavedWarehouse(spark, create_scratch_folder(spark))
    warehouse.create()
    views.publish_views(
        spark, database, warehouse.paths, GROWTH_START_YEAR, WAREHOUSE_CLOSE
    )
    for name in ("dimdate", "factsales"):
        warehouse.tables[name].replace(read_input(spark, data_dir, name))

    revenue_columns = {
        views.MOM_REVENUE: "revenue",
        views.CUMULATIVE_REVENUE: "daily_revenue",
        views.RFM_SEGMENTS: "monetary",
    }
    view_summaries = (
        views.read_view(spark, database, view).agg(
            lit(view).alias("view_name"),
            count("*").alias("row_count"),
            total(revenue_column).alias("total_revenue"),
        )
        for view, revenue_column in revenue_columns.items()
    )
    return reduce(DataFrame.unionByName, view_summaries)


def _read_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_lines(read_extract(spark, data_dir))


def _copy_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    table = SavedWarehouse(spark, create_scratch_folder(spark)).tables[name]
    table.replace(read_input(spark, data_dir, name))
    return table
