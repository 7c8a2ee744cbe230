"""Denormalised CSV export of the fact table, for tools that cannot join a star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from tillhouse.operators.lookup import select_hot_lookup_rows, fits_broadcast
from tillhouse.schemas import AMOUNT, BIGINT, DATE, INT, TEXT, make_schema
from tillhouse.sources.csv_reports import read_csv, write_csv
from tillhouse.warehouse.star import Warehouse

FLAT_SALES_SCHEMA = make_schema(
    saleskey=BIGINT,
    orderid=TEXT,
    fulldate=DATE,
    year=INT,
    customername=TEXT,
    segment=TEXT,
    region=TEXT,
    productname=TEXT,
    category=TEXT,
    subcategory=TEXT,
    totalsales=AMOUNT,
)
_DATE_AND_CUSTOMER_COLUMNS = ("fulldate", "year", "customername", "segment", "region")
_PRODUCT_COLUMNS = ("productname", "category", "subcategory")


def export_flat_sales(warehouse: Warehouse, out_dir: str) -> int:
    """Write ``flat_sales`` partitioned by year (or ``undated``) and return the row count.

    Facts with a null or unmatched dimension key are kept, with null attributes.
    """
    partition_col = coalesce(col("year").cast("string"), lit("undated")).alias(
        "sales_year"
    )
    sales_df = _denormalise_facts(warehouse).select(
        *FLAT_SALES_SCHEMA.names, partition_col
    )
    return write_csv(sales_df, f"{out_dir}/flat_sales", folder_per="sales_year")


def read_flat_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the ``flat_sales`` export. Values round-trip, except that empty strings become null."""
    return read_csv(spark, f"{out_dir}/flat_sales", FLAT_SALES_SCHEMA).drop(
        "sales_year"
    )


def _denormalise_facts(warehouse: Warehouse) -> DataFrame:
    """Join every fact to its dimension attributes.

    The shuffle on product key is the most expensive, as the facts include customer strings by then.
    If the product dimension is too large to broadcast, the best sellers are still broadcast, so
    only the facts for the remaining products go through that shuffle.
    """
    facts_df, join_key = warehouse.facts, "productkey"
    products_df = warehouse.table("dimproduct").select(join_key, *_PRODUCT_COLUMNS)
    if fits_broadcast(products_df):
        return warehouse.facts_with(
            *_DATE_AND_CUSTOMER_COLUMNS, *_PRODUCT_COLUMNS, how="left"
        )
    hot_products_df = broadcast(select_hot_lookup_rows(facts_df, join_key, products_df))
    hot_sales = warehouse.with_facts(
        facts_df.join(hot_products_df, join_key, "left_semi")
    )
    other_sales = warehouse.with_facts(
        facts_df.join(hot_products_df, join_key, "left_anti")
    )
    return (
        hot_sales.facts_with(*_DATE_AND_CUSTOMER_COLUMNS, how="left")
        .join(hot_products_df, join_key, "left")
        .unionByName(
            other_sales.facts_with(
                *_DATE_AND_CUSTOMER_COLUMNS, *_PRODUCT_COLUMNS, how="left"
            )
        )
    )
