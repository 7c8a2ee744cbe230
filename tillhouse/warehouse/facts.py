"""Build fact rows from typed sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.lookup import join_lookups
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.schemas import FACT_SALES_SCHEMA
from tillhouse.warehouse.star import Warehouse

# These measures are not in the extracts, so they are loaded as null.
_NULL_MEASURES = ("quantitysold", "unitprice", "discount", "totalprofit")


def look_up_keys(
    lines: DataFrame, dimensions: Warehouse, *extra_columns: str
) -> DataFrame:
    """Replace each line's date and business IDs with dimension keys, keeping ``extra_columns``.

    Every line produces exactly one row. Unmatched values get a null key, and an ID that is
    duplicated in a dimension resolves to its lowest key.
    """

    def build_key_lookup(
        table_name: str, business_id: str, source_column: str, key: str
    ) -> DataFrame:
        by_business_id = dimensions.table(table_name).groupBy(
            col(business_id).alias(source_column)
        )
        return by_business_id.agg(F.min(key).alias(key))

    lookups = {
        "order_date": build_key_lookup("dimdate", "fulldate", "order_date", "datekey"),
        "customer_id": build_key_lookup(
            "dimcustomer", "customerid", "customer_id", "customerkey"
        ),
        "product_id": build_key_lookup(
            "dimproduct", "productid", "product_id", "productkey"
        ),
    }
    return join_lookups(
        lines, lookups, nulls_match=True, calendars=["order_date"]
    ).select(
        "row_id",
        "datekey",
        "customerkey",
        "productkey",
        col("order_id").alias("orderid"),
        col("sales").alias("totalsales"),
        *extra_columns,
    )


def numbered_lines(lines: DataFrame, after: int = 0) -> DataFrame:
    """Materialise the fact source columns with a ``saleskey`` in file order from ``after + 1``."""
    source_df = lines.select(
        "row_id", "order_date", "customer_id", "product_id", "order_id", "sales"
    )
    return add_row_numbers(source_df, "saleskey", ["row_id"], after)


def build_facts(numbered_df: DataFrame, dimensions: Warehouse) -> DataFrame:
    """Build one fact per numbered line, including duplicates, with ``row_id`` as the last column."""
    facts = look_up_keys(numbered_df, dimensions, "saleskey")
    null_measures = {
        name: lit(None).cast(FACT_SALES_SCHEMA[name].dataType)
        for name in _NULL_MEASURES
    }
    return facts.withColumns(null_measures).select(*FACT_SALES_SCHEMA.names, "row_id")
