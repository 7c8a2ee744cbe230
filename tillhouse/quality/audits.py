"""Audits for issues the load masks: discarded attributes, duplicate lines and unmatched facts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.money import total, sum_or_zero
from tillhouse.functions.parsing import to_cents
from tillhouse.functions.sketches import distinct_estimate
from tillhouse.operators.lookup import join_lookups
from tillhouse.quality.validation import is_valid
from tillhouse.schemas import DIMENSION_SCHEMAS, KEY_COLUMNS, SALES_COLUMNS, TOTAL
from tillhouse.sources.scratch import materialise
from tillhouse.warehouse.dimensions import CUSTOMERS, PRODUCTS, Dimension
from tillhouse.warehouse.star import Warehouse


def profile_extract(extract: DataFrame) -> DataFrame:
    """Return row count, null count, max length and estimated cardinality per required column."""
    profiles = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            F.max(length(name)).alias("max_length"),
            distinct_estimate(name).alias("distinct_estimate"),
        )
        for name in SALES_COLUMNS
    )
    return extract.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def find_dimension_conflicts(lines: DataFrame) -> DataFrame:
    """Find attributes with conflicting values for a business ID. The load keeps only the first."""
    value_counts = _count_attribute_values(lines, "customer", CUSTOMERS).unionByName(
        _count_attribute_values(lines, "product", PRODUCTS)
    )
    group_keys = "dimension", "business_id", "attribute"
    return (
        value_counts.groupBy(*group_keys, "value")
        .agg(F.sum("rows").alias("rows"), F.min("first_row").alias("first_row"))
        .groupBy(*group_keys)
        .agg(
            min_by("value", "first_row").alias("kept_value"),
            count("*").alias("value_count"),
            (F.sum("rows") - min_by("rows", "first_row")).alias("differing_rows"),
        )
        .filter(col("value_count") > 1)
    )


def _count_attribute_values(
    lines: DataFrame, name: str, dimension: Dimension
) -> DataFrame:
    attributes = [dimension.sources[attribute] for attribute in dimension.attributes]
    business_id = col(dimension.sources[dimension.business_id]).alias("business_id")
    return (
        lines.groupBy(business_id, *attributes)
        .agg(count("*").alias("rows"), F.min("row_id").alias("first_row"))
        .unpivot(["business_id", "rows", "first_row"], attributes, "attribute", "value")
        .withColumn("dimension", lit(name))
    )


def find_duplicate_lines(extract: DataFrame) -> DataFrame:
    """Find duplicate lines in the raw extract and the excess revenue they add.

    ``resent_rows`` counts the duplicates that also repeat a ``row_id``.
    """
    # Prefilter by hash so that only the few candidate duplicates are compared on every column.
    hashed = extract.withColumn("line_hash", xxhash64(*SALES_COLUMNS))
    duplicate_hashes = materialise(
        hashed.groupBy("line_hash").count().filter("count > 1").drop("count")
    )
    candidates = join_lookups(hashed, {"line_hash": duplicate_hashes}, "inner")
    groups = candidates.groupBy(*SALES_COLUMNS).agg(
        F.min("row_id").alias("first_row_id"),
        count("*").alias("row_count"),
        count_distinct("row_id").alias("row_ids"),
    )
    row_count = col("row_count")
    return groups.filter(row_count > 1).select(
        "first_row_id",
        "order_id",
        row_count,
        (row_count - col("row_ids")).alias("resent_rows"),
        when(is_valid(), to_cents(col("sales")) * (row_count - 1))
        .cast(TOTAL)
        .alias("excess_sales"),
    )


def audit_region_attribution(lines: DataFrame) -> DataFrame:
    """Aggregate revenue by credited region (the customer's first region) and order region."""
    customer_totals = lines.groupBy(
        "customer_id", col("region").alias("order_region")
    ).agg(
        F.min("row_id").alias("first_row"),
        count("*").alias("line_count"),
        total("sales").alias("revenue"),
    )
    credited_region = min_by("order_region", "first_row").over(
        Window.partitionBy("customer_id")
    )
    return (
        customer_totals.withColumn("credited_region", credited_region)
        .groupBy("credited_region", "order_region")
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def reconcile_warehouse(warehouse: Warehouse) -> DataFrame:
    """Reconcile report totals by measuring the facts and revenue each dimension join drops."""
    return reduce(
        DataFrame.unionByName,
        (_reconcile_dimension(warehouse, name) for name in DIMENSION_SCHEMAS),
    )


def _reconcile_dimension(warehouse: Warehouse, dimension: str) -> DataFrame:
    fact_key = col(KEY_COLUMNS[dimension])
    dim_key = col("member")
    members = warehouse.table(dimension).select(fact_key.alias("member"))

    def count_facts(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("line_count"))), lit(0))

    return (
        warehouse.key_totals(KEY_COLUMNS[dimension])
        .join(members, fact_key == dim_key, "full")
        .agg(
            lit(dimension).alias("dimension"),
            count_facts(dim_key.isNotNull()).alias("matched_facts"),
            count_facts(fact_key.isNull()).alias("null_key_facts"),
            count_facts(fact_key.isNotNull() & dim_key.isNull()).alias(
                "unknown_key_facts"
            ),
            sum_or_zero(when(dim_key.isNotNull(), col("revenue"))).alias(
                "matched_revenue"
            ),
            sum_or_zero(when(dim_key.isNull(), col("revenue"))).alias(
                "dropped_revenue"
            ),
            count_if(col("line_count").isNull()).alias("unused_members"),
        )
    )
