"""Entity resolution for product IDs that refer to the same product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import join_lookups
from tillhouse.sources.scratch import materialise


def find_identity_groups(extract: DataFrame) -> DataFrame:
    """Group product IDs that are transitively linked by shared product names.

    Returns one row per ID, with its group's minimum ID, ID count and extract row count.
    """
    id_name_counts = materialise(
        extract.filter(col("product_id").isNotNull())
        .groupBy("product_id", "product_name")
        .agg(count("*").alias("lines"))
    )
    # Linking each ID to the minimum ID for its name gives the same components as all-pairs edges.
    named_products = id_name_counts.filter(col("product_name").isNotNull())
    min_ids = named_products.groupBy("product_name").agg(
        F.min("product_id").alias("first_id")
    )
    edges = join_lookups(named_products, {"product_name": min_ids}).select(
        "product_id", "first_id"
    )
    components = connected_components(edges.toDF("a", "b")).toDF(
        "product_id", "component"
    )

    products = materialise(
        id_name_counts.groupBy("product_id")
        .agg(F.sum("lines").alias("lines"))
        .join(components, "product_id", "left")
        .withColumn("component", coalesce("component", "product_id"))
    )
    groups = products.groupBy("component").agg(
        F.min("product_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("lines").alias("group_lines"),
    )
    return join_lookups(products.drop("lines"), {"component": groups}).drop("component")
