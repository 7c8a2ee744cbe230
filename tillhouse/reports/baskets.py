"""Market basket analysis: product co-occurrence within orders."""

from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.execution import estimate_num_tasks
from tillhouse.operators.grouping import aggregate_by_key
from tillhouse.operators.lookup import join_lookups
from tillhouse.sources.scratch import materialise
from tillhouse.warehouse.star import Warehouse


def product_pairs(warehouse: Warehouse, min_orders: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders, with confidence and lift.

    Products are deduplicated per order, and returns count as purchases. Pair generation is
    quadratic in order size, so two lossless pruning rules apply: products in fewer than
    ``min_orders`` orders are dropped, and the ``min_orders - 1`` largest orders generate no pairs.
    Any qualifying pair must also occur in another order, so its occurrences in the largest orders
    are added afterwards by lookup.
    """
    lines = warehouse.facts.select("orderid", "productkey").dropna()
    items = materialise(aggregate_by_key(lines, lines.columns))
    order_sizes = materialise(_count_by_key(items, "orderid", "size"))
    largest_orders = order_sizes.orderBy(desc("size"), "orderid").take(
        max(min_orders - 1, 0)
    )
    is_large = col("orderid").isin([row.orderid for row in largest_orders])
    pairs_per_order = when(~is_large, col("size") * (col("size") - 1) / 2)
    order_count, pair_count = order_sizes.agg(
        count("*"), F.sum(pairs_per_order)
    ).first()

    large_order_ids = (
        items.filter(is_large).groupBy("productkey").agg(collect_set("orderid"))
    )
    products = materialise(
        _count_by_key(items, "productkey", "orders")
        .filter(col("orders") >= min_orders)
        .join(large_order_ids.toDF("productkey", "large"), "productkey", "left")
        .withColumn("large", coalesce("large", array()))
    )
    thresholds = products.select(
        "productkey", (min_orders - size("large")).alias("needed")
    )
    candidate_items = join_lookups(
        items.filter(~is_large), {"productkey": thresholds}, "inner", sized_by_rows=True
    )
    pairs = materialise(_count_pairs(candidate_items, items.count(), pair_count or 0))
    product_lookups = {
        f"product_{side}": products.toDF(
            f"product_{side}", f"orders_{side}", f"large_{side}"
        )
        for side in "ab"
    }
    pair_orders = col("count") + size(array_intersect("large_a", "large_b"))
    return (
        join_lookups(pairs, product_lookups, sized_by_rows=True)
        .filter(pair_orders >= min_orders)
        .select(
            "product_a",
            "product_b",
            pair_orders.alias("pair_orders"),
            "orders_a",
            "orders_b",
            (pair_orders / col("orders_a")).alias("confidence_a"),
            (pair_orders / col("orders_b")).alias("confidence_b"),
            (pair_orders / col("orders_a") * order_count / col("orders_b")).alias(
                "lift"
            ),
        )
    )


def _count_by_key(items: DataFrame, key: str, count_col: str) -> DataFrame:
    return aggregate_by_key(
        items.withColumn(count_col, lit(1)), [key], [F.sum(count_col).alias(count_col)]
    )


def _count_pairs(items: DataFrame, item_count: int, pair_count: float) -> DataFrame:
    """Count orders per product pair, keeping pairs that meet both products' ``needed`` threshold.

    Products are hashed into blocks, and each task counts one *tile*: the pairs between two blocks.
    More pairs produce more tiles rather than larger ones, and skew from bulk orders or best sellers
    is spread across many tiles. Orders are shuffled as arrays and only exploded into pairs in the
    task that counts them.
    """
    spark = items.sparkSession
    num_blocks = ceil(sqrt(estimate_num_tasks(spark, pair_count)))
    block_id = pmod(xxhash64("productkey"), lit(num_blocks)).cast("int")
    baskets = (
        items.repartition(estimate_num_tasks(spark, item_count), "orderid")
        .groupBy("orderid", block_id.alias("block"), "needed")
        .agg(collect_list("productkey").alias("products"))
        .groupBy("orderid")
        .agg(collect_list(struct("block", "needed", "products")).alias("lists"))
    )
    tiles = (
        baskets.select(explode("lists").alias("a"), "lists")
        .select("a", explode("lists").alias("b"))
        .filter(array_min("a.products") < array_max("b.products"))
        .select(
            (col("a.block") * num_blocks + col("b.block")).alias("tile"),
            greatest("a.needed", "b.needed").alias("needed"),
            col("a.products").alias("product_a"),
            col("b.products").alias("product_b"),
        )
        .repartitionById(num_blocks**2, "tile")
    )
    return (
        tiles.withColumn("product_a", explode("product_a"))
        .withColumn("product_b", explode("product_b"))
        .filter("product_a < product_b")
        .groupBy("tile", "needed", "product_a", "product_b")
        .count()
        .filter("count >= needed")
        .drop("tile", "needed")
    )
