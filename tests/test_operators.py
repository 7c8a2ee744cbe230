"""Tests comparing the distributed operators with built-in windows, joins and brute-force results."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    input_file_name,
    lag,
    lit,
    sort_array,
    spark_partition_id,
)

from tests.helpers import collect_sorted_rows
from tillhouse import execution
from tillhouse.operators.components import connected_components
from tillhouse.operators.grouping import aggregate_by_key
from tillhouse.operators.kmeans import assign_clusters
from tillhouse.operators.lookup import join_lookups
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.operators.picking import first_per_key
from tillhouse.operators.running import approx_sort_position, with_running_totals
from tillhouse.operators.tiles import NtileRanker

pytestmark = pytest.mark.usefixtures("large_data_plans")


def max_partition_share(df, partition_col) -> float:
    sizes = [
        row["count"]
        for row in df.select(partition_col.alias("by")).groupBy("by").count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 997 END AS key"
    return spark.range(20_000, numPartitions=32).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how, nulls_match):
    lookup = spark.range(-1, 500).selectExpr("nullif(id, -1) AS key", "id * 7 AS value")
    join_condition = (
        skewed.key.eqNullSafe(lookup.key) if nulls_match else skewed.key == lookup.key
    )
    expected = skewed.join(lookup, join_condition, how).drop(lookup.key)
    assert collect_sorted_rows(
        join_lookups(skewed, {"key": lookup}, how, nulls_match)
    ) == collect_sorted_rows(expected)


def test_lookup_distributes_duplicate_hot_key_rows_across_partitions(spark, skewed):
    joined = join_lookups(skewed.select("key"), {"key": spark.range(1000).toDF("key")})
    assert max_partition_share(joined, spark_partition_id()) < 0.3


@pytest.mark.parametrize("key", ["key", "id"])
def test_aggregate_by_key_matches_group_by(skewed, monkeypatch, key):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 2000)
    df = skewed.selectExpr("*", "id % 3 AS kind", "id AS amount")
    total_amount = F.sum("amount").alias("amount")
    expected = df.groupBy(key, "kind").agg(total_amount)
    assert collect_sorted_rows(
        aggregate_by_key(df, [key], [total_amount], ["kind"])
    ) == collect_sorted_rows(expected)
    assert collect_sorted_rows(aggregate_by_key(df, [key])) == collect_sorted_rows(
        df.select(key).distinct()
    )


def test_row_numbers_are_consecutive_and_follow_sort_order(skewed):
    numbered = collect_sorted_rows(
        add_row_numbers(skewed.select("key").dropna(), "number", ["key"], after=40)
    )
    assert [number for number, _ in numbered] == list(range(41, 18_041))
    assert numbered == sorted(numbered, key=lambda row: row[1])


def test_row_numbering_distributes_duplicates_across_partitions(skewed):
    numbered = add_row_numbers(skewed.select("key"), "number", ["key"])
    assert max_partition_share(numbered, input_file_name()) < 0.3


def ntile(order_expr: str, num_tiles: int, *partition_cols: str):
    sort_order = F.expr(order_expr).asc_nulls_first(), asc_nulls_last("key")
    return F.ntile(num_tiles).over(
        Window.partitionBy(*partition_cols).orderBy(*sort_order)
    )


@pytest.mark.parametrize("key_bands", [8, 100_000])
@pytest.mark.parametrize("tiles", [2, 4, 7])
def test_ranker_matches_ntile_across_group_sizes(spark, tiles, key_bands):
    rng = random.Random(tiles)
    df = spark.createDataFrame(
        [
            (size if size != 9 else None, key or None, rng.choice([None, 1, 1, 1, key]))
            for size in [*range(1, 30), 3001]
            for key in range(size)
        ],
        "size int, key bigint, value bigint",
    )
    rankings = {"up": "value", "down": "-value"}
    expected = df.withColumns(
        {name: ntile(expr, tiles, "size") for name, expr in rankings.items()}
    )
    ranker = NtileRanker(rankings, "key", tiles, ["size"], key_bands)
    assert collect_sorted_rows(ranker.apply(df)) == collect_sorted_rows(expected)


@pytest.mark.parametrize("key_bands", [8, 100_000])
def test_ranker_distinguishes_decimals_that_are_equal_as_floats(spark, key_bands):
    rng = random.Random(0)
    keys = [None, 2**63 - 1, -(2**63), *range(2000)]
    amounts = [(key, 10**20 + Decimal(rng.randrange(50)) / 100) for key in keys]
    df = spark.createDataFrame(amounts, "key bigint, amount decimal(28, 2)")
    expected = df.withColumn("tile", ntile("-amount", 4))
    ranker = NtileRanker({"tile": "-amount"}, "key", 4, key_bands=key_bands)
    assert collect_sorted_rows(ranker.apply(df)) == collect_sorted_rows(expected)


def test_ranker_splits_large_tie_regardless_of_key_distribution(spark):
    df = spark.range(100_001).selectExpr(
        f"if(id = 0, 1, id + {10**12}) AS key", "7 AS value"
    )
    ranker = NtileRanker({"tile": "value"}, "key", 4)
    assert (
        ranker.apply(df).exceptAll(df.withColumn("tile", ntile("value", 4))).isEmpty()
    )
    ctes = ranker.sql("{rows}", groups=1).split("SELECT * EXCEPT (_openers)")[0]
    assert spark.sql(f"{ctes} SELECT * FROM in_fine_cells", rows=df).count() < 100


def test_ranker_handles_too_many_groups_to_broadcast(spark):
    df = spark.range(500).selectExpr("id AS key", "id % 7 AS value", "id % 3 AS shop")
    query = NtileRanker({"tile": "value"}, "key", 4, ["shop"]).sql(
        "{rows}", groups=10**6
    )
    expected = df.withColumn("tile", ntile("value", 4, "shop"))
    assert collect_sorted_rows(spark.sql(query, rows=df)) == collect_sorted_rows(
        expected
    )


@pytest.mark.parametrize("by", ["key", None])
def test_running_totals_match_window_functions(skewed, by):
    df = skewed.withColumn("day", F.expr("hash(id) % 3"))
    window = Window.partitionBy(by or lit(0)).orderBy("day", "id")
    expected = df.select("*", F.sum("id").over(window), lag("day").over(window))
    position = approx_sort_position(col("day"), col("id"))
    totals = {"so_far": col("id")}
    result = with_running_totals(df, ["day", "id"], position, totals, by, "day_before")
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)
    assert max_partition_share(result.filter("so_far >= 0"), spark_partition_id()) < 0.3


def test_first_per_key_returns_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 2, "late"), ("a", 1, None), (None, 4, "second"), (None, 3, "first")],
        "key string, place int, value string",
    )
    assert collect_sorted_rows(first_per_key(df, "key", "place")) == [
        ("a", 1, None),
        (None, 3, "first"),
    ]


def test_connected_components_handles_long_chain_star_and_pairs(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(1001, 1500))]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000)]
    result = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    components = (
        result.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    expected = [list(range(300)), list(range(1000, 1500)), [2000, 2001]]
    assert sorted(nodes for _, nodes in components) == expected


@pytest.mark.parametrize(
    "values, expected",
    [
        ([0.001, 0.002, 0.003, 0.004, 0.004, 9.0], [5, 4, 3, 2, 2, 1]),
        ([1.0, 1.0, -1.0], [1, 1, 2]),
        ([0.0, 0.0], [1, 1]),
    ],
)
def test_kmeans_finds_as_many_clusters_as_distinct_points_allow(
    spark, values, expected
):
    points = spark.createDataFrame(
        [(0.0, value) for value in values], "x double, y double"
    )
    clusters = points.select(assign_clusters(points, ["x", "y"], 5)).collect()
    assert [row[0] for row in clusters] == expected
