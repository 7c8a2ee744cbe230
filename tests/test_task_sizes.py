"""Tests for total and per-task shuffle row counts. All sales data is synthetic."""

import uuid
from collections import Counter
from itertools import combinations

import pytest

from tests.helpers import collect_sorted_rows
from tillhouse import Warehouse, execution
from tillhouse.operators.lookup import fits_broadcast
from tillhouse.plans.flat_export import export_flat_sales, read_flat_sales
from tillhouse.reports import baskets, orders
from tillhouse.sources.scratch import materialise

NUM_FACT_ROWS = 40_000


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 2000, raising=False)


def generate_warehouse(
    spark, order_expr: str, product_expr: str = "id % 5000"
) -> Warehouse:
    """Build a warehouse of ``NUM_FACT_ROWS`` facts. Both SQL expressions can use the row ``id``."""

    def generate_table(num_rows: int, *column_exprs: str):
        return materialise(
            spark.range(num_rows, numPartitions=8).selectExpr(*column_exprs)
        )

    return Warehouse.of(
        factsales=generate_table(
            NUM_FACT_ROWS,
            "id AS saleskey",
            "0L AS datekey",
            "id % 997 AS customerkey",
            f"{product_expr} AS productkey",
            f"string({order_expr}) AS orderid",
            "CAST(1 AS DECIMAL(18, 2)) AS totalsales",
        ),
        dimdate=generate_table(
            1, "id AS datekey", "DATE'2018-01-01' AS fulldate", "2018 AS year"
        ),
        dimcustomer=generate_table(
            5000,
            "id AS customerkey",
            "md5(string(id)) AS customername",
            "'Trade' AS segment",
            "'West' AS region",
        ),
        dimproduct=generate_table(
            5000,
            "id AS productkey",
            "md5(string(id)) AS productname",
            "'Garden' AS category",
            "'Pots' AS subcategory",
        ),
    )


def shuffled_rows_per_task(spark, job) -> list[int]:
    """Run the job and return the number of shuffle records read by each task."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return [
        task.taskMetrics().get().shuffleReadMetrics().recordsRead()
        for stage_id in {stage_id for info in job_infos for stage_id in info.stageIds}
        for task in as_java(status_store.taskList(stage_id, 0, 10_000))
        if task.taskMetrics().isDefined()
    ]


@pytest.mark.usefixtures("large_data_plans", "small_tasks")
@pytest.mark.parametrize("report", [orders.revenue_cube, orders.order_value_summary])
@pytest.mark.parametrize(
    "order", ["id DIV 2", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END"]
)
def test_order_reports_limit_shuffle_rows_per_task(spark, report, order):
    warehouse = generate_warehouse(spark, order)
    assert (
        0
        < max(shuffled_rows_per_task(spark, lambda: report(warehouse).collect()))
        < 4500
    )


def test_flat_export_shuffles_hot_key_facts_once(spark, tmp_path, large_data_plans):
    # 90% of rows fall within 50 product keys. The rest have rare, unmatched or null keys.
    warehouse = generate_warehouse(
        spark, "id DIV 2", "IF(id % 10 > 0, id % 50, nullif(id % 5003, 70))"
    )
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    skew_join_dir = tmp_path / "a"
    broadcast_dir = tmp_path / "b"
    spark.conf.set(threshold_key, "20k")
    assert not any(
        fits_broadcast(warehouse.table(name)) for name in ("dimcustomer", "dimproduct")
    )
    shuffle_counts = shuffled_rows_per_task(
        spark, lambda: export_flat_sales(warehouse, str(skew_join_dir))
    )
    assert NUM_FACT_ROWS < sum(shuffle_counts) < 2 * NUM_FACT_ROWS

    spark.conf.set(threshold_key, "10m")
    assert export_flat_sales(warehouse, str(broadcast_dir)) == NUM_FACT_ROWS
    actual, expected = (
        collect_sorted_rows(read_flat_sales(spark, str(path)))
        for path in (skew_join_dir, broadcast_dir)
    )
    assert actual == expected


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("min_orders", [1, 3])
def test_product_pairs_limits_shuffle_rows_per_task_for_large_orders(spark, min_orders):
    products_by_order = {
        f"O-{order}": range(order * 45, order * 46 + 100) for order in range(12)
    }
    order_lines = [
        (order, product)
        for order, products in products_by_order.items()
        for product in products
    ]
    facts_df = spark.createDataFrame(
        order_lines * 2, "orderid string, productkey bigint"
    )
    actual = []

    def collect_pairs():
        pairs_df = baskets.product_pairs(Warehouse.of(factsales=facts_df), min_orders)
        actual.extend(
            collect_sorted_rows(pairs_df, "product_a", "product_b", "pair_orders")
        )

    assert 0 < max(shuffled_rows_per_task(spark, collect_pairs)) < 2000
    pair_counts = Counter(
        pair
        for products in products_by_order.values()
        for pair in combinations(products, 2)
    )
    assert actual and actual == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= min_orders
    )
