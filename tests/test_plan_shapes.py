"""Tests for the physical plan properties that performance on large datasets depends on."""

import re

import pytest

from tillhouse.customers import queries as customers
from tillhouse.forecasting import queries as forecasts
from tillhouse.plans import queries as plans
from tillhouse.reports import queries as reports
from tillhouse.sources.inputs import input_paths
from tillhouse.warehouse import views


def get_executed_operators(df) -> list[str]:
    """Run the query and return its executed physical operators, including those in subqueries."""
    df.collect()

    def to_list(scala_seq):
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def walk(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            yield from walk(node.plan())
        elif not name.startswith("Reused"):
            yield node.simpleString(100)
            for child in to_list(node.children()) + to_list(node.subqueries()):
                yield from walk(child)

    return list(walk(df._jdf.queryExecution().executedPlan()))


def filter_operators(pattern: str, plan: list[str]) -> list[str]:
    return [operator for operator in plan if re.match(pattern, operator)]


FACT_SCAN = r"FileScan parquet \[[^\]]*totalsales"


@pytest.mark.parametrize(
    "query",
    [
        reports.category_contribution,
        reports.region_contribution,
        reports.revenue_cube,
        reports.seasonality,
        reports.top_products_by_region,
        customers.customer_cohort_retention,
        forecasts.forecast_sparse_products,
    ],
)
def test_facts_are_scanned_once_with_column_pruning_and_no_python_udfs(
    spark, sample_dir, query
):
    plan = get_executed_operators(query(spark, sample_dir))
    (scan,) = filter_operators(FACT_SCAN, plan)
    assert "saleskey" not in scan and "totalprofit" not in scan
    assert not filter_operators(".*(Python|Cartesian|NestedLoop)", plan)


@pytest.mark.parametrize("query", [customers.rfm_scores, customers.approx_rfm_scores])
def test_rfm_scoring_scans_materialized_metrics_instead_of_facts(
    spark, sample_dir, query
):
    plan = get_executed_operators(query(spark, sample_dir))
    assert filter_operators("FileScan.*monetary", plan) and not filter_operators(
        FACT_SCAN, plan
    )
    assert not filter_operators(".*(Python|Cartesian|NestedLoop)", plan)


def test_rfm_view_scans_facts_once_and_avoids_global_sort(spark, sample_dir):
    views.publish_views(spark, "plan_shapes", input_paths(sample_dir))
    plan = get_executed_operators(
        views.read_view(spark, "plan_shapes", views.RFM_SEGMENTS)
    )
    assert len(filter_operators(FACT_SCAN, plan)) == 1
    assert all("sum(_size" in window for window in filter_operators("Window", plan))


@pytest.mark.usefixtures("large_data_plans")
def test_only_date_dimension_is_broadcast_regardless_of_size(spark, awkward_dir):
    plan = get_executed_operators(reports.revenue_cube(spark, awkward_dir))
    (broadcast,) = filter_operators("BroadcastHashJoin", plan)
    assert "datekey" in broadcast
    assert len(filter_operators("SortMergeJoin.*_salt", plan)) == 2


@pytest.mark.usefixtures("large_data_plans")
def test_views_do_not_shuffle_facts_by_date(spark, awkward_dir):
    views.publish_views(spark, "plan_shapes", input_paths(awkward_dir))
    plan = get_executed_operators(
        views.read_view(spark, "plan_shapes", views.MOM_REVENUE)
    )
    assert filter_operators("BroadcastHashJoin", plan) and not filter_operators(
        "SortMergeJoin", plan
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir):
    assert filter_operators(
        "TakeOrderedAndProject",
        get_executed_operators(reports.top_customers(spark, sample_dir)),
    )
    by_region_plan = get_executed_operators(
        reports.top_products_by_region(spark, sample_dir)
    )
    assert filter_operators("WindowGroupLimit.*Partial", by_region_plan)


def test_gap_filled_series_are_not_shuffled(spark, sample_dir):
    plan = get_executed_operators(forecasts.forecast_backtest(spark, sample_dir))
    assert len(filter_operators("Exchange hashpartitioning", plan)) == 1


def count_table_scans(spark, query, data_dir: str, table: str) -> int:
    """Count the scans of the table that actually executed, across all of the query's actions."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_recent_execution_ids() -> set[int]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 100, 0), 100
        )
        return {execution.executionId() for execution in as_java(executions)}

    previous_ids = get_recent_execution_ids()
    query(spark, data_dir).write.format("noop").mode("overwrite").save()
    scan_metric_ids = set()
    reported_metric_ids = set()
    for execution_id in get_recent_execution_ids() - previous_ids:
        reported_metric_ids |= set(
            as_java(status_store.executionMetrics(execution_id).keySet())
        )
        scan_metric_ids |= {
            metric.accumulatorId()
            for node in as_java(status_store.planGraph(execution_id).allNodes())
            if node.name().startswith("Scan") and f"/{table}" in node.desc()
            for metric in as_java(node.metrics())
            if metric.name() == "number of output rows"
        }
    return len(scan_metric_ids & reported_metric_ids)


@pytest.mark.parametrize(
    "query, table, limit",
    [
        (plans.analysis_export, "factsales", 4),
        (reports.chart_data, "factsales", 2),
        (customers.customer_cumulative_spend, "factsales", 3),
        (plans.extract_load_and_export, "raw_sales", 4),
    ],
)
def test_jobs_reuse_scans_of_largest_table(spark, sample_dir, query, table, limit):
    assert 0 < count_table_scans(spark, query, sample_dir, table) <= limit
