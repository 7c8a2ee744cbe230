"""Tests for forecasts and predictions: known patterns, holdout accuracy and data leakage."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    make_warehouse,
)
from tillhouse import Warehouse
from tillhouse.customers import queries as customers
from tillhouse.customers.clusters import cluster_customers
from tillhouse.customers.predictions import predict_churn, predict_spend
from tillhouse.customers.sql import RFM_METRICS, SECOND_HALF_OUTCOMES
from tillhouse.forecasting import queries as forecasts
from tillhouse.forecasting.market import compute_market_forecast_error, forecast_market
from tillhouse.forecasting.methods import forecast_series
from tillhouse.forecasting.product_model import product_forecast
from tillhouse.forecasting.series import prepare_series
from tillhouse.forecasting.top_down import forecast_daily_quantiles, monthly_forecast
from tillhouse.plans.forecast import run_forecast
from tillhouse.functions.dates import shift_months
from tillhouse.plans.queries import forecast_workflow
from tillhouse.reports.sql import FACTS_WITH_DATE, FACTS_WITH_ALL_DIMENSIONS

PRODUCT_SALES = f"{FACTS_WITH_DATE} JOIN dimproduct USING (productkey)"


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def retailer(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_large(retailer, large_sample_dir):
    return retailer == large_sample_dir


def error(forecast, actual) -> float:
    return np.abs(np.asarray(forecast, float) - np.asarray(actual, float)).sum()


@pytest.mark.parametrize(
    "method, history, expected",
    [
        ("trend_seasonal", [100 - 5 * t for t in range(30)], [-50, -55, -60]),
        ("trend_seasonal", [7], [7, 7, 7]),
        ("seasonal_naive", [*range(12), *range(12), 0], [1, 2, 3]),
        ("seasonal_naive", [4, -9], [-9, -9, -9]),
        ("holt_winters", [*range(12)] * 3, [0, 1, 2]),
        ("holt_winters", [1] * 23, []),
    ],
)
def test_forecast_method_extrapolates_known_pattern(spark, method, history, expected):
    sales = [
        (shift_months(date(2020, 1, 9), t), 1, 1, value)
        for t, value in enumerate(history)
    ]
    series = prepare_series(make_warehouse(spark, sales).facts_with("fulldate"))
    result = forecast_series(series, method=method, horizon=3).orderBy("step").collect()
    assert [float(row.forecast) for row in result] == pytest.approx(expected)


def test_monthly_forecast_beats_prior_year_mean_baseline(spark, retailer, is_large):
    runs = forecast_workflow(spark, retailer)
    reference_sql = f"""
        SELECT region, category, step::INT AS step,
            coalesce(sum(totalsales) FILTER (year = 2018 AND monthofyear = step), 0)::DECIMAL(28, 2)
                AS actual,
            coalesce(sum(totalsales) FILTER (year = 2017), 0) / 12 AS flat
        FROM {FACTS_WITH_ALL_DIMENSIONS}, range(1, 13) steps (step) GROUP BY ALL HAVING min(year) < 2018
    """
    holdout = runs.where("cutoff = '2018-01-01'")
    actuals = holdout.select("region", "category", "step", "actual")
    assert_matches_sql(
        actuals, f"SELECT * EXCLUDE (flat) FROM ({reference_sql})", retailer
    )
    assert collect_sorted_rows(
        runs.where("cutoff = '2019-01-01'").select("actual").distinct()
    ) == [(None,)]
    predictions = holdout.toPandas()
    baseline = run_sql(reference_sql, retailer).df()
    max_error = (0.85 if is_large else 1.5) * error(baseline.flat, baseline.actual)
    assert error(predictions.forecast, predictions.actual) <= max_error


def test_product_model_beats_last_month_baseline(spark, retailer, is_large):
    result = forecasts.forecast_product_model(spark, retailer)
    reference_sql = f"""
        SELECT productkey, make_date(2018, month, 1) AS period_start,
            coalesce(sum(totalsales) FILTER (year = 2018 AND monthofyear = month), 0)
                ::DECIMAL(28, 2) AS actual,
            coalesce(sum(totalsales) FILTER (year = 2018 AND monthofyear = 9), 0) AS september
        FROM {PRODUCT_SALES}, range(10, 13) months (month)
        GROUP BY ALL HAVING min(fulldate) < '2018-10-01'
    """
    actuals_sql = f"SELECT * EXCLUDE september FROM ({reference_sql})"
    assert_matches_sql(result.drop("forecast"), actuals_sql, retailer)
    predictions = result.toPandas()
    baseline = run_sql(reference_sql, retailer).df()
    max_error = (1 if is_large else 1.4) * error(baseline.september, baseline.actual)
    assert error(predictions.forecast, predictions.actual) <= max_error
    if is_large:
        assert predictions.forecast.sum() == pytest.approx(
            baseline.actual.sum(), rel=0.2
        )


def test_daily_intervals_beat_prior_year_quantile_baseline(spark, retailer, is_large):
    predictions = (
        forecasts.forecast_daily_intervals(spark, retailer)
        .toPandas()
        .fillna({"category": "-"})
    )
    sales_sql = f"SELECT coalesce(category, '-') AS category, fulldate, totalsales FROM {PRODUCT_SALES}"
    revenue = (
        run_sql(sales_sql, retailer)
        .df()
        .pivot_table("totalsales", "fulldate", "category", "sum", fill_value=0)
        .reindex(pd.date_range("2017-10-01", "2018-12-31"), fill_value=0)
    )
    actual = predictions.actual.astype(float)
    assert len(predictions) == 92 * predictions.category.nunique()
    assert list(actual) == pytest.approx(
        [
            revenue.at[pd.Timestamp(day), category]
            for day, category in zip(predictions.fulldate, predictions.category)
        ]
    )

    def pinball_loss(forecast, quantile):
        return np.maximum(
            quantile * (actual - forecast), (quantile - 1) * (actual - forecast)
        ).sum()

    quantiles = {"low": 0.1, "forecast": 0.5, "high": 0.9}
    model_loss = sum(
        pinball_loss(predictions[name], quantile)
        for name, quantile in quantiles.items()
    )
    baseline_loss = sum(
        pinball_loss(predictions.category.map(revenue[:365].quantile(q)), q)
        for q in quantiles.values()
    )
    assert model_loss <= (0.75 if is_large else 1.15) * baseline_loss
    assert predictions.forecast.between(predictions.low, predictions.high).all()
    if is_large:
        assert 0.6 <= actual.between(predictions.low, predictions.high).mean() <= 0.95


def test_market_forecast_interval_has_eighty_percent_coverage():
    def is_within_interval(history):
        forecast = forecast_market(history[:36], 12)
        return (
            np.abs(history[36:] - forecast)
            <= 1.28 * compute_market_forecast_error(history[:36]) * forecast
        )

    histories = np.random.default_rng(0).normal(1000, 50, (1000, 48))
    assert np.mean(list(map(is_within_interval, histories))) == pytest.approx(
        0.8, abs=0.03
    )


def test_daily_intervals_for_stable_sales_include_monthly_forecast_error(spark):
    levels = np.random.default_rng(0).normal(1000, 50, (3, 12)).round()
    days = [date(2015, 1, 1) + timedelta(offset) for offset in range(3 * 365 + 1)]
    sales = [(day, 1, 1, levels[day.year - 2015, day.month - 1]) for day in days]
    facts = make_warehouse(spark, sales).facts_with("fulldate", "category")
    intervals = forecast_daily_quantiles(facts, "category", date(2018, 1, 1)).toPandas()
    half_width = ((intervals.high - intervals.low) / intervals.forecast).mean() / 2
    assert half_width == pytest.approx(
        1.28 * compute_market_forecast_error(levels.ravel()), rel=0.05
    )


def test_churn_model_matches_recency_auc_and_is_calibrated(spark, retailer):
    result = customers.customer_lapse_model(spark, retailer)
    actuals_sql = (
        f"SELECT customerkey, recency_days, lapsed FROM ({SECOND_HALF_OUTCOMES})"
    )
    assert_matches_sql(result.drop("lapse_probability"), actuals_sql, retailer)
    predictions = result.toPandas()

    def roc_auc(score):
        ranks, churned = score.rank(), predictions.lapsed
        return (ranks[churned].mean() - (churned.sum() + 1) / 2) / (~churned).sum()

    assert (
        roc_auc(predictions.lapse_probability)
        >= roc_auc(predictions.recency_days) - 0.03
    )
    assert (
        (predictions.lapse_probability - predictions.lapsed) ** 2
    ).mean() <= 0.8 * predictions.lapsed.var(ddof=0)


def test_spend_model_beats_previous_half_year_baseline(spark, retailer, is_large):
    result = customers.customer_spend_forecast(spark, retailer)
    actuals_sql = f"SELECT customerkey, columns('_spend')::DECIMAL(28, 2) FROM ({SECOND_HALF_OUTCOMES})"
    assert_matches_sql(result.drop("predicted_spend"), actuals_sql, retailer)
    predictions = result.toPandas()
    max_error = (1 if is_large else 1.25) * error(
        predictions.previous_spend, predictions.actual_spend
    )
    assert error(predictions.predicted_spend, predictions.actual_spend) <= max_error
    if is_large:
        assert predictions.predicted_spend.sum() == pytest.approx(
            float(predictions.actual_spend.sum()), rel=0.25
        )


def test_clusters_are_compact_ordered_and_independent_of_partitioning(spark, retailer):
    result = customers.rfm_clusters(spark, retailer)
    assert_matches_sql(result.drop("cluster"), RFM_METRICS, retailer)
    assert collect_sorted_rows(
        cluster_customers(result.drop("cluster").repartition(7))
    ) == collect_sorted_rows(result)

    clustered = result.toPandas()
    log_spend = np.log1p(clustered.monetary.astype(float).fillna(0).clip(lower=0))
    features = pd.concat(
        [clustered.recency_days, np.log(clustered.frequency), log_spend], axis=1
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clustered.cluster).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.monetary.is_monotonic_decreasing
    )
    assert (
        squared_distances[clustered.index, clustered.cluster - 1].sum()
        <= 0.35 * features.size
    )
    assert (squared_distances.argmin(axis=1) == clustered.cluster - 1).mean() >= 0.95


CUTOFF = date(2018, 3, 1)
MODELS = {
    "monthly": lambda warehouse: monthly_forecast(
        prepare_series(warehouse.facts_with("fulldate", "category"), ["category"]),
        by=["category"],
        pool="category",
        cutoff=CUTOFF,
    ),
    "daily": lambda warehouse: forecast_daily_quantiles(
        warehouse.facts_with("fulldate", "category"), "category", CUTOFF
    ),
    "product": lambda warehouse: product_forecast(warehouse, CUTOFF),
    "lapse": lambda warehouse: predict_churn(warehouse, CUTOFF),
    "spend": lambda warehouse: predict_spend(warehouse, CUTOFF),
}


def collect_predictions(model: str, warehouse: Warehouse) -> list[tuple]:
    rows = collect_sorted_rows(
        MODELS[model](warehouse).drop("actual", "lapsed", "actual_spend")
    )
    assert all(0 <= row[-1] < float("inf") for row in rows)
    return rows


@pytest.mark.parametrize("model", MODELS)
def test_predictions_are_independent_of_future_facts_and_partitioning(
    spark, awkward_dir, model
):
    full_warehouse = Warehouse.read(spark, awkward_dir)
    training_facts = full_warehouse.facts_with("fulldate").where(
        col("fulldate") < CUTOFF
    )
    training_facts = training_facts.drop("fulldate").repartition(5)
    training_warehouse = Warehouse(
        lambda name: (
            training_facts if name == "factsales" else full_warehouse.table(name)
        )
    )
    assert (
        collect_predictions(model, training_warehouse)
        == collect_predictions(model, full_warehouse)
        != []
    )


SPARSE_HISTORIES = {
    "none": [],
    "one_sale": [(date(2018, 2, 28), 1, 1, 5)],
    "long_ago": [
        (date(2001, 1, 1), 1, 1, 5),
        (date(2001, 1, 1), 2, 2, Decimal("0.01")),
    ],
    "no_revenue": [
        (date(2016, 2, 1), 2, 0, None),
        (date(2017, 1, 1), 1, 1, -4),
        (date(2017, 7, 1), 1, 1, -4),
    ],
}


@pytest.mark.parametrize("history", SPARSE_HISTORIES)
@pytest.mark.parametrize("model", MODELS)
def test_sparse_history_produces_valid_predictions(spark, model, history):
    sales = SPARSE_HISTORIES[history]
    assert bool(collect_predictions(model, make_warehouse(spark, sales))) == bool(sales)


def test_market_forecast_growth_is_capped_by_max_growth():
    forecast = forecast_market(np.repeat([100.0, 300.0, 900.0], 12), 12, max_growth=2)
    assert all(1500 < forecast) and all(forecast < 1800)


def test_five_year_old_sales_affect_forecast(spark, tmp_path):
    constant_sales = [
        (date(2013 + offset // 12, offset % 12 + 1, 1), 1, 1, 100)
        for offset in range(72)
    ]
    totals = [
        run_forecast(make_warehouse(spark, sales), str(tmp_path), date(2019, 1, 1))
        .where("actual IS NULL")
        .toPandas()["forecast"]
        .sum()
        for sales in (constant_sales, [*constant_sales, (date(2014, 1, 1), 1, 1, 900)])
    ]
    assert totals[0] == pytest.approx(1200) and totals[1] != pytest.approx(1200)
