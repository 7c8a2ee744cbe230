"""Tests that sketch-based reports match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.helpers import assert_matches_sql, run_sql
from tillhouse.customers.queries import approx_rfm_scores
from tillhouse.customers.sql import RFM_METRICS
from tillhouse.quality.queries import approx_extract_profile
from tillhouse.quality.sql import EXACT_EXTRACT_PROFILE
from tillhouse.reports import queries, sql


@pytest.mark.parametrize(
    "query, exact_sql, estimated_columns",
    [
        (approx_extract_profile, EXACT_EXTRACT_PROFILE, 1),
        (queries.approx_monthly_buyers, sql.EXACT_MONTHLY_BUYERS, 2),
        (
            queries.approx_rolling_active_customers,
            sql.EXACT_ROLLING_ACTIVE_CUSTOMERS,
            3,
        ),
    ],
    ids=["profile", "monthly", "rolling"],
)
def test_approx_distinct_counts_are_within_tolerance(
    spark, data_dir, query, exact_sql, estimated_columns
):
    def index_by_exact_columns(rows):
        return {
            tuple(row[:-estimated_columns]): row[-estimated_columns:] for row in rows
        }

    estimates = index_by_exact_columns(query(spark, data_dir).collect())
    exact_counts = index_by_exact_columns(run_sql(exact_sql, data_dir).fetchall())
    assert estimates.keys() == exact_counts.keys()
    for key, counts in exact_counts.items():
        for estimate, count in zip(estimates[key], counts):
            assert abs(estimate - count) <= (count and max(0.05 * count, 2))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    amounts_sql = f"""
        SELECT category, subcategory, list(totalsales ORDER BY totalsales)
        FROM {sql.FACTS_WITH_PRODUCT} WHERE totalsales IS NOT NULL GROUP BY ALL
    """
    groups = {
        (row[0], row[1]): row[2] for row in run_sql(amounts_sql, data_dir).fetchall()
    }
    for row in queries.approx_line_value_quantiles(spark, data_dir).collect():
        values = groups.pop((row.category, row.subcategory))
        assert row.line_count == len(values)
        assert (row.min_value, row.max_value) == (values[0], values[-1])
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.002) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.002) * len(values)
    assert not groups


def test_approx_frequent_products_include_all_heavy_hitters_and_no_rare_products(
    spark, data_dir
):
    exact_sql = f"""
        SELECT year, productkey, count(*), sum(count(*)) OVER (PARTITION BY year)
        FROM {sql.FACTS_WITH_DATE} WHERE productkey IS NOT NULL GROUP BY year, productkey
    """
    estimates = {
        row[:2]: row
        for row in queries.approx_frequent_products(spark, data_dir).collect()
    }
    for year, product, line_count, year_lines in run_sql(
        exact_sql, data_dir
    ).fetchall():
        if row := estimates.pop((year, product), None):
            assert row.year_lines == year_lines and line_count >= 0.004 * year_lines
            assert abs(row.line_estimate - line_count) <= 0.001 * year_lines
        else:
            assert line_count < 0.005 * year_lines
    assert not estimates


def test_approx_rfm_scores_are_equal_for_ties_and_close_to_exact_quartiles(
    spark, data_dir
):
    scores_df = approx_rfm_scores(spark, data_dir)
    assert_matches_sql(
        scores_df.drop("r_score", "f_score", "m_score"), RFM_METRICS, data_dir
    )
    customers = scores_df.collect()
    sort_keys = {
        "r_score": lambda row: row.recency_days,
        "f_score": lambda row: -row.frequency,
        "m_score": lambda row: float("-inf") if row.monetary is None else -row.monetary,
    }
    for score_column, sort_key in sort_keys.items():
        values = sorted(map(sort_key, customers))
        value_scores = sorted({(sort_key(row), row[score_column]) for row in customers})
        assert len(value_scores) == len(set(values)) and value_scores == sorted(
            value_scores, key=lambda pair: pair[1]
        )
        for value, score in value_scores:
            assert bisect_left(values, value) <= (score / 4 + 0.01) * len(values)
            assert bisect_right(values, value) >= ((score - 1) / 4 - 0.01) * len(values)
