"""Tests for reports on small inputs with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.helpers import date_row, make_raw_row, collect_sorted_rows, write_tables
from tillhouse.customers import queries as customers
from tillhouse.customers import rfm
from tillhouse.forecasting import queries as forecasts
from tillhouse.reports import queries as reports
from tillhouse.schemas import STAR_TABLE_SCHEMAS
from tillhouse.warehouse import queries as warehouse
from tillhouse.warehouse.saved import SavedWarehouse
from tillhouse.warehouse.star import Warehouse

MONDAY = date(2018, 1, 1)


def make_sale(day: date, amount, customer_key=1, order=None, product_key=1) -> dict:
    return {
        "day": day,
        "datekey": date_row(day)["datekey"],
        "totalsales": None if amount is None else Decimal(amount),
        "customerkey": customer_key,
        "productkey": product_key,
        "orderid": order,
    }


@pytest.fixture
def shop(tmp_path):
    """Return a function that writes the given sales to a star-schema data directory.

    The dimensions contain one customer in the North region, a garden product and a kitchen product.
    """

    def write_sales(*sales: dict) -> str:
        return write_tables(
            tmp_path / "shop",
            factsales=[row | {"saleskey": key} for key, row in enumerate(sales)],
            dimdate=[date_row(day) for day in {row["day"] for row in sales}],
            dimcustomer=[{"customerkey": 1, "region": "North", "segment": "Trade"}],
            dimproduct=[
                {"productkey": 1, "category": "Garden"},
                {"productkey": 2, "category": "Kitchen"},
            ],
        )

    return write_sales


def test_mom_report_ignores_revenue_before_start_year(spark, shop):
    revenues = ["18066.96", "11951.40", "32339.32", "34154.51"]
    monthly_sales = (
        make_sale(date(2016, month, 1), amount)
        for month, amount in enumerate(revenues, 1)
    )
    report = reports.mom_report(
        spark, shop(make_sale(date(2015, 12, 1), "68167.08"), *monthly_sales)
    ).collect()
    assert [row.mom_growth_pct for row in report] == [0.0, -33.85, 170.59, 5.61]
    assert report[0].prev_month_revenue is None


def test_median_growth_counts_the_first_month_as_zero(spark, shop):
    january_revenue = {2016: "18066.96", 2017: "18542.52", 2018: "43476.47"}
    december_revenue = {2016: "74550.00", 2017: "95740.00"}
    data_dir = shop(
        *(
            make_sale(date(year, 1, 1), amount)
            for year, amount in january_revenue.items()
        ),
        *(
            make_sale(date(year, 12, 1), amount)
            for year, amount in december_revenue.items()
        ),
    )
    january = reports.seasonality(spark, data_dir).first()
    assert (january.revenue, january.mom_growth_pct) == pytest.approx(
        (26695.3167, -54.59)
    )


def test_order_spanning_categories_and_years_counts_once_per_subtotal(spark, shop):
    prior_year_sale = make_sale(date(2017, 1, 1), 1, order="A")
    data_dir = shop(
        prior_year_sale,
        make_sale(MONDAY, 2, order="A"),
        make_sale(MONDAY, 4, 1, "A", 2),
        make_sale(MONDAY, 8),
    )
    cube_df = reports.revenue_cube(spark, data_dir).filter("level IN (7, 14, 15)")
    assert collect_sorted_rows(cube_df.drop("region", "segment")) == [
        (7, 2017, None, 1, 1, 1),
        (7, 2018, None, 14, 3, 1),
        (14, None, "Garden", 11, 3, 1),
        (14, None, "Kitchen", 4, 1, 1),
        (15, None, None, 15, 4, 1),
    ]


def test_order_value_summary(spark, shop):
    order_lines = [("A", 10), ("A", -4), ("B", None), ("C", 2), ("D", 100), (None, 999)]
    data_dir = shop(
        *(make_sale(MONDAY, amount, order=order) for order, amount in order_lines)
    )
    summary_df = reports.order_value_summary(spark, data_dir)
    assert collect_sorted_rows(summary_df) == [(MONDAY, "Trade", 4, 5, 27, 4, 100)]


def test_product_pair_counts_include_large_orders(spark, shop):
    orders = {
        "bulk": range(1, 40),
        "big": range(1, 30),
        "small": [2, 1, 1],
        "one": [1],
        "x": [77],
    }
    sales = (
        make_sale(MONDAY, 1, 1, order, product)
        for order in orders
        for product in orders[order]
    )
    pairs_df = reports.products_bought_together(spark, shop(*sales))
    assert collect_sorted_rows(pairs_df) == [(1, 2, 3, 4, 3, 0.75, 1.0, 1.25)]


def test_quarterly_rfm_segment_history_and_migration(spark, shop):
    # At the end of 2017, customers 1 to 4 rank in that order on all three RFM metrics.
    sales_2017 = (
        make_sale(date(2017, 12, 10 - key), 50 - 10 * key, key) for key in range(1, 5)
    )
    data_dir = shop(
        *sales_2017,
        make_sale(date(2018, 2, 1), 100, 4),
        make_sale(date(2018, 3, 1), 1, 5),
    )
    assert collect_sorted_rows(customers.rfm_segment_history(spark, data_dir)) == [
        (date(2017, 12, 31), "Champions", 2, 70),
        (date(2017, 12, 31), "Lost / Inactive", 2, 30),
        (date(2018, 3, 31), "At Risk", 1, 30),
        (date(2018, 3, 31), "Champions", 2, 150),
        (date(2018, 3, 31), "Lost / Inactive", 1, 20),
        (date(2018, 3, 31), "Potential Loyalists", 1, 1),
    ]
    assert collect_sorted_rows(customers.rfm_segment_migration(spark, data_dir)) == [
        ("Champions", "At Risk", 1, 0),
        ("Champions", "Champions", 1, 0),
        ("Lost / Inactive", "Champions", 1, 100),
        ("Lost / Inactive", "Lost / Inactive", 1, 0),
        ("New", "Potential Loyalists", 1, 1),
    ]


def test_null_rfm_scores_default_to_one(spark):
    scores_df = spark.createDataFrame(
        [(4, None, None)], "r_score int, f_score int, m_score int"
    )
    assert collect_sorted_rows(rfm.assign_rfm_segments(scores_df)) == [
        (4, 1, 1, "Potential Loyalists")
    ]


def test_returning_to_previous_location_creates_new_version(spark, tmp_path):
    locations = [
        ("1/1/2020", "Ulm"),
        ("1/1/2020", "Bonn"),
        ("2/1/2020", "Ulm"),
        ("5/1/2020", None),
    ]
    rows = [make_raw_row(i, day, city=city) for i, (day, city) in enumerate(locations)]
    data_dir = write_tables(
        tmp_path, raw_sales=[*rows, make_raw_row(9, "9/1/2020", None, city="Ulm")]
    )
    history_df = warehouse.customer_location_history(spark, data_dir)
    assert collect_sorted_rows(
        history_df, "version", "city", "valid_from", "valid_to", "revenue"
    ) == [
        (1, "Ulm", date(2020, 1, 1), date(2020, 1, 5), 3),
        (2, None, date(2020, 1, 5), date(2020, 1, 9), 1),
        (3, "Ulm", date(2020, 1, 9), None, 0),
    ]


def test_flags_spike_when_revenue_exceeds_twice_the_weekday_baseline(spark, shop):
    monday_revenue = enumerate([1, 2, 3, 4, 5, 6, 7, 8, 11])
    data_dir = shop(
        *(
            make_sale(MONDAY + timedelta(weeks=week), amount)
            for week, amount in monday_revenue
        )
    )
    daily_df = forecasts.daily_revenue_spikes(spark, data_dir).filter("revenue >= 7")
    assert collect_sorted_rows(
        daily_df, "revenue", "mean_28d", "usual_revenue", "is_spike"
    ) == [
        (7, 22 / 28, None, False),
        (8, 26 / 28, 4, False),
        (11, 32 / 28, 5, True),
    ]


def test_backtest_on_linear_trend(spark, shop):
    monthly_sales = (
        make_sale(date(2017 + t // 12, t % 12 + 1, 1), 10 + 5 * t) for t in range(18)
    )
    metrics_df = forecasts.forecast_backtest(spark, shop(*monthly_sales))
    assert collect_sorted_rows(
        metrics_df, "method", "months", "mae", "rmse", "bias"
    ) == [
        ("seasonal_naive", 6, 60, 60, -60),
        ("trend_seasonal", 6, 0, 0, 0),
    ]


def test_sparse_forecast_exponentially_smooths_demand_sizes_and_intervals(spark, shop):
    revenue_by_week = {0: -3, 1: 10, 6: 20}
    data_dir = shop(
        *(
            make_sale(MONDAY + timedelta(weeks=week), amount)
            for week, amount in revenue_by_week.items()
        )
    )
    (row,) = collect_sorted_rows(forecasts.forecast_sparse_products(spark, data_dir))
    assert row == pytest.approx((1, 2, 11, 2.3, 11 / 2.3))


def test_reset_truncates_all_tables_and_preserves_schemas(spark, shop, tmp_path):
    store = SavedWarehouse(spark, f"{tmp_path}/saved")
    store.replace(Warehouse.read(spark, shop(make_sale(MONDAY, 1))))
    store.reset()
    for name, schema in STAR_TABLE_SCHEMAS.items():
        table_df = spark.read.parquet(store.paths[name]).drop("batch")
        assert table_df.schema == schema and table_df.isEmpty()
