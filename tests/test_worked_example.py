"""End-to-end load and analysis tests on a 13-row extract, with hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import read_csv_rows, collect_sorted_rows, make_warehouse
from tillhouse.plans.analysis import run_analysis
from tillhouse.plans.load import run_csv_load
from tillhouse.reports import trends
from tillhouse.reports.charts import CHARTS, chart_points
from tillhouse.warehouse.saved import SavedWarehouse, table_summary
from tillhouse.warehouse.views import publish_views

# All customers and orders are synthetic test data.
EXTRACT = """\
Order ID,Order Date,Customer ID,Customer Name,Segment,City,State,Region,\
Product ID,Category,Sub-Category,Product Name, Sales
O-1,05/11/2021,C1,Ada Reed,Consumer,Fresno,CA,West,P1,Furniture,Chairs,Task Chair,100.005
O-1,05/11/2021,C1,Ada Reed,Consumer,Fresno,CA,West,P2,Tech,Machines,"Printer, 24"" Wide",200.005
O-2,04/12/2021,C2,Bo Lind,Corporate,Albany,NY,East,P3,Office,Paper,Copy Paper,50
O-3,19/12/2021,C1,Ada Reed,Consumer,Austin,TX,Central,P1,Furniture,Chairs,Task Chair II,400
O-4,10/01/2022,C3,Cy Moss,Home Office,Miami,FL,South,P4,Office,Paper,Copy Paper,0
O-5,1/2/2022,C4,Bo Lind,Corporate,Boston,MA,East,P4,Office,Paper,Copy Paper,30
O-6,02/04/2022,C5,Di Park,Consumer,Dallas,TX,Central,P2,Tech,Machines,"Printer, 24"" Wide",120.50
,02/04/2022,C5,Di Park,Consumer,Dallas,TX,Central,P3,Office,Paper,Copy Paper,9.494
O-7,15/04/2022,C6,Ed Voss,Corporate,Reno,NV,West,P1,Furniture,Chairs,Task Chair,80
O-8,08/11/2021,C7,Fi Oak,Consumer,Tampa,FL,South,P3,Office,Paper,Copy Paper,10
O-8,08/11/2021,C7,Fi Oak,Consumer,Tampa,FL,South,P3,Office,Paper,Copy Paper,10
O-9,20/11/2021,C8,Gil Roy,Home Office,Salem,OR,West,P4,Office,Paper,Copy Paper,5
O-10,30/04/2022,C9,Hal Wu,Corporate,Dover,DE,East,P3,Office,Paper,Copy Paper,20
"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("example")
    (root / "sales.csv").write_text(EXTRACT)
    store = SavedWarehouse(spark, f"{root}/warehouse")
    run_csv_load(f"{root}/sales.csv", store, f"{root}/load", strict=True)
    publish_views(spark, "worked_example", store.paths)
    run_analysis(
        store.read(), "worked_example", f"{root}/analysis", as_of=date(2022, 5, 1)
    )
    return root


@pytest.fixture
def warehouse(spark, folder):
    return SavedWarehouse(spark, f"{folder}/warehouse").read()


def table(text: str) -> list[list[str]]:
    return [
        [cell.strip() for cell in line.split("|")] for line in text.strip().splitlines()
    ]


def test_load_keeps_all_rows_and_rounds_each_amount_to_cents(warehouse):
    assert collect_sorted_rows(table_summary(warehouse)) == [
        ("dimcustomer", 9, 1, 9, None),
        ("dimdate", 10, 20211105, 20220430, None),
        ("dimproduct", 4, 1, 4, None),
        ("factsales", 13, 1, 13, Decimal("1035.01")),
    ]


EXPECTED_FILES = {
    "load/report_revenue_by_category": """
        category | total_revenue | total_orders
        Furniture | 580.01 | 3
        Tech | 320.51 | 2
        Office | 134.49 | 7
    """,
    "load/report_by_region": """
        region | total_revenue | total_orders
        West | 785.02 | 5
        Central | 129.99 | 1
        East | 100.00 | 3
        South | 20.00 | 3
    """,
    "load/report_monthly_trend": """
        year | monthname | monthofyear | monthly_revenue
        2021 | November | 11 | 325.02
        2021 | December | 12 | 450.00
        2022 | January | 1 | 0.00
        2022 | February | 2 | 30.00
        2022 | April | 4 | 229.99
    """,
    "load/report_top_customers": """
        customername | segment | region | total_spent
        Ada Reed | Consumer | West | 700.02
        Di Park | Consumer | Central | 129.99
        Bo Lind | Corporate | East | 80.00
        Ed Voss | Corporate | West | 80.00
        Fi Oak | Consumer | South | 20.00
        Hal Wu | Corporate | East | 20.00
        Gil Roy | Home Office | West | 5.00
        Cy Moss | Home Office | South | 0.00
    """,
    "load/report_top_products": """
        productname | category | subcategory | total_revenue
        Task Chair | Furniture | Chairs | 580.01
        Printer, 24" Wide | Tech | Machines | 320.51
        Copy Paper | Office | Paper | 134.49
    """,
    "analysis/report_revenue_by_category": """
        category | total_revenue | total_orders
        Furniture | 580.01 | 3.0
        Tech | 320.51 | 2.0
        Office | 134.49 | 8.0
    """,
    "analysis/report_mom_revenue": """
        year | monthofyear | monthname | revenue | prev_month_revenue | mom_growth_pct
        2021 | 11 | November | 325.02 | | 0.0
        2021 | 12 | December | 450.0 | 325.02 | 38.45
        2022 | 1 | January | 0.0 | 450.0 | -100.0
        2022 | 2 | February | 30.0 | 0.0 | 0.0
        2022 | 4 | April | 229.99 | 30.0 | 666.63
    """,
    "analysis/report_rfm_segments": """
        customerkey | last_purchase | frequency | monetary | recency_days \
            | r_score | f_score | m_score | rfm_segment | segment_label
        1 | 2021-12-19 | 3 | 700.02 | 133 | 3 | 1 | 1 | 311 | Potential Loyalists
        5 | 2022-04-02 | 2 | 129.99 | 29 | 1 | 1 | 1 | 111 | Lost / Inactive
        6 | 2022-04-15 | 1 | 80.00 | 16 | 1 | 3 | 1 | 131 | At Risk
        2 | 2021-12-04 | 1 | 50.00 | 148 | 3 | 2 | 2 | 322 | Loyal Customers
        4 | 2022-02-01 | 1 | 30.00 | 89 | 2 | 3 | 2 | 232 | At Risk
        7 | 2021-11-08 | 2 | 20.00 | 174 | 4 | 1 | 3 | 413 | Potential Loyalists
        9 | 2022-04-30 | 1 | 20.00 | 1 | 1 | 4 | 3 | 143 | At Risk
        8 | 2021-11-20 | 1 | 5.00 | 162 | 4 | 4 | 4 | 444 | Champions
        3 | 2022-01-10 | 1 | 0.00 | 111 | 2 | 2 | 4 | 224 | Lost / Inactive
    """,
}


@pytest.mark.parametrize("report", EXPECTED_FILES)
def test_exported_report_matches_expected(folder, report):
    assert read_csv_rows(folder / report) == table(EXPECTED_FILES[report])


def test_chart_points_are_in_display_order(warehouse):
    points = chart_points(warehouse).collect()

    def get_series(chart: str, name: str) -> list[tuple]:
        series_points = [
            point for point in points if (point.chart, point.series) == (chart, name)
        ]
        assert [point.position for point in series_points] == list(
            range(1, len(series_points) + 1)
        )
        return [(point.x, point.y, point.label) for point in series_points]

    assert tuple(dict.fromkeys(point.chart for point in points)) == CHARTS
    assert get_series("category", "revenue")[1] == ("Tech", 320.51, "$321")
    assert get_series("category", "orders")[2] == ("Office", 8, "8 orders")
    assert get_series("monthly", "revenue")[-1] == ("2022-04", 229.99, None)
    assert get_series("region", "revenue")[0] == ("West", 785.02, "$785")
    assert get_series("seasonal_growth", "mean_revenue")[-1] == ("December", 450, None)
    assert get_series("seasonal_growth", "median_growth_pct")[0] == (
        "January",
        -100,
        None,
    )
    assert get_series("cumulative", "cumulative_revenue")[-1] == (
        "2022-04-30",
        1035.01,
        None,
    )
    assert [label for _, _, label in get_series("segments", "customers")] == [
        "1",
        "1",
        "2",
        "3",
        "2",
    ]


def test_growth_report_excludes_earlier_years_and_seasonality_includes_zero_growth(
    spark,
):
    monthly_revenue = {
        (2015, 12): 500,
        (2016, 1): 100,
        (2016, 12): 400,
        (2017, 1): 100,
        (2018, 1): 40,
    }
    sales = [
        (date(*month, 1), 1, 1, amount) for month, amount in monthly_revenue.items()
    ]
    report_df = trends.mom_report(
        trends.mom_growth(make_warehouse(spark, sales), start_year=2016)
    )
    assert tuple(report_df.first()) == (2016, 1, "January", 100, None, 0)
    # January growth rates are 0%, -75% and -60%, so the median is -60%.
    assert tuple(trends.seasonality(report_df).first()) == (1, "January", 80, -60)
