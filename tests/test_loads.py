"""Tests for full and incremental loads, views and refresh: idempotency, recovery and bad input."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from tests.helpers import (
    read_csv_rows,
    make_dataframe,
    make_raw_row,
    collect_sorted_rows,
    stopped_at,
)
from tillhouse import Warehouse
from tillhouse.customers import rfm
from tillhouse.plans.load import RejectedInputError, full_load, incremental_load
from tillhouse.plans.refresh import RefreshSettings, run_refresh
from tillhouse.plans.replay import QuarantineGate
from tillhouse.quality.gate import (
    GATED_LINES_SCHEMA,
    REJECTED_BATCH_ROWS_SCHEMA,
    load_clean_days,
)
from tillhouse.quality.quarantine import Quarantine
from tillhouse.quality.validation import screen, get_valid_lines
from tillhouse.reports import trends
from tillhouse.sources.tables import Table
from tillhouse.warehouse import views
from tillhouse.warehouse.dimensions import CUSTOMERS, PRODUCTS
from tillhouse.warehouse.incremental import merge_members, upsert_members
from tillhouse.warehouse.saved import SavedWarehouse
from tillhouse.warehouse.summaries import ProductMonthSummary

INITIAL_ROWS = [
    make_raw_row(1, "3/1/2022", "5", "C1", "P1", region="North", product_name="Lamp")
]
INCREMENTAL_ROWS = [
    make_raw_row(9, "2/2/2022", "7", "C2", "P2", region="West"),
    make_raw_row(
        4, "1/2/2022", "2", "C1", "P1", region="South", product_name="Desk lamp"
    ),
    make_raw_row(6, "3/1/2022", "3", None, "P2"),
    make_raw_row(7, "31/2/2022", "1", "C3", "P3"),
]


@pytest.fixture
def extract(spark):
    return screen(make_dataframe(spark, "raw_sales", INCREMENTAL_ROWS))


@pytest.fixture
def store(spark, tmp_path):
    saved_warehouse = SavedWarehouse(spark, f"{tmp_path}/warehouse")
    full_load(screen(make_dataframe(spark, "raw_sales", INITIAL_ROWS)), saved_warehouse)
    return saved_warehouse


def read_stored_sales(store: SavedWarehouse) -> list[tuple]:
    facts = store.read().facts_with("fulldate", "customerid", "region", "productid")
    return collect_sorted_rows(
        facts, "saleskey", "customerkey", "customerid", "region", "totalsales"
    )


def test_rejected_strict_load_leaves_warehouse_unchanged(store, extract):
    sales_before = read_stored_sales(store)
    with pytest.raises(RejectedInputError):
        full_load(extract, store, strict=True)
    assert read_stored_sales(store) == sales_before


@pytest.mark.parametrize("table", ["dimcustomer", "factsales"])
def test_interrupted_full_load_exposes_no_facts_and_recovers(
    spark, store, extract, table
):
    with stopped_at(table):
        full_load(extract, store)
    assert store.read().facts.isEmpty()
    for _ in range(2):
        full_load(extract, store)
        assert read_stored_sales(store) == [
            (1, 1, "C1", "South", 2),
            (2, 2, None, None, 3),
            (3, 3, "C2", "West", 7),
        ]
    quarantined = Quarantine(spark, store.root).read("rows")
    assert collect_sorted_rows(quarantined, "row_id", "customer_id", "reason") == [
        (7, "C3", "bad_date")
    ]


@pytest.mark.parametrize(
    "table", ["dimdate", "dimcustomer", "factsales", "quarantine/rows"]
)
def test_interrupted_incremental_load_retries_idempotently(
    spark, store, extract, table
):
    with stopped_at(f"{table}/_unfinished/february"):
        incremental_load(extract, store, "february")
    for _ in range(2):
        incremental_load(extract, store, "february")
    assert read_stored_sales(store) == [
        (1, 1, "C1", "North", 5),
        (2, 1, "C1", "North", 2),
        (3, 2, None, None, 3),
        (4, 3, "C2", "West", 7),
    ]
    assert Quarantine(spark, store.root).read("rows").count() == 1


def test_interrupted_batch_resumes_after_another_batch_loads(spark, store, extract):
    with stopped_at("factsales/_unfinished/february"):
        incremental_load(extract, store, "february")
    march_rows = [make_raw_row(20, customer="C2"), make_raw_row(21, customer="C4")]
    incremental_load(
        screen(make_dataframe(spark, "raw_sales", march_rows)), store, "march"
    )
    incremental_load(extract, store, "february")
    members = [
        (key, customer_id) for _, key, customer_id, _, _ in read_stored_sales(store)
    ]
    assert members == [(1, "C1"), (3, "C2"), (4, "C4"), (1, "C1"), (2, None), (3, "C2")]


def test_duplicate_natural_keys_do_not_duplicate_facts(spark, store, extract):
    duplicates = [
        {"customerkey": 7, "customerid": "C1"},
        {"customerkey": 9},
        {"customerkey": 8},
    ]
    store.tables["dimcustomer"].append(
        make_dataframe(spark, "dimcustomer", duplicates), "legacy"
    )
    incremental_load(extract, store, "february")
    assert collect_sorted_rows(store.read().facts, "customerkey") == [
        (1,),
        (1,),
        (8,),
        (10,),
    ]


def test_customer_merge_is_idempotent(store, extract):
    customers = store.tables["dimcustomer"]
    for batch in ("first", "second"):
        merge_members(customers, extract.lines, CUSTOMERS, batch)
    regions = collect_sorted_rows(customers.read(), "customerkey", "region")
    assert regions == [(1, "North"), (2, None), (3, "West")]


def test_upsert_recovers_from_interrupted_table_rewrite(store, extract):
    products = store.tables["dimproduct"]
    new_product_lines = extract.lines.filter("product_id = 'P2'")
    with stopped_at("dimproduct/"):
        upsert_members(products, new_product_lines, PRODUCTS)
    first_run, second_run = (
        upsert_members(products, extract.lines, PRODUCTS) for _ in range(2)
    )
    assert collect_sorted_rows(first_run, "productkey", "action") == [
        (1, "updated"),
        (2, "unchanged"),
    ]
    assert collect_sorted_rows(second_run, "action") == [("unchanged",)] * 2
    assert collect_sorted_rows(products.read(), "productkey", "productname") == [
        (1, "Desk lamp"),
        (2, None),
    ]


def test_summary_applies_late_arriving_data_idempotently(
    spark, tmp_path, store, extract
):
    summary = ProductMonthSummary(spark, f"{tmp_path}/summary")
    late_lines = get_valid_lines(
        make_dataframe(spark, "raw_sales", [make_raw_row(30, "9/1/2022", "0.50")])
    )
    for _ in range(2):
        summary.start_from(store.read())
        summary.add(late_lines, "late")
    assert collect_sorted_rows(summary.read()) == [
        ("P1", date(2022, 1, 1), Decimal("5.50"), 2, 1)
    ]


def test_rejected_day_is_fully_quarantined_and_target_is_unchanged(
    spark, tmp_path, extract
):
    target_table = Table(spark, f"{tmp_path}/lines", GATED_LINES_SCHEMA)
    repair_table = Table(spark, f"{tmp_path}/repair", REJECTED_BATCH_ROWS_SCHEMA)
    load_clean_days(
        make_dataframe(spark, "raw_sales", INITIAL_ROWS),
        target_table,
        repair_table,
        "old",
    )
    load_clean_days(extract.records, target_table, repair_table, "new")
    assert collect_sorted_rows(target_table.read(), "row_id") == [(1,)]
    reasons = dict(collect_sorted_rows(repair_table.read(), "row_id", "reason"))
    assert reasons == {4: None, 6: None, 7: "bad_date", 9: None}


def test_views_reflect_loads_across_sessions(spark, tmp_path, awkward_dir, extract):
    store = SavedWarehouse(spark, str(tmp_path))
    as_of = date(2023, 1, 1)
    store.create()
    views.publish_tables(spark, "followers", store.paths)
    views.publish_views(spark, "followers", store.paths, start_year=2030)
    views.publish_views(spark, "followers", store.paths, start_year=2016, as_of=as_of)
    client_session = spark.newSession()
    assert views.read_view(client_session, "followers", views.RFM_SEGMENTS).isEmpty()

    store.replace(Warehouse.read(spark, awkward_dir))
    incremental_load(extract, store, "february")
    warehouse = store.read()
    expected = {
        views.MOM_REVENUE: trends.mom_growth(warehouse, 2016),
        views.CUMULATIVE_REVENUE: trends.cumulative_revenue(warehouse),
        views.RFM_SEGMENTS: rfm.rfm_scores(rfm.rfm_metrics(warehouse, as_of)),
    }
    for name, report in expected.items():
        view = views.read_view(client_session, "followers", name)
        assert view.dtypes == report.dtypes and collect_sorted_rows(
            view
        ) == collect_sorted_rows(report)
    assert collect_sorted_rows(
        Warehouse.in_catalog(client_session, "followers").facts
    ) == collect_sorted_rows(warehouse.facts)


def test_refresh_resumes_from_first_incomplete_stage(spark, tmp_path, extract):
    settings = RefreshSettings(str(tmp_path), "resumed", date(2022, 3, 1))
    with stopped_at("_analysis_reports.done"):
        run_refresh(spark, lambda: extract, settings, "monday")
    spark.sql("DROP DATABASE resumed CASCADE")

    counts = run_refresh(spark, lambda: pytest.fail("loaded again"), settings, "monday")
    assert list(counts) == [
        "load",
        "views",
        "load_reports",
        "analysis_reports",
        "forecast",
    ]
    assert [
        counts["load"][name] for name in ("extracted", "rejected", "factsales")
    ] == [4, 1, 3]
    for stage in ("load_reports", "analysis_reports", "forecast"):
        for report, row_count in counts[stage].items():
            assert len(read_csv_rows(tmp_path / stage / report)) - 1 == row_count > 0
    assert read_csv_rows(tmp_path / "forecast/forecast_output")[1][0] == "2022-03-01"


def test_refresh_forecast_ignores_partial_month_and_future_dates(spark, tmp_path):
    post_cutoff_rows = [
        make_raw_row(20, "2/3/2022", "1", "C2"),
        make_raw_row(21, "5/3/2029", "1", "C2"),
    ]
    for name, rows in {
        "plain": INCREMENTAL_ROWS,
        "stray": INCREMENTAL_ROWS + post_cutoff_rows,
    }.items():
        settings = RefreshSettings(f"{tmp_path}/{name}", "strays", date(2022, 3, 15))
        run_refresh(
            spark,
            partial(screen, make_dataframe(spark, "raw_sales", rows)),
            settings,
            "night",
        )
    baseline, result = (
        read_csv_rows(path)
        for path in sorted(tmp_path.glob("*/forecast/forecast_output"))
    )
    assert baseline == result and baseline[1][0] == "2022-03-01"


def test_full_load_without_valid_lines_requires_allow_empty(spark, store):
    sales_before = read_stored_sales(store)
    invalid_extract = screen(make_dataframe(spark, "raw_sales", INCREMENTAL_ROWS[-1:]))
    with pytest.raises(RejectedInputError, match="no valid line"):
        full_load(invalid_extract, store)
    assert read_stored_sales(store) == sales_before
    full_load(invalid_extract, store, allow_empty=True)
    assert read_stored_sales(store) == []


@pytest.mark.parametrize("table", ["dimdate", "factsales"])
@pytest.mark.parametrize(
    "load", [full_load, partial(incremental_load, batch="february")]
)
def test_views_match_reports_after_interrupted_load(spark, store, extract, load, table):
    as_of = date(2023, 1, 1)
    views.publish_views(spark, "stopped", store.paths, as_of=as_of)
    with stopped_at(f"{table}/_unfinished", after_marking=True):
        load(extract, store)
    warehouse = store.read()
    expected = {
        views.MOM_REVENUE: trends.mom_growth(warehouse),
        views.CUMULATIVE_REVENUE: trends.cumulative_revenue(warehouse),
        views.RFM_SEGMENTS: rfm.rfm_scores(rfm.rfm_metrics(warehouse, as_of)),
    }
    for name, report in expected.items():
        assert collect_sorted_rows(
            views.read_view(spark, "stopped", name)
        ) == collect_sorted_rows(report)


@pytest.mark.parametrize("table", ["released", "factsales"])
def test_replay_releases_repaired_rows_and_days_exactly_once(spark, store, table):
    lenient_row = make_raw_row(30, sales="tbd", exported_at=datetime(2021, 5, 5))
    gate = QuarantineGate(store, strict_from=date(2022, 1, 1))
    gate.load(
        make_dataframe(
            spark, "raw_sales", [*INCREMENTAL_ROWS, lenient_row, lenient_row]
        ),
        "february",
    )
    assert gate.held().count() == 6

    def make_repairs(*rows):
        columns = "repair_id", "row_id", "order_date", "sales"
        return make_dataframe(
            spark, "sales_repairs", [dict(zip(columns, row)) for row in rows]
        )

    first_repairs = make_repairs(
        (1, 7, "bad", "1"), (2, 30, "9/9/2021", None), (3, 9, "1/1/2022", "99")
    )
    gate.replay(first_repairs, "a")
    assert collect_sorted_rows(gate.held(), "row_id") == [(4,), (6,), (7,), (9,)]
    second_repairs = make_repairs(
        (5, 7, "28/2/2022", "60"), (4, 7, "28/2/2022", "40"), (6, 30, "9/9/2021", "8")
    )
    with stopped_at(f"{table}/_unfinished"):
        gate.replay(second_repairs, "b")
    for _ in range(2):
        gate.replay(second_repairs, "b")
    amounts = [
        amount
        for (amount,) in collect_sorted_rows(
            store.read().facts_with("fulldate"), "totalsales"
        )
    ]
    assert amounts == [2, 3, 5, 7, 40, None, None] and gate.held().isEmpty()
